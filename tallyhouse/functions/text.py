"""String functions for deriving names, keys and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    translate,
    when,
)

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def url_key(url: Column) -> Column:
    """Return a filename-safe key for a URL: the MD5 hex digest of its UTF-8 bytes."""
    return md5(url)


def strip_query_string(url: Column) -> Column:
    """Return the part of a URL before the first question mark."""
    return substring_index(url, "?", 1)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def safe_label(label: Column) -> Column:
    """Replace each code point that is not a Unicode letter or number with an underscore."""
    return regexp_replace(label, f"[^{_WORD_CHARACTERS}]", "_")


def landed_file_name(
    suggested_name: Column, url: Column, export_index: Column
) -> Column:
    """Return a download's suggested file name, or build one from its page URL and export index."""
    fallback_name = format_string("export_%s_%d.xlsx", url_key(url), export_index)
    return coalesce(null_if_empty(suggested_name), fallback_name)


def staged_file_name(rename_to: Column, src_path: Column) -> Column:
    """Return a download's staged file name: ``rename_to`` if set, otherwise the source basename."""
    return coalesce(
        null_if_empty(rename_to), substring_index(null_if_empty(src_path), "/", -1)
    )


def standalone_code(text: Column, digits: int = 6) -> Column:
    """Extract the first standalone code of exactly ``digits`` Unicode decimal digits, or null."""
    # Avoid a lookbehind, which would see only half the surrogate pair of a preceding non-BMP letter.
    pattern = (
        rf"(?:^|[^{_WORD_CHARACTERS}])(\p{{Nd}}{{{digits}}})(?![{_WORD_CHARACTERS}])"
    )
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a naive timestamp as ISO 8601, with six fractional digits unless they are all zero."""
    text = translate(timestamp.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
