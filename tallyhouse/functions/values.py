"""Parse cell text into typed values. Functions take and return SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.sql_text import literal, literal_list

# Strings treated as null on an exact match. These are the default pandas NA values.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class CellType(Enum):
    """Supported report column types. Values are the type names shown in audits."""

    TEXT = "string"
    INTEGER = "bigint"
    DECIMAL = "dec"
    DOUBLE = "double"
    TIMESTAMP = "ts"
    BOOLEAN = "boolean"

    @property
    def spark_type(self) -> DataType:
        return _SPARK_TYPES[self]

    @classmethod
    def holding(cls, spark_type: DataType) -> CellType:
        """Return the cell type compatible with ``spark_type``, defaulting to ``TEXT``."""
        for type_family, cell_type in _TYPE_FAMILIES:
            if isinstance(spark_type, type_family):
                return cell_type
        return cls.TEXT


_SPARK_TYPES = {
    CellType.TEXT: StringType(),
    CellType.INTEGER: LongType(),
    CellType.DECIMAL: DecimalType(20, 4),
    CellType.DOUBLE: DoubleType(),
    CellType.TIMESTAMP: TimestampNTZType(),
    CellType.BOOLEAN: BooleanType(),
}

_TYPE_FAMILIES = (
    (IntegralType, CellType.INTEGER),
    (DecimalType, CellType.DECIMAL),
    (FractionalType, CellType.DOUBLE),
    ((DateType, TimestampType, TimestampNTZType), CellType.TIMESTAMP),
    (BooleanType, CellType.BOOLEAN),
)

# Spark's casts are lenient (they trim whitespace and parse "45292" as a year), so values are
# validated against a strict regex before casting.
_TYPE_PATTERNS = {
    CellType.INTEGER: r"^-?[0-9]{1,18}\z",
    CellType.DECIMAL: r"^-?[0-9]++(?:\.[0-9]++)?\z",
    CellType.DOUBLE: r"^-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z",
    CellType.BOOLEAN: r"^(?:TRUE|FALSE)\z",
}
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_SLASH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
# Maps each date format field to its regex and the prefix added when converting it to ISO.
_DATE_FIELDS = {
    "yyyy": ("(?!0000)[0-9]{4}", ""),
    "yy": ("[0-9]{2}", "20"),
    **{letter: ("[0-9]{1,2}", "") for letter in "MdHms"},
    **{letter * 2: ("[0-9]{2}", "") for letter in "MdHms"},
}


def has_value_sql(text: str) -> str:
    """Build a null-safe predicate that a cell is neither empty nor a missing-value token."""
    return f"coalesce({text} NOT IN ('', {literal_list(MISSING_TOKENS)}), false)"


def parse_timestamp_sql(text: str, day_first: bool = False) -> str:
    """Build SQL to parse an ISO date (time optional) or a slash-separated date; null if invalid."""
    iso_replacement = literal("$3-$2-$1" if day_first else "$3-$1-$2")
    iso_pattern = literal(_ISO_TIMESTAMP_PATTERN)
    slash_pattern = literal(_SLASH_DATE_PATTERN)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {iso_pattern} THEN {text}
        WHEN {text} RLIKE {slash_pattern} THEN regexp_replace({text}, {slash_pattern}, {iso_replacement})
    END AS TIMESTAMP_NTZ)"""


def date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Return the regex and replacement that convert a format such as ``dd.MM.yy HH:mm`` to ISO.

    A single letter matches one or two digits and a doubled letter exactly two; ``yy`` maps to
    2000-2099. Other characters match literally. Raises ``ValueError`` if a field is unsupported
    or repeated, or if the year, month or day is missing.
    """
    pattern, replacements = "", {}
    for token in re.findall("y+|M+|d+|H+|m+|s+|.", date_format, re.DOTALL):
        if token[0] not in "yMdHms":
            pattern += re.escape(token)
        elif token in _DATE_FIELDS and token[0] not in replacements:
            field_pattern, prefix = _DATE_FIELDS[token]
            pattern += f"({field_pattern})"
            replacements[token[0]] = f"{prefix}${len(replacements) + 1}"
        else:
            raise ValueError(f"date spelling {date_format!r} cannot have {token!r}")
    if not set("yMd") <= set(replacements):
        raise ValueError(
            f"date spelling {date_format!r} needs a year, a month and a day"
        )
    return rf"^{pattern}\z", "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", 0) | replacements
    )


def _parse_with_format_sql(text: str, date_format: str) -> str:
    pattern, replacement = map(literal, date_format_to_regex(date_format))
    iso_text = f"if({text} RLIKE {pattern}, regexp_replace({text}, {pattern}, {replacement}), NULL)"
    return f"try_cast({iso_text} AS TIMESTAMP_NTZ)"


def cast_cell_sql(
    text: str,
    cell_type: CellType,
    day_first: bool = False,
    date_spellings: Sequence[str] = (),
) -> str:
    """Build SQL that casts cell text to ``cell_type``, returning null for invalid values.

    ``date_spellings`` lists fallback date formats, tried in order after the default formats
    until one produces a valid date.
    """
    if cell_type is CellType.TEXT:
        return text
    if cell_type is CellType.TIMESTAMP:
        fallback_exprs = [
            _parse_with_format_sql(text, date_format) for date_format in date_spellings
        ]
        return f"coalesce({', '.join([parse_timestamp_sql(text, day_first), *fallback_exprs])})"
    pattern = literal(_TYPE_PATTERNS[cell_type])
    target_type = cell_type.spark_type.simpleString()
    return (
        f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS {target_type}) END"
    )
