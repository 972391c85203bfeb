"""Strict RFC 8259 parsing of schemaless JSON strings of any size.

Spark's variant type is not used because it rejects duplicate keys, which are legal and do occur.
Strings are parsed in the JVM, whose parser is limited to 1,000 nesting levels and 50,000-character
keys. The Python fallback parses only rejected strings that may have hit one of these limits.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.json_tokens import tokenize, decode_string_token
from tallyhouse.functions.sql_text import literal

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_SAFE_DEPTH = 990
_SAFE_KEY_BYTES = 49_990
_STRING_MARKER = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value. Scalars and duplicate keys are allowed."""
    return _is_jvm_parsable(text) | _fallback_parse(text).isNotNull()


def json_type(text: Column, string_prefix: str = '"') -> Column:
    """Return the type of a valid JSON value: object, array, string, number, boolean or null."""
    other_types_sql = (
        "'{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null'"
    )
    type_by_prefix = expr(f"map({literal(string_prefix)}, 'string', {other_types_sql})")
    first_char = regexp_substr(coalesce(text, lit("null")), lit(r"\S"))
    return coalesce(type_by_prefix[first_char], lit("number"))


def has_key(text: Column, key: str) -> Column:
    """Check whether valid JSON is an object with this top-level key, regardless of its value."""
    may_contain_key = text.contains(key) | text.contains("\\")
    return coalesce(
        when(may_contain_key, array_contains(_object_keys(text), key)), lit(False)
    )


def json_size(text: Column) -> Column:
    """Count the distinct keys of a valid object or the elements of an array; null otherwise."""
    elements = coalesce(
        _fallback_parse(text).json_type,
        from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
    )
    items = when(json_type(text) == "array", elements).when(
        json_type(text) == "object", array_distinct(_object_keys(text))
    )
    return array_size(items).cast("bigint")


def json_members(text: Column) -> Column:
    """Return the ``key`` and ``json_type`` of each member of a valid object; null otherwise.

    Duplicate keys are preserved.
    """
    # Spark returns values as strings, so mark JSON strings to distinguish "1" from 1.
    marked_text = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')

    def describe_member(member: Column) -> Column:
        key = substr(member.key, lit(2))
        return struct(
            key.alias("key"), json_type(member.value, _STRING_MARKER).alias("json_type")
        )

    members = transform(map_entries(_parse_as_map(marked_text)), describe_member)
    return when(
        json_type(text) == "object",
        coalesce(_fallback_parse(text, marked_text), members),
    )


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to a single-line JSON object, keeping nulls and not escaping accents."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _is_jvm_parsable(text: Column) -> Column:
    """Check whether the JVM parser accepts the text as exactly one JSON value.

    Spark ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array with its hash as a sentinel, which must parse as the second and last element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_text = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    items = from_json(wrapped_text, "array<string>", _STRICT_JSON_OPTIONS)
    return coalesce(F.slice(items, 2, 2) == array(sentinel), lit(False))


def _parse_as_map(text: Column) -> Column:
    return from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)


def _object_keys(text: Column) -> Column:
    return coalesce(_fallback_parse(text).key, map_keys(_parse_as_map(text)))


def _fallback_parse(text: Column, jvm_input: Column | None = None) -> Column:
    """Parse top-level entries in Python if valid JSON exceeds the JVM limits; null otherwise."""
    size = octet_length(text)
    open_bracket_count = size - octet_length(replace(replace(text, lit("[")), lit("{")))
    may_exceed_limits = (size > _SAFE_KEY_BYTES) | (size > 2 * _SAFE_DEPTH) & (
        open_bracket_count > _SAFE_DEPTH
    )
    rejected_text = when(
        may_exceed_limits & ~_is_jvm_parsable(text if jvm_input is None else jvm_input),
        text,
    )
    return arrow_udf(
        _parse_top_level_batch, "array<struct<key: string, json_type: string>>"
    )(rejected_text)


def _parse_top_level_batch(texts: pa.Array) -> pa.Array:
    entry_type = pa.struct({"key": pa.string(), "json_type": pa.string()})
    return pa.array(
        [text and _parse_top_level(text) for text in texts.to_pylist()],
        pa.list_(entry_type),
    )


def _parse_top_level(text: str) -> list[tuple[str | None, str]] | None:
    entries, key = [], None
    try:
        for kind, lexeme, depth in tokenize(text):
            if depth == 1 and kind == "key":
                key = decode_string_token(lexeme)
            elif depth == 1 and kind != "close":
                entries.append((key, kind))
    except ValueError:
        return None
    return entries
