"""Flatten JSON bodies into typed rows, inferring the schema from the data."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from tallyhouse.functions.json_tokens import (
    CONTAINER_TYPES,
    Token,
    tokenize,
    decode_string_token,
)
from tallyhouse.functions.sql_text import literal, quoted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MASK = "***"

# Formats that round-trip through a cast, either unchanged or as the same numeric value.
_PLAIN_NUMBER_PATTERN = r"^-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"
_SHORT_NUMBER_PATTERN = (
    r"^-?(?=[0-9.]{1,15}(?:[eE]|\z))(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?\d\d?)?\z"
)
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_TIMESTAMP_NTZ_PATTERN = r"^\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"

Fields = dict[str, tuple[str, bool]]


def explode_json_records(df: DataFrame, secret_key: str | None = None) -> DataFrame:
    """Explode the valid JSON ``body`` into one row per record, with ``record_no`` and ``fields``.

    Records are the elements of a body's outermost arrays; a body without any is a single record.
    Each record has its own fields plus those outside the arrays, at any object nesting depth.
    ``fields`` maps a dotted path to its ``text`` and an ``is_string`` flag. Arrays nested in a
    record remain JSON text. Values are masked wherever the lowercased key equals ``secret_key``.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name != "body"]

    @arrow_udf("array<map<string, struct<text: string, is_string: boolean>>>")
    def parse_bodies_udf(bodies: pa.Array) -> pa.Array:
        return _parse_bodies(bodies, secret_key)

    exploded = df.select(
        *passthrough_cols, posexplode(parse_bodies_udf("body")).alias("at", "fields")
    )
    return exploded.selectExpr(*passthrough_cols, "at + 1 AS record_no", "fields")


def column_types(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer a schema for each group of :func:`explode_json_records` rows.

    ``columns`` lists each ``path`` with the narrowest SQL ``type`` that holds all its values
    losslessly. Strings count as numeric only if they use JSON number syntax and the column also
    contains actual JSON numbers.
    """

    def all_match_sql(pattern: str) -> str:
        return f"bool_and(text RLIKE {literal(pattern)})"

    def when_castable_sql(pattern: str, sql_type: str) -> str:
        is_castable = f"text RLIKE {literal(pattern)} AND try_cast(text AS {sql_type}) IS NOT NULL"
        return f"WHEN bool_and({is_castable}) THEN '{sql_type}'"

    integer_part = "substring_index(text, '.', 1)"
    digits = f"max(length({integer_part}) - int(startswith(text, '-')))"
    scale = f"greatest(max(length(text) - length({integer_part})) - 1, 0)"
    sql_type = f"""CASE
        {when_castable_sql(_DATE_PATTERN, "date")}
        {when_castable_sql(_TIMESTAMP_NTZ_PATTERN, "timestamp_ntz")}
        {when_castable_sql(_UTC_TIMESTAMP_PATTERN, "timestamp")}
        WHEN bool_and(is_string) THEN 'string'
        WHEN bool_and(text IN ('true', 'false')) THEN 'boolean'
        WHEN {all_match_sql(_PLAIN_NUMBER_PATTERN)} AND {scale} = 0 AND {digits} <= 18 THEN 'bigint'
        WHEN {all_match_sql(_PLAIN_NUMBER_PATTERN)} AND {digits} + {scale} <= 38
            THEN format_string('decimal(38,%d)', {scale})
        WHEN {all_match_sql(_SHORT_NUMBER_PATTERN)} THEN 'double'
        ELSE 'string'
    END"""
    return (
        records.selectExpr(*group_cols, "explode_outer(fields) AS (path, value)")
        .select(*group_cols, "path", "value.*")
        .groupBy(*group_cols, "path")
        .agg(expr(f"{sql_type} AS type"))
        .groupBy(*group_cols)
        .agg(
            expr(
                "sort_array(collect_list(nvl2(path, struct(path, type), NULL))) AS columns"
            )
        )
    )


def fields_to_columns(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Expand the ``fields`` map of :func:`explode_json_records` into one typed column per path."""
    passthrough_cols = [name for name in records.columns if name != "fields"]
    cast_exprs = [
        f"CAST(fields[{literal(path)}].text AS {types[path]}) AS {quoted(name)}"
        for path, name in _assign_column_names(types, taken=passthrough_cols).items()
    ]
    return records.selectExpr(*map(quoted, passthrough_cols), *cast_exprs)


def _assign_column_names(paths: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    names, taken = {}, set(taken)
    for path in paths:
        name = re.sub(r"\W+", "_", path.lower()).strip("_") or "value"
        while name in taken:
            name += "_"
        taken.add(name)
        names[path] = name
    return names


def _parse_bodies(bodies: pa.Array, secret_key: str | None) -> pa.Array:
    field_type = pa.struct({"text": pa.string(), "is_string": pa.bool_()})
    parsed = [
        _parse_records(_mask_secrets(tokenize(body), secret_key))
        for body in bodies.to_pylist()
    ]
    return pa.array(parsed, pa.list_(pa.map_(pa.string(), field_type)))


def _mask_secrets(tokens: Iterator[Token], secret_key: str | None) -> Iterator[Token]:
    for kind, lexeme, depth in tokens:
        yield kind, lexeme, depth
        if kind == "key" and decode_string_token(lexeme).lower() == secret_key:
            _consume_json_value(next(tokens), tokens)
            yield "string", f'"{MASK}"', depth


def _consume_json_value(first_token: Token, tokens: Iterator[Token]) -> str:
    """Consume the tokens of one value and return it as compact JSON text."""
    kind, lexeme, depth = first_token
    parts, follows_value = [lexeme], False
    for inner_kind, inner_lexeme, inner_depth in (
        tokens if kind in CONTAINER_TYPES else ()
    ):
        comma = "," * (follows_value and inner_kind != "close")
        colon = ":" * (inner_kind == "key")
        parts.append(comma + inner_lexeme + colon)
        follows_value = inner_kind not in ("key", *CONTAINER_TYPES)
        if inner_depth == depth:
            break
    return "".join(parts)


def _parse_records(tokens: Iterator[Token]) -> list[Fields]:
    shared_fields: Fields = {}
    records: list[Fields] = []
    # Track the path of each open container and the depth of the array being exploded.
    path_stack: list[str] = []
    path = ""
    array_depth = None
    fields = shared_fields
    for token in tokens:
        kind, lexeme, depth = token
        if kind == "key":
            escaped_key = (
                decode_string_token(lexeme).replace("\\", "\\\\").replace(".", "\\.")
            )
            path = f"{path_stack[-1]}.{escaped_key}"
            continue
        if kind == "close":
            path_stack.pop()
            if depth == array_depth:
                array_depth, fields = None, shared_fields
            continue
        if depth - 1 == array_depth:
            path, fields = path_stack[-1], {}
            records.append(fields)
        # For duplicate keys, keep the last value.
        fields.pop(path[1:], None)
        if kind == "object" or kind == "array" and array_depth is None:
            path_stack.append(path)
            array_depth = depth if kind == "array" else array_depth
        elif kind == "string":
            fields[path[1:]] = decode_string_token(lexeme), True
        elif kind != "null":
            fields[path[1:]] = _consume_json_value(token, tokens), False
    return [shared_fields | record for record in records] or [shared_fields]
