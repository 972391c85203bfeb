"""Validate, clean and convert cell grids into typed rows.

A *grid* has one row per sheet row: the sheet identifiers (``SHEET_COLUMNS``), ``row_no``, ``cells``
and optionally ``kinds``. A grid can hold sheets from many reports, each parsed with its own spec.

No step collects a whole sheet into one partition. Sheet-level properties (last row, width, type
mismatches) are computed in a single partial aggregation and joined back to the rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql_text import literal, literal_list, quoted
from tallyhouse.functions.values import CellType, has_value_sql, cast_cell_sql
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.spec import LINEAGE_COLUMNS, TOTAL_MARKER, LoadSpec

Specs = Sequence[LoadSpec]

SHEET_COLUMNS = ("sheet_id", "run_at", "report")

IS_ACCEPTED = "status = 'accepted'"
# Sheets that match their report's layout, with or without type mismatches.
IS_WELL_FORMED = "status IN ('accepted', 'misfit')"

# The 1-based position of a row's last non-empty cell, or 0 if the row is empty.
ROW_WIDTH = """CASE
    WHEN try_element_at(cells, -1) <> '' THEN size(cells)
    ELSE coalesce(array_max(transform(cells, (cell, at) -> if(cell <> '', at + 1, 0))), 0)
END"""


def report_setting_sql(
    specs: Specs, get_setting: Callable[[LoadSpec], object], sql_type: str = "int"
) -> str:
    """Build SQL that looks up a spec setting by a row's ``report``; null for unknown reports."""
    settings_json = json.dumps({spec.report: get_setting(spec) for spec in specs})
    return f"from_json({literal(settings_json)}, 'map<string, {sql_type}>')[report]"


def header_rows(specs: Specs) -> str:
    return report_setting_sql(specs, lambda spec: spec.header_rows)


def last_body_row_sql(specs: Specs) -> str:
    return f"last_row - {report_setting_sql(specs, lambda spec: spec.footer_rows)}"


def column_count_sql(specs: Specs) -> str:
    return report_setting_sql(specs, lambda spec: len(spec.names))


def column_names(specs: Specs) -> str:
    return report_setting_sql(specs, lambda spec: spec.names, "array<string>")


def is_total_row_sql(specs: Specs) -> str:
    """Build a SQL predicate for an exact match on the total marker. It never evaluates to null."""

    def get_marker_position(spec: LoadSpec) -> int | None:
        column = spec.cleanup.total_column
        return spec.names.index(column) if column else None

    return f"(get(cells, {report_setting_sql(specs, get_marker_position)}) <=> {literal(TOTAL_MARKER)})"


def is_value_sql(cell: str, specs: Specs) -> str:
    """Build a SQL predicate that excludes empty cells and the report's missing-value tokens."""
    if not any(spec.missing_tokens for spec in specs):
        return has_value_sql(cell)
    missing_tokens = report_setting_sql(
        specs, lambda spec: list(spec.missing_tokens), "array<string>"
    )
    return f"({has_value_sql(cell)} AND NOT array_contains({missing_tokens}, {cell}) <=> true)"


def has_value(specs: Specs) -> str:
    """Build a SQL predicate for rows with a value in at least one of their report's columns."""
    return f"exists(slice(cells, 1, {column_count_sql(specs)}), cell -> {is_value_sql('cell', specs)})"


def type_mismatch_columns_sql(specs: Specs, lenient_too: bool = False) -> str:
    """Build SQL that lists the columns of a row whose value cannot be cast to the column type."""
    cast_ids = {}

    def get_typed_columns(spec: LoadSpec) -> list[dict]:
        columns = []
        for position, (name, cell_type) in enumerate(spec.types.items()):
            is_lenient = name in spec.cleanup.lenient_columns
            if cell_type not in (None, CellType.TEXT) and (
                lenient_too or not is_lenient
            ):
                cast_expr = cast_cell_sql(
                    "get(cells, col.at)", cell_type, spec.day_first, spec.date_spellings
                )
                cast_id = cast_ids.setdefault(cast_expr, len(cast_ids))
                columns.append(
                    {
                        "at": position,
                        "name": name,
                        "type": cell_type.value,
                        "lenient": is_lenient,
                        "by": cast_id,
                    }
                )
        return columns

    fields = "at: int, name: string, type: string, lenient: boolean, by: int"
    columns = report_setting_sql(specs, get_typed_columns, f"array<struct<{fields}>>")
    cast_failures = [
        f"(col.by = {cast_id} AND isnull({cast_expr}))"
        for cast_expr, cast_id in cast_ids.items()
    ]
    condition = f"{is_value_sql('get(cells, col.at)', specs)} AND ({' OR '.join(cast_failures) or 'false'})"
    return f"filter({columns}, col -> {condition})"


def filter_by_reports(df: DataFrame, specs: Specs) -> DataFrame:
    """Keep the rows whose ``report`` matches one of the specs."""
    return df.filter(f"report IN ({literal_list(spec.report for spec in specs)})")


def with_row_checks(grid: DataFrame, specs: Specs) -> DataFrame:
    """Add row checks: ``unreadable``, ``width``, ``is_data`` (no footer check) and ``misfits``."""
    return grid.selectExpr(
        "*",
        "cells IS NULL AS unreadable",
        f"{ROW_WIDTH} AS width",
        f"row_no > {header_rows(specs)} AND NOT {is_total_row_sql(specs)} AND {has_value(specs)}"
        " AS is_data",
        f"size({type_mismatch_columns_sql(specs)}) > 0 AS misfits",
    )


def summarize_row_checks(row_checks: DataFrame, specs: Specs) -> DataFrame:
    """Aggregate :func:`with_row_checks` output per sheet: ``status``, ``last_row``, ``width``.

    Statuses in order of precedence are unreadable, empty, unknown (no spec for the report), narrow,
    misfit and accepted. ``misfit_row`` is the first data row with a type mismatch.
    """
    sheet_stats = row_checks.groupBy(*SHEET_COLUMNS).agg(
        expr("bool_or(unreadable) AS unreadable"),
        expr("max(if(width > 0, row_no, 0)) AS last_row"),
        expr("max(width) AS width"),
        expr("min(row_no) FILTER (WHERE is_data AND misfits) AS misfit_row"),
    )
    has_body_mismatch = f"misfit_row <= {last_body_row_sql(specs)}"
    return sheet_stats.selectExpr(
        *SHEET_COLUMNS,
        f"""CASE
            WHEN unreadable THEN 'unreadable'
            WHEN width = 0 THEN 'empty'
            WHEN {column_count_sql(specs)} IS NULL THEN 'unknown'
            WHEN width < {column_count_sql(specs)} THEN 'narrow'
            WHEN {has_body_mismatch} THEN 'misfit'
            ELSE 'accepted'
        END AS status""",
        "if(unreadable, NULL, last_row) AS last_row",
        "if(unreadable, NULL, width) AS width",
        f"if({has_body_mismatch}, misfit_row, NULL) AS misfit_row",
    )


def validate_sheets(grid: DataFrame, specs: Specs) -> DataFrame:
    """Validate every sheet in a grid. See :func:`summarize_row_checks` for the result columns."""
    return summarize_row_checks(with_row_checks(grid, specs), specs)


def skip_header(grid: DataFrame, specs: Specs) -> DataFrame:
    """Drop the banner and header rows. Blank rows count toward the offset even if not stored."""
    return grid.filter(f"row_no > {header_rows(specs)}")


def skip_footer(grid: DataFrame, sheets: DataFrame, specs: Specs) -> DataFrame:
    """Keep the rows of ``sheets`` above the footer, regardless of the footer's content."""
    sheet_bounds = sheets.selectExpr(
        *SHEET_COLUMNS, f"{last_body_row_sql(specs)} AS last_body_row"
    )
    return null_safe_join(
        grid, sheet_bounds, SHEET_COLUMNS, "left_semi", also="row_no <= last_body_row"
    )


def drop_total_rows(grid: DataFrame, specs: Specs) -> DataFrame:
    """Drop the subtotal rows. Rows with a missing or misspelled marker are kept."""
    return grid.filter(f"NOT {is_total_row_sql(specs)}")


def drop_blank_rows(grid: DataFrame, specs: Specs) -> DataFrame:
    """Drop the rows without a value in their report's columns. Whitespace counts as a value."""
    return grid.filter(has_value(specs))


def take_leading_cells(grid: DataFrame, specs: Specs) -> DataFrame:
    """Truncate ``cells`` to the report's column count."""
    return grid.withColumn("cells", expr(f"slice(cells, 1, {column_count_sql(specs)})"))


def normalize_nulls(grid: DataFrame, specs: Specs = ()) -> DataFrame:
    """Replace empty cells and missing-value tokens (default and per-spec) with null."""
    cells = f"transform(cells, cell -> if({is_value_sql('cell', specs)}, cell, NULL))"
    return grid.withColumn("cells", expr(cells))


def build_cleaning_steps(
    sheets: DataFrame, specs: Specs
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the ordered, named transforms that reduce a grid to the data rows of ``sheets``."""
    return {
        "skip_header": partial(skip_header, specs=specs),
        "skip_footer": partial(skip_footer, sheets=sheets, specs=specs),
        "drop_total_rows": partial(drop_total_rows, specs=specs),
        "drop_blank_rows": partial(drop_blank_rows, specs=specs),
        "take_leading_cells": partial(take_leading_cells, specs=specs),
        "normalize_nulls": partial(normalize_nulls, specs=specs),
    }


def data_rows(grid: DataFrame, sheets: DataFrame, specs: Specs) -> DataFrame:
    """Return the cleaned data rows of ``sheets`` as a grid of uncast strings."""
    df = filter_by_reports(grid, specs)
    for step in build_cleaning_steps(filter_by_reports(sheets, specs), specs).values():
        df = step(df)
    return df


def explode_named_cells(df: DataFrame, specs: Specs) -> DataFrame:
    """Explode data rows to one row per non-null cell: position ``at``, ``column_name``, ``value``."""
    return (
        df.selectExpr("*", "posexplode(cells) AS (at, value)")
        .filter("value IS NOT NULL")
        .withColumn("column_name", expr(f"get({column_names(specs)}, at)"))
        .drop("cells")
    )


def build_column_expressions(spec: LoadSpec, typed: bool = True) -> dict[str, str]:
    """Build SQL that selects each report column by position and, if ``typed``, casts it."""
    date_options = spec.day_first, spec.date_spellings
    return {
        name: cast_cell_sql(
            f"get(cells, {position})",
            cell_type if typed else CellType.TEXT,
            *date_options,
        )
        for position, (name, cell_type) in enumerate(spec.types.items())
    }


def bind_columns(df: DataFrame, spec: LoadSpec, typed: bool = True) -> DataFrame:
    """Project one report's data rows to its named columns plus ``LINEAGE_COLUMNS``."""
    column_exprs = build_column_expressions(spec, typed)
    return df.selectExpr(
        *LINEAGE_COLUMNS,
        *(f"{sql} AS {quoted(name)}" for name, sql in column_exprs.items()),
    )
