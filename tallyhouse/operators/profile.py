"""Column profiling for reports: type inference and maximum value lengths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql_text import quoted
from tallyhouse.functions.values import CellType, cast_cell_sql
from tallyhouse.operators import sheets
from tallyhouse.spec import LoadSpec

# Maps each inferred type name to its cell type.
INFERRED_TYPES = {
    "bigint": CellType.INTEGER,
    "double": CellType.DOUBLE,
    "timestamp": CellType.TIMESTAMP,
    "boolean": CellType.BOOLEAN,
    "string": CellType.TEXT,
}


def infer_types(cells: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the narrowest ``inferred_type`` and the ``non_null`` count per group of named cells.

    Inference uses each cell's stored kind, not its appearance: a text phone number stays text.
    """
    is_integer = f"{cast_cell_sql('value', CellType.INTEGER)} IS NOT NULL"
    inferred_type = f"""CASE
        WHEN bool_and(kind = 'n' AND {is_integer}) THEN 'bigint'
        WHEN bool_and(kind = 'n') THEN 'double'
        WHEN bool_and(kind = 'd') THEN 'timestamp'
        WHEN bool_and(kind = 'b') THEN 'boolean'
        ELSE 'string'
    END"""
    return (
        cells.withColumn("kind", expr("coalesce(get(kinds, at), 's')"))
        .groupBy(*group_columns)
        .agg(expr(f"{inferred_type} AS inferred_type"), expr("count(*) AS non_null"))
    )


def with_inferred_types(spec: LoadSpec, grid: DataFrame) -> LoadSpec:
    """Return the spec with missing column types inferred from all of its accepted sheets."""
    if all(spec.types.values()):
        return spec
    specs = [spec]
    accepted = sheets.validate_sheets(
        sheets.filter_by_reports(grid, specs), specs
    ).filter(sheets.IS_ACCEPTED)
    cells = sheets.explode_named_cells(sheets.data_rows(grid, accepted, specs), specs)
    # Safe to collect: at most one row per column of the spec.
    inferred_types = {
        name: type_name
        for name, type_name, _ in infer_types(cells, ["column_name"]).collect()
    }
    columns = {
        name: cell_type or INFERRED_TYPES[inferred_types.get(name, "string")]
        for name, cell_type in spec.types.items()
    }
    return replace(spec, columns=columns)


def longest_values(df: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    """Return the maximum value length of each text column, in code points."""
    max_lengths = [f"max(length({quoted(name)})) AS {quoted(name)}" for name in columns]
    return df.selectExpr(*max_lengths).first().asDict() if columns else {}
