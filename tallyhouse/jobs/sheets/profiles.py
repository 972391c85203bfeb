"""Jobs that profile column types and lengths in the backlog to help write specs and size tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.catalog import REPORTS
from tallyhouse.functions.sql_text import literal_list
from tallyhouse.jobs.common import read_backlog
from tallyhouse.operators import sheets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profile import infer_types


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's column types from all values, using ``void`` for empty columns."""
    exports = read_backlog(spark, data_dir)
    keys = [*sheets.SHEET_COLUMNS, "column_name"]
    cells = sheets.explode_named_cells(
        exports.data_rows(sheets.IS_WELL_FORMED), REPORTS
    )
    all_columns = exports.sheets.filter(sheets.IS_WELL_FORMED).selectExpr(
        *sheets.SHEET_COLUMNS, f"explode({sheets.column_names(REPORTS)}) AS column_name"
    )
    return lookup_join(all_columns, infer_types(cells, keys), keys).selectExpr(
        *keys,
        "nvl(inferred_type, 'void') AS inferred_type",
        "nvl(non_null, 0) AS non_null",
    )


def profile_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and maximum length, in code points, of each text column."""
    pairs = [
        literal_list((spec.report, name))
        for spec in REPORTS
        for name in spec.text_columns
    ]
    text_columns = spark.sql(
        f"VALUES ({'), ('.join(pairs)}) AS text_columns(report, column_name)"
    )
    lengths = (
        sheets.explode_named_cells(read_backlog(spark, data_dir).data_rows(), REPORTS)
        .groupBy(*text_columns.columns)
        .agg(expr("count(*) AS non_null"), expr("max(length(value)) AS max_len"))
    )
    return lookup_join(text_columns, lengths, text_columns.columns).fillna(
        0, "non_null"
    )
