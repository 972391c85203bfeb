"""Jobs that clean and cast the backlog sheets without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import REPORTS, STOCK_IN, STOCK_OUT
from tallyhouse.functions.values import parse_timestamp_sql
from tallyhouse.jobs.common import read_backlog, read_backlog_batch
from tallyhouse.operators import sheets
from tallyhouse.spec import LoadSpec


def trim_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop headers, footers, totals and extra columns; return each value with its column name."""
    rows = read_backlog(spark, data_dir).data_rows(sheets.IS_WELL_FORMED)
    return sheets.explode_named_cells(rows, REPORTS).select(
        *sheets.SHEET_COLUMNS, "row_no", "column_name", "value"
    )


def preprocess_stock_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed purchase lines with lineage columns.

    Total rows are dropped and invalid dates become null.
    """
    return _read_typed_lines(spark, data_dir, STOCK_IN)


def preprocess_stock_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sales lines with lineage columns.

    Total rows, identified by a marker in the date column, are dropped.
    """
    return _read_typed_lines(spark, data_dir, STOCK_OUT)


def _read_typed_lines(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    return read_backlog_batch(spark, data_dir, spec).selectExpr(
        "sheet_id", "* EXCEPT (sheet_id)"
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase dates as month-first and day-first to show the effect of the wrong format."""
    rows = read_backlog(spark, data_dir, [STOCK_IN]).data_rows()
    date_columns = STOCK_IN.cleanup.lenient_columns
    comparison_sql = """CASE
        WHEN month_first = day_first THEN 'same'
        WHEN month_first <> day_first THEN 'ambiguous'
        WHEN month_first IS NOT NULL THEN 'month_first_only'
        WHEN day_first IS NOT NULL THEN 'day_first_only'
        ELSE 'invalid'
    END"""
    return (
        sheets.bind_columns(rows, STOCK_IN, typed=False)
        .unpivot(["sheet_id", "row_no"], date_columns, "column_name", "value")
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{parse_timestamp_sql('value')} AS month_first",
            f"{parse_timestamp_sql('value', day_first=True)} AS day_first",
        )
        .selectExpr("*", f"{comparison_sql} AS verdict")
    )
