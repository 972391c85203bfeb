"""Jobs that expose each cleaning step's output, for tracing where a row or value was dropped.

Each job applies one more step than the previous one to all backlog sheets that match their report's
layout. Until the last step, a row's remaining cells are returned as a JSON array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import REPORTS, STOCK_IN
from tallyhouse.jobs.common import read_backlog
from tallyhouse.operators import sheets


def _run_steps_through(spark: SparkSession, data_dir: str, last_step: str) -> DataFrame:
    exports = read_backlog(spark, data_dir)
    well_formed = exports.sheets.filter(sheets.IS_WELL_FORMED)
    rows = exports.grid
    for name, step in sheets.build_cleaning_steps(well_formed, REPORTS).items():
        rows = step(rows)
        if name == last_step:
            break
    return rows.selectExpr(*sheets.SHEET_COLUMNS, "row_no", "to_json(cells) AS cells")


def skip_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each report's banner and column headers. Narrow and empty sheets are still included."""
    return _run_steps_through(spark, data_dir, "skip_header")


def skip_footer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each sheet's footer rows, counting back from its last non-empty row."""
    return _run_steps_through(spark, data_dir, "skip_footer")


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop subtotal rows from purchase and sales sheets."""
    return _run_steps_through(spark, data_dir, "drop_total_rows")


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that have no value in any of their report's columns."""
    return _run_steps_through(spark, data_dir, "drop_blank_rows")


def take_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop extra cells to the right of each report's columns."""
    return _run_steps_through(spark, data_dir, "take_leading_cells")


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty cells and missing-value tokens with null."""
    return _run_steps_through(spark, data_dir, "normalize_nulls")


def bind_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cells of each purchase line to named columns by position, without casting."""
    rows = read_backlog(spark, data_dir, [STOCK_IN]).data_rows(sheets.IS_WELL_FORMED)
    return sheets.bind_columns(rows, STOCK_IN, typed=False)
