"""Audit for key conflicts between exports from different accounting books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import KEYED_REPORTS
from tallyhouse.functions.sql_text import string_array_sql, literal
from tallyhouse.operators.joins import keys_not_null_sql, union_all
from tallyhouse.operators.merge import get_latest_per_key
from tallyhouse.plans.exports import TypedExports, read_workbook_grid
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_workbooks
from tallyhouse.spec import LINEAGE_COLUMNS


def audit_cross_book_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values across books, and the book whose row would be kept.

    Keys do not include the book, so only the latest row per key is stored. ``key`` is a JSON
    array of the key values, and ``books`` is the number of books that export the key.
    """
    grid = read_workbook_grid(
        read_workbooks(spark, data_dir).filter("area = 'raw'"), KEYED_REPORTS
    )
    exports = TypedExports(grid, KEYED_REPORTS, ScratchDir(spark))
    exported_df = union_all(
        exports.batch(spec)
        .filter(keys_not_null_sql(spec.keys))
        .selectExpr(
            *LINEAGE_COLUMNS,
            "sheet_id.book_id",
            f"{literal(spec.report)} AS report",
            f"to_json({string_array_sql(spec.keys)}) AS key",
            f"{string_array_sql(spec.value_columns)} AS texts",
        )
        for spec in KEYED_REPORTS
    )
    latest_per_book_df = get_latest_per_key(exported_df, ["report", "key", "book_id"])
    latest_per_key_df = get_latest_per_key(
        latest_per_book_df,
        ["report", "key"],
        books="count(*)",
        agree="min(texts) = max(texts)",
    )
    conflicts_df = latest_per_key_df.filter("NOT agree")
    return conflicts_df.selectExpr("report", "key", "books", "book_id AS winning_book")
