"""Approximate profiles of the large tables. Only sketches are shuffled, never rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, percentile_approx

from tallyhouse.catalog import LOOKUPS, REPORTS, STOCK_IN, STOCK_OUT
from tallyhouse.functions.amounts import month_start_sql
from tallyhouse.functions.sql_text import literal, quoted
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.sources.tables import read_stored_table
from tallyhouse.spec import LoadSpec

PERCENTILES = (1, 50, 90, 99)
PURCHASE_AMOUNT_COLUMNS = ("ordered_quantity", "unit_price", "purchase_value")
JOIN_COLUMNS = (
    (STOCK_IN, ("supplier_code", "good_code")),
    (STOCK_OUT, ("customer_code", "good_code")),
)


def _aggregate_per_column(
    df: DataFrame,
    spec: LoadSpec,
    column_names: Sequence[str],
    build_agg_sql: Callable[[str], str],
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_agg_sql``, in a single scan."""
    column_structs = [
        f"struct({literal(name)} AS column_name, {build_agg_sql(quoted(name))})"
        for name in column_names
    ]
    aggregated = df.selectExpr(f"array({', '.join(column_structs)}) AS columns")
    return aggregated.selectExpr(
        f"{literal(spec.report)} AS table_name", "inline(columns)"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of the six large tables.

    The HyperLogLog sketches use 2**14 registers, giving a standard error of 0.8 percent.
    """

    def build_profile_sql(column: str) -> str:
        sketch_sql = (
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), 14)"
        )
        return f"""
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            hll_sketch_estimate({sketch_sql}) AS approx_distinct
        """

    return union_all(
        _aggregate_per_column(
            read_stored_table(spark, data_dir, spec),
            spec,
            spec.table_schema.names,
            build_profile_sql,
        )
        for spec in REPORTS
        if spec not in LOOKUPS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier, customer and product codes in roughly 1 percent or more of a table's rows.

    The sketch error is below 0.1 percent of the row count, so a 0.75 percent threshold keeps every
    code at or above 1 percent and none below 0.5 percent. At most 134 codes per column can qualify.
    """

    def build_top_k_sql(column: str) -> str:
        return f"count(*) AS row_count, approx_top_k({column}, 200, 4096) AS frequent"

    candidates = union_all(
        _aggregate_per_column(
            read_stored_table(spark, data_dir, spec),
            spec,
            column_names,
            build_top_k_sql,
        )
        for spec, column_names in JOIN_COLUMNS
    )
    return (
        candidates.selectExpr("*", "inline(frequent) AS (value, approx_rows)")
        .filter("value IS NOT NULL AND approx_rows >= 0.0075 * row_count")
        .select("table_name", "column_name", "value", "approx_rows")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly purchase quantity, price and value quantiles, within 0.01 percent in rank."""
    group_keys = ["month", "column_name"]
    amounts = (
        read_stored_table(spark, data_dir, STOCK_IN)
        .withColumn("month", expr(month_start_sql("order_date")))
        .unpivot("month", PURCHASE_AMOUNT_COLUMNS, "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("estimate", col("value").cast("double"))
    )
    quantiles = percentile_approx(
        "estimate", [percentile / 100 for percentile in PERCENTILES], 10_000
    )
    estimates = (
        amounts.groupBy(*group_keys)
        .agg(expr("count(*) AS n"), quantiles.alias("quantiles"))
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{PERCENTILES}, quantiles)) AS (percent, estimate)",
        )
    )
    # The sketch uses doubles, which cannot hold 20 digits, so a second pass recovers the exact
    # amounts. Broadcasting is safe: there are twelve estimates per month regardless of table size.
    return (
        null_safe_join(amounts, broadcast(estimates), [*group_keys, "estimate"])
        .groupBy(*group_keys, "percent", "n")
        .agg(expr("min(value) AS value"))
    )
