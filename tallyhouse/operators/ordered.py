"""Skew-resistant running aggregates, ranks and as-of joins.

A window partitioned by key would sort a hot key in a single task. These operators split the sort
order into *buckets* instead. The window runs within each bucket, seeded with the aggregate of all
preceding buckets, which is computed by a second window over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import (
    keys_not_null_sql,
    lookup_join,
    null_safe_join,
    union_all,
)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    aggregate: str,
    value: str,
) -> DataFrame:
    """Add ``running``, the cumulative aggregate of ``value`` per key, including the current row.

    ``order``, ``bucket`` and ``value`` are SQL expressions; ``aggregate`` is sum, min or max.
    ``bucket`` must be non-decreasing in ``order``, and ``order`` must be unique within each key.
    """
    df = df.selectExpr(
        "*",
        f"{order} AS _order",
        f"{bucket} AS _bucket",
        f"{value} AS _value",
        "true AS _real",
    )
    agg_expr = expr(f"{aggregate}(_value)")
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, "_bucket")
        .agg(agg_expr.alias("_value"))
        .select(*keys, "_bucket", agg_expr.over(preceding_buckets).alias("_value"))
    )
    # Seed rows have null _real and _order, so each sorts first in its bucket.
    within_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_real", "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([df, seed_rows])
        .withColumn("running", agg_expr.over(within_bucket))
        .filter("_real")
        .drop("_order", "_bucket", "_value", "_real")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    span: str,
) -> DataFrame:
    """Add ``latest``, the ``time`` and ``value`` of the last history row at or before each row.

    Rows are matched on ``keys``, and ties on time are broken by the greatest value. Null keys,
    times and values never match. ``span`` is the bucket interval, such as ``1 DAY``: a window
    partition is bounded by a key's distinct times within one bucket, or by its number of buckets.
    """
    join_keys = [*keys, time]
    valid_history = history.filter(keys_not_null_sql([*join_keys, value])).select(
        *join_keys, value
    )
    lookup_times = df.filter(keys_not_null_sql(join_keys)).select(*join_keys)
    timeline = (
        union_all([valid_history, lookup_times])
        .groupBy(*join_keys)
        .agg(F.max(value).alias(value), expr(f"bool_or({value} IS NULL) AS _asked"))
    )
    forward_filled = with_running_aggregate(
        timeline,
        keys,
        order=time,
        bucket=f"({time} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {span}",
        aggregate="max",
        value=f"if({value} IS NULL, NULL, struct({time}, {value}))",
    )
    return lookup_join(
        df,
        forward_filled.filter("_asked").selectExpr(*join_keys, "running AS latest"),
        join_keys,
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], amount_column: str, rank_column: str
) -> DataFrame:
    """Add the descending rank of each non-null amount within its key, leaving gaps after ties.

    Buckets are logarithmic, each about 0.1% of the amount wide, so even 38-digit amounts need
    fewer than 200,000 buckets. Equal amounts are aggregated before sorting.
    """
    tie_counts = df.groupBy(*keys, amount_column).agg(expr("count(*) AS ties"))
    bucket = f"-signum({amount_column}) * floor(1000 * log1p(abs({amount_column})))"
    running_counts = with_running_aggregate(
        tie_counts, keys, f"-{amount_column}", bucket, "sum", "ties"
    )
    ranks = running_counts.selectExpr(
        *keys, amount_column, f"running - ties + 1 AS {rank_column}"
    )
    return null_safe_join(df, ranks, [*keys, amount_column])
