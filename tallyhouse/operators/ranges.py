"""Range partitioning and sorting of wide rows without recomputing the input.

``repartitionByRange`` evaluates its entire input a second time for sampling, including every column
and join. This module derives range boundaries from quantiles of a sample of the key columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, pmod, struct, when
from pyspark.sql.types import ArrayType

from tallyhouse.functions.sql_text import quoted

_SAMPLED_KEYS_PER_RANGE = 300


def range_partition_by_keys(
    df: DataFrame, reference: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition and sort ``df`` using boundaries that split the ``reference`` keys evenly.

    A hot key that spans several ranges is distributed across them by a hash of the full row.
    """
    key_columns = [quoted(key) for key in keys]
    key = struct(
        *[col(name).alias(f"k{i}") for i, name in enumerate(key_columns)]
    ).alias("key")
    key_type = df.select(key).schema["key"].dataType
    quantiles = _compute_range_boundaries(
        reference.select(key.cast(key_type).alias("key")), num_partitions
    )
    if not quantiles:
        return df.repartition(1).sortWithinPartitions(*key_columns)
    upper_bounds = from_json(lit(f"[{','.join(quantiles)}]"), ArrayType(key_type))

    # Binary search for the first range whose upper bound is greater than or equal to the key.
    assigned = df.withColumn("_range", lit(0))
    range_id = col("_range")
    for power in reversed(range(len(quantiles).bit_length())):
        exceeds_bound = get(upper_bounds, range_id + (2**power - 1)) < key
        assigned = assigned.withColumn(
            "_range", when(exceeds_bound, range_id + 2**power).otherwise(range_id)
        )

    last_index = {bound: i for i, bound in enumerate(quantiles)}
    ranges_spanned = get(
        lit([last_index[bound] - i + 1 for i, bound in enumerate(quantiles)]), range_id
    )
    is_hot_key = (ranges_spanned > 1) & (get(upper_bounds, range_id) == key)
    salt = when(
        is_hot_key, pmod(F.hash(*map(quoted, df.columns)), ranges_spanned)
    ).otherwise(0)
    partitioned = assigned.withColumn("_range", range_id + salt).repartitionById(
        num_partitions, "_range"
    )
    return partitioned.drop("_range").sortWithinPartitions(*key_columns)


def _compute_range_boundaries(df: DataFrame, num_partitions: int) -> list[str]:
    """Return the upper-bound ``key`` of all but the last range as JSON, or ``[]`` for empty input."""
    if num_partitions == 1 or not (row_count := df.count()):
        return []
    sample = df.sample(
        min(_SAMPLED_KEYS_PER_RANGE * num_partitions / row_count, 1.0), seed=0
    )
    sorted_keys = sample.agg(expr("sort_array(collect_list(key)) AS keys"))
    upper_bound = f"to_json(keys[int(bigint(size(keys)) * n div {num_partitions})])"
    return sorted_keys.selectExpr(
        f"transform(sequence(1, {num_partitions - 1}), n -> {upper_bound})"
    ).first()[0]
