"""Size estimates and partitioning heuristics. Only :func:`estimate_sort_partitions` may run a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# By default, Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20

# Target cells (rows times columns) per sort task: about 150 MB of numbers and short strings.
TASK_CELLS = 8 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of the sources that ``df`` reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_get_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``df`` in a join."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate how many partitions ``df`` needs for each to be sorted in memory.

    On-disk size is unreliable because repetitive data expands 20x or more when decoded, so this
    counts the rows unless the input is too small for Spark to split.
    """
    if estimate_input_bytes(df) < _MIN_SPLIT_BYTES:
        return 1
    num_cells = df.count() * len(df.columns)
    if num_cells < TASK_CELLS:
        return 1
    return max(
        num_cells // TASK_CELLS + 1,
        min(get_default_parallelism(df), 4 * num_cells // TASK_CELLS),
    )


def repartition_small_input(
    df: DataFrame, partition_bytes: int, *partition_cols: str
) -> DataFrame:
    """Split a small input into one partition per ``partition_bytes`` if Spark would use far fewer.

    Intended for expensive per-row work. An input whose file layout already uses at least half of
    the cores is never shuffled.
    """
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(get_default_parallelism(df), input_bytes // partition_bytes)
    if num_partitions > 2 * (
        input_bytes // _MIN_SPLIT_BYTES + 1
    ) and num_partitions > 2 * len(df.inputFiles()):
        return df.repartition(num_partitions, *partition_cols)
    return df


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
