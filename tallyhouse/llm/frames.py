"""Shared DataFrame utilities for corpus operators: columns, parallelism and scratch storage."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.sizing import get_default_parallelism, estimate_input_bytes
from tallyhouse.scratch import ScratchDir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_INPUT_BYTES = 32 << 20
_MIN_TASK_BYTES = 512 << 10


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def column_type(rows: DataFrame, name: str) -> str:
    return rows.schema[name].dataType.simpleString()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input that has too few files to use the available cores.

    Large inputs are returned unchanged so that their text is processed without a shuffle.
    """
    input_bytes = estimate_input_bytes(rows)
    num_partitions = min(get_default_parallelism(rows), input_bytes // _MIN_TASK_BYTES)
    if input_bytes <= _SMALL_INPUT_BYTES and num_partitions >= 2 * max(
        len(rows.inputFiles()), 1
    ):
        return rows.repartition(num_partitions)
    return rows


def broadcast_helper(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast a fixed-size helper so that workers reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(helper)))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class StepMaterializer(ScratchDir):
    """Materializes job steps as scratch tables, cleaning up shuffle files after each write.

    A materialized step is never recomputed, so the job's peak disk usage is that of its largest
    step rather than the sum of all steps.
    """

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().write(rows, partition_by)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` like :meth:`keep` and also return the row count."""
        materialized_df, metrics = self.keep_measured(rows, written="count(*)")
        return materialized_df, metrics["written"]
