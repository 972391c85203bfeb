"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss and truncates the lineage of iterative jobs. It also
has a known size, so Spark broadcasts it only when it is below the broadcast threshold and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.files import TemporaryFolder


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; local sessions default to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory for the intermediate results of one operation.

    When used as a context manager, it is removed on exit. Operations that return a lazy DataFrame
    backed by their intermediate results leave the directory in place.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``rows`` to a new Parquet directory and return its path."""
        path = self.path(uuid.uuid4().hex)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(path, partitionBy=list(partition_by) or None)
        return path

    def keep(self, rows: DataFrame, **write_options: Sequence[str]) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame backed by the written files."""
        return self.spark.read.schema(rows.schema).parquet(
            self.write(rows, **write_options)
        )

    def keep_measured(
        self, rows: DataFrame, /, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`keep`, but also compute the SQL aggregates ``metric_exprs`` in one pass."""
        observation = Observation()
        aggregates = [expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
        materialized_df = self.keep(rows.observe(observation, *aggregates))
        return materialized_df, observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch directory and return a DataFrame backed by those files."""
    return ScratchDir(rows.sparkSession).keep(rows)
