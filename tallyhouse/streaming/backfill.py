"""Replay stored data through a streaming job in batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.files import Folder
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.scratch import ScratchDir
from tallyhouse.streaming.landing import landing_path_column, write_files


class Backfill:
    """Stage stored data and move it into a streaming input directory one batch at a time.

    The job restarts from its checkpoint for each batch, as it would under a scheduler.
    """

    def __init__(self, spark: SparkSession, num_batches: int = 3) -> None:
        self._spark = spark
        self._deliveries = num_batches
        self._root = Folder(spark, ScratchDir(spark).path("backfill"))
        self._held = f"{self._root.path}/held"
        self.inbox = f"{self._root.path}/inbox"
        Folder(spark, self.inbox).create()

    def of_rows(self, df: DataFrame, together: str | None = None) -> DataFrame:
        """Stage ``df`` and return a streaming DataFrame that replays its rows in arbitrary order.

        Rows with the same value in the column named by ``together`` arrive in the same batch.
        """
        partition_key = (
            xxhash64(together) if together else monotonically_increasing_id()
        )
        batched_df = df.withColumn(
            "delivery", pmod(partition_key, lit(self._deliveries))
        )
        batched_df.write.partitionBy("delivery").parquet(self._held)
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.inbox)

    def of_workbooks(self, workbooks_df: DataFrame) -> None:
        """Stage workbooks as files to be replayed in order of modification time."""
        quantiles = [
            batch_number / self._deliveries
            for batch_number in range(1, self._deliveries + 1)
        ]
        cutoffs = (
            workbooks_df.agg(percentile_approx("modified_at", quantiles)).first()[0]
            or []
        )
        batch_index_expr = " + ".join(
            [
                "0",
                *(
                    f"int(modified_at > {timestamp_literal(cutoff)})"
                    for cutoff in cutoffs
                ),
            ]
        )
        relative_path = format_string(
            "delivery=%05d/%s", expr(batch_index_expr), landing_path_column()
        )
        write_files(
            workbooks_df.select(relative_path.alias("place"), "content"), self._held
        )

    def run(self, job: Callable[..., StreamingQuery], *args: object) -> None:
        """Move each staged batch into the inbox and run the job to completion before the next."""
        start_query = partial(
            job, *args, checkpoint=f"{self._root.path}/checkpoint", every=None
        )
        staged_partitions = [
            name for name in Folder(self._spark, self._held).names() if "=" in name
        ]
        for name in staged_partitions:
            self._root.move(f"held/{name}", f"inbox/{name}")
            start_query().awaitTermination()
        if not staged_partitions:
            start_query().awaitTermination()
