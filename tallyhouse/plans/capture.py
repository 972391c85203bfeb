"""Output directory for captured API traffic: three JSON Lines logs and a response body store."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder
from tallyhouse.operators import traffic
from tallyhouse.sinks.store import find_commit_metadata
from tallyhouse.sinks.summary import SummaryTable
from tallyhouse.sinks.warehouse import ParquetTable


class CaptureFolder:
    """Stores logs under ``logs`` and the latest response body per URL in the ``bodies`` table.

    A stream writes to ``logs/log=<name>`` and a batch run to ``logs/run=<key>/log=<name>``. A
    folder's logs must be written either by batch jobs or by a single stream, never both.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.logs_path = f"{path}/logs"
        self.bodies = SummaryTable(
            ParquetTable(spark, f"{path}/bodies"), traffic.latest_bodies
        )

    def capture(self, events: DataFrame, run_id: str | None = None) -> None:
        """Append the events to the logs and update the body store. Idempotent per ``run_id``.

        Log lines are published atomically, so retrying after a crash creates no duplicates.
        """
        run_dir = f"logs/run={hashlib.sha256((run_id or uuid.uuid4().hex).encode()).hexdigest()}"
        if not self._folder.exists(run_dir):
            staging_dir = f"drafts/{uuid.uuid4().hex}"
            traffic.build_log_lines(events).write.partitionBy("log").text(
                f"{self._folder.path}/{staging_dir}"
            )
            self._folder.move(staging_dir, run_dir)
        if not (run_id and find_commit_metadata(self.bodies.table, run_id=run_id)):
            self.bodies.add(traffic.build_body_records(events), {"run_id": run_id})

    def read_logs(self) -> DataFrame:
        """Read all three logs into one DataFrame, with nulls for fields that a log lacks."""
        records = self._spark.read.schema(f"{traffic.LOG_SCHEMA}, log string").json(
            self.logs_path
        )
        return records.drop("run").selectExpr("log", "* EXCEPT (log)")
