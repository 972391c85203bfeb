"""Helpers for starting streaming queries and applying their micro-batches exactly once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sinks.store import CommitMetadata, Table, find_commit_metadata
from tallyhouse.sinks.summary import SummaryTable

POLL_INTERVAL = "5 seconds"


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if None, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class BatchMarker:
    """Identifies a micro-batch by its streaming query ID and batch ID.

    Spark replays the last batch after a crash. Tables commit the marker together with the batch's
    rows, so an already committed batch can be detected and skipped.
    """

    stream: str
    batch_id: int

    @classmethod
    def of(cls, batch_df: DataFrame, batch_id: int) -> BatchMarker:
        # The query ID is stored in the checkpoint: it survives restarts, but not a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        return cls(query_id, batch_id)

    @property
    def run_id(self) -> str:
        return f"{self.stream}/{self.batch_id}"

    def as_note(self) -> CommitMetadata:
        return {"stream": self.stream, "batch_id": self.batch_id}

    def is_new_to(self, table: Table) -> bool:
        last_commit = find_commit_metadata(table, stream=self.stream)
        return last_commit is None or last_commit["batch_id"] < self.batch_id


def build_summary_writer(
    stream_df: DataFrame, summary: SummaryTable
) -> DataStreamWriter:
    """Return a writer that adds each micro-batch to a summary table exactly once."""
    if summary.table.schema() is None:
        summary.table.create(stream_df.schema)

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker = BatchMarker.of(batch_df, batch_id)
        if marker.is_new_to(summary.table):
            summary.add(batch_df, marker.as_note())
        else:
            # Upstream stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(add_batch)
