"""Streaming jobs for the auxiliary feeds: API traffic, download entries and email.

Each job takes a streaming DataFrame and returns the started query. By default the query keeps
running and triggers every five seconds; ``every=None`` processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import traffic
from tallyhouse.operators.merge import get_latest_per_key
from tallyhouse.plans.capture import CaptureFolder
from tallyhouse.plans.staging import TARGET_KEYS, get_usable_entries
from tallyhouse.sinks.summary import SummaryTable
from tallyhouse.sinks.warehouse import ParquetTable
from tallyhouse.sources.mail import with_text_and_code
from tallyhouse.streaming.queries import POLL_INTERVAL, start, build_summary_writer

MESSAGE_CODES_SCHEMA = (
    "mailbox string, seq bigint, received_at timestamp_ntz, code string"
)

_STATUS_COUNTS = ("responses", "client_errors", "server_errors")


def capture_logs(
    events_df: DataFrame,
    capture_folder: CaptureFolder,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append API traffic to the request, response and token logs."""
    writer = (
        traffic.build_log_lines(events_df).writeStream.format("text").partitionBy("log")
    )
    return start(writer.option("path", capture_folder.logs_path), checkpoint, every)


def capture_bodies(
    events_df: DataFrame,
    capture_folder: CaptureFolder,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Keep the latest valid response body per API URL, regardless of arrival order."""
    return start(
        build_summary_writer(
            traffic.build_body_records(events_df), capture_folder.bodies
        ),
        checkpoint,
        every,
    )


def open_status_counts_table(table: ParquetTable) -> SummaryTable:
    """Open the hourly response and error counts per endpoint written by :func:`count_statuses`."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in _STATUS_COUNTS]
        return counts_df.groupBy("window_start", "endpoint").agg(*sum_exprs)

    return SummaryTable(table, sum_counts)


def count_statuses(
    events_df: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    lateness: str | None = None,
) -> StreamingQuery:
    """Count API responses and errors per hour and endpoint, deduplicating redelivered events.

    By default there is no watermark, so every event ID stays in the state store. Setting
    ``lateness`` (e.g. ``7 days``) adds a watermark that evicts older IDs and drops late events.
    """
    responses_df = traffic.api_events(events_df, "response").select(
        "event_id", "ts", "status", traffic.endpoint_column()
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    # Streaming deduplication has no map-side phase, so deduplicate each Arrow batch first.
    responses_df = responses_df.mapInArrow(deduplicate_batches, responses_df.schema)
    if lateness:
        timestamped_df = responses_df.withColumn(
            "event_time", col("ts").cast("timestamp")
        )
        responses_df = timestamped_df.withWatermark("event_time", lateness)
    counts_df = responses_df.dropDuplicates().selectExpr(
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS window_start",
        "endpoint",
        "1L AS responses",
        "if(status BETWEEN 400 AND 499, 1L, 0L) AS client_errors",
        "if(status >= 500, 1L, 0L) AS server_errors",
    )
    return start(
        build_summary_writer(counts_df, open_status_counts_table(table)),
        checkpoint,
        every,
    )


def open_staging_map_table(table: ParquetTable) -> SummaryTable:
    """Open the table of latest landed files per book and name written by :func:`track_downloads`."""

    def get_latest_entries(entries_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(
            entries_df, TARGET_KEYS, ["seq"], all_deliveries="sum(deliveries)"
        )
        return latest_df.drop("deliveries").withColumnRenamed(
            "all_deliveries", "deliveries"
        )

    return SummaryTable(table, get_latest_entries)


def track_downloads(
    downloads: DataFrame,
    workbooks: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Incrementally update the staging map. ``workbooks`` is a static listing of existing files."""
    entries_df = get_usable_entries(downloads, workbooks).withColumn(
        "deliveries", expr("1L")
    )
    return start(
        build_summary_writer(entries_df, open_staging_map_table(table)),
        checkpoint,
        every,
    )


def extract_codes(
    messages_df: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append each unread message, with its six-digit code if it has one, to a Parquet table."""
    codes_df = with_text_and_code(messages_df.filter("NOT seen"))
    writer = codes_df.select(
        "mailbox", "seq", "received_at", "code"
    ).writeStream.format("parquet")
    return start(writer.option("path", folder), checkpoint, every)
