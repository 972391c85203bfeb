"""Streaming jobs for HTTP traffic, download entries and email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.common import open_warehouse, resolve_output_dir
from tallyhouse.plans.capture import CaptureFolder
from tallyhouse.sources.tables import read_table, read_workbooks
from tallyhouse.streaming import feeds
from tallyhouse.streaming.backfill import Backfill


def stream_api_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming traffic to the request, response and token logs, and return the logs."""
    backfill = Backfill(spark)
    events = backfill.of_rows(read_table(spark, data_dir, "http_events"))
    folder = CaptureFolder(spark, resolve_output_dir(spark, output_dir))
    backfill.run(feeds.capture_logs, events, folder)
    return folder.read_logs()


def stream_latest_body_per_url(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid response body for each API URL, and return the final table."""
    backfill = Backfill(spark)
    events = backfill.of_rows(read_table(spark, data_dir, "http_events"))
    folder = CaptureFolder(spark, resolve_output_dir(spark, output_dir))
    backfill.run(feeds.capture_bodies, events, folder)
    return folder.bodies.read()


def stream_api_status_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of API responses and errors, deduplicating redelivered events."""
    backfill = Backfill(spark)
    events = backfill.of_rows(
        read_table(spark, data_dir, "http_events").drop("payload", "body")
    )
    table = open_warehouse(spark, data_dir, (), output_dir).table("api_status_counts")
    backfill.run(feeds.count_statuses, events, table)
    return feeds.open_status_counts_table(table).read()


def stream_stage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mapping from expected name to latest landed file as download entries arrive."""
    backfill = Backfill(spark)
    downloads = backfill.of_rows(read_table(spark, data_dir, "downloads"))
    table = open_warehouse(spark, data_dir, (), output_dir).table("staging_map")
    backfill.run(
        feeds.track_downloads, downloads, read_workbooks(spark, data_dir), table
    )
    return feeds.open_staging_map_table(table).read()


def stream_unseen_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each unread message once as it arrives, and return the extracted codes."""
    backfill = Backfill(spark)
    messages = backfill.of_rows(read_table(spark, data_dir, "mail_messages"))
    output_path = f"{resolve_output_dir(spark, output_dir)}/message_codes"
    backfill.run(feeds.extract_codes, messages, output_path)
    return spark.read.schema(feeds.MESSAGE_CODES_SCHEMA).parquet(output_path)
