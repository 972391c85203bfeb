"""Jobs that build logs and a response body store from API calls in recorded HTTP traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.json_text import has_key
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.jobs.common import resolve_output_dir
from tallyhouse.operators import traffic
from tallyhouse.plans.capture import CaptureFolder
from tallyhouse.sinks.jsonl import append_jsonl, read_jsonl
from tallyhouse.sources.tables import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_events")


def capture_api_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the request, response and token logs and the body store, then read the logs back."""
    folder = CaptureFolder(spark, resolve_output_dir(spark, output_dir))
    folder.capture(_read_events(spark, data_dir))
    return folder.read_logs()


def latest_body_per_url(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest valid JSON body for each API URL and return the store's contents."""
    store = CaptureFolder(spark, resolve_output_dir(spark, output_dir)).bodies
    store.add(traffic.build_body_records(_read_events(spark, data_dir)))
    return store.read()


def jsonl_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: datetime = datetime(2024, 1, 16),
) -> DataFrame:
    """Append API requests to a JSONL log in two batches split at ``split_at`` and read it back."""
    fields = ("timestamp", "method", "url", "payload")
    log_path = f"{resolve_output_dir(spark, output_dir)}/requests"
    requests = traffic.with_log_fields(
        traffic.api_events(_read_events(spark, data_dir), "request")
    )
    for comparison in ("<", ">="):
        batch = requests.filter(f"ts {comparison} {timestamp_literal(split_at)}")
        append_jsonl(batch.select(*fields), log_path)
    return read_jsonl(spark, log_path, ", ".join(f"{name} string" for name in fields))


def filter_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API events without their payload and body columns."""
    return traffic.api_events(_read_events(spark, data_dir)).drop("payload", "body")


def _select_log_fields(events: DataFrame, log_name: str) -> DataFrame:
    return traffic.with_log_fields(events).select(*traffic.LOG_FIELDS[log_name])


def project_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request log records without writing them."""
    return _select_log_fields(
        traffic.api_events(_read_events(spark, data_dir), "request"), "requests"
    )


def project_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response log records without writing them."""
    return _select_log_fields(
        traffic.filter_json_responses(_read_events(spark, data_dir)), "responses"
    )


def filter_json_has_key(
    spark: SparkSession, data_dir: str, key: str = traffic.TOKEN_KEY
) -> DataFrame:
    """Return the API responses whose JSON body has the top-level ``key``, omitting its value."""
    responses = traffic.filter_json_responses(_read_events(spark, data_dir))
    return _select_log_fields(responses.filter(has_key(col("body"), key)), "tokens")


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp in the log format, for looking the event up in the logs."""
    return traffic.with_log_fields(_read_events(spark, data_dir)).select(
        "event_id", "ts", "timestamp"
    )


def encode_json_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three logs as JSON lines, for writing to a sink other than a folder."""
    return traffic.build_log_lines(_read_events(spark, data_dir))
