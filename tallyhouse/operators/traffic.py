"""Batch and streaming transforms from browser traffic to log records and latest response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, expr, lit, when

from tallyhouse.functions.json_text import has_key, is_json, to_json_record
from tallyhouse.functions.text import format_iso_timestamp, url_key, strip_query_string
from tallyhouse.operators.merge import get_latest_per_key

API_MARKER = "/api/"
TOKEN_KEY = "access_token"

# The fields of each log. The token log only records where a token was seen, never its value.
LOG_FIELDS = {
    "requests": ("event_id", "timestamp", "method", "url", "payload"),
    "responses": ("event_id", "timestamp", "url", "status", "file"),
    "tokens": ("event_id", "timestamp", "url"),
}
LOG_SCHEMA = (
    "event_id bigint, timestamp string, url string, method string, payload string, status int, "
    "file string"
)


def api_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Return events whose URL contains ``/api/``, optionally filtered to the given kinds."""
    api_calls = events.filter(col("url").contains(API_MARKER))
    return api_calls.filter(col("kind").isin(*kinds)) if kinds else api_calls


def filter_json_responses(events: DataFrame) -> DataFrame:
    """Return API responses with a valid JSON body, regardless of status."""
    return api_events(events, "response").filter(is_json(col("body")))


def endpoint_column() -> Column:
    return strip_query_string(col("url")).alias("endpoint")


def body_file_column() -> Column:
    """Return the file name used to store a URL's latest response body."""
    return concat(url_key(col("url")), lit(".json")).alias("file")


def with_log_fields(events: DataFrame) -> DataFrame:
    return events.select(
        "*", format_iso_timestamp(col("ts")).alias("timestamp"), body_file_column()
    )


def build_log_lines(events: DataFrame) -> DataFrame:
    """Build all three logs in one pass without a shuffle, as ``log`` name and JSON ``line``."""
    body = col("body")
    log_names = (
        when(expr("kind = 'request'"), expr("array('requests')"))
        .when(~is_json(body), expr("array()"))
        .when(has_key(body, TOKEN_KEY), expr("array('responses', 'tokens')"))
        .otherwise(expr("array('responses')"))
    )
    line_exprs = [
        when(col("log") == log, to_json_record(*fields))
        for log, fields in LOG_FIELDS.items()
    ]
    records = api_events(events, "request", "response").withColumn(
        "log", explode(log_names)
    )
    return with_log_fields(records).select("log", coalesce(*line_exprs).alias("line"))


def build_body_records(events: DataFrame) -> DataFrame:
    """Project valid JSON API responses to the body store's schema."""
    return filter_json_responses(events).select(
        "url", body_file_column(), "event_id", "ts", "status", "body"
    )


def latest_bodies(bodies: DataFrame) -> DataFrame:
    """Return the latest record per URL from the output of :func:`build_body_records`."""
    return get_latest_per_key(bodies, ["url"], order=["ts", "event_id"])
