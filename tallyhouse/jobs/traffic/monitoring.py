"""Health and latency metrics for the upstream app. Redelivered events are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.json_text import is_json
from tallyhouse.operators import traffic
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.sources.tables import read_table


def api_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, errors, unparsable responses and browser sessions per day and endpoint."""
    events = traffic.api_events(
        read_table(spark, data_dir, "http_events"), "request", "response"
    )
    is_response = col("kind") == "response"
    distinct_events = events.select(
        "event_id",
        "run_id",
        expr("CAST(ts AS DATE) AS day"),
        traffic.endpoint_column(),
        is_response.alias("is_response"),
        (is_response & (col("status") >= 400)).alias("is_error"),
        (is_response & ~is_json(col("body"))).alias("is_unparsed"),
    ).distinct()
    return distinct_events.groupBy("day", "endpoint").agg(
        expr("count_if(NOT is_response) AS requests"),
        expr("count_if(is_response) AS responses"),
        expr("count_if(is_error) AS errors"),
        expr("count_if(is_unparsed) AS unparsed"),
        expr("count(DISTINCT run_id) AS runs"),
    )


def api_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each API response's latency from the latest request with the same session and URL."""
    events = read_table(spark, data_dir, "http_events")
    join_keys = ["run_id", "url"]
    responses = (
        traffic.api_events(events, "response")
        .select("event_id", *join_keys, "ts")
        .distinct()
    )
    requests = traffic.api_events(events, "request")
    joined = as_of_join(
        responses, requests, join_keys, time="ts", value="event_id", span="1 SECOND"
    )
    return joined.selectExpr(
        "event_id",
        *join_keys,
        "latest.event_id AS request_event_id",
        "(ts - latest.ts) div INTERVAL 1 MICROSECOND AS latency_us",
    )
