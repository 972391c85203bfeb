"""Jobs that parse, profile and flatten JSON response bodies, deduplicating redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, struct, to_json, when

from tallyhouse.functions import json_text
from tallyhouse.functions.sql_text import quoted
from tallyhouse.jobs.common import open_warehouse
from tallyhouse.operators import flatten, traffic
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.operators.sizing import repartition_small_input
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import read_table
from tallyhouse.threads import run_in_parallel

_PARSE_TASK_BYTES = 128 << 10
_ENDPOINTS_TABLE = "api_endpoints"
_RECORD_COLUMNS = ("endpoint", "event_id", "ts", "status", "record_no")
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _read_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = traffic.filter_json_responses(
        read_table(spark, data_dir, "http_events")
    )
    return repartition_small_input(responses, _PARSE_TASK_BYTES)


def parse_json_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response body's JSON type and size, and whether it contains an access token."""
    body, is_valid = col("body"), col("is_valid")
    json_type = (
        when(body.isNull(), "missing")
        .when(is_valid, json_text.json_type(body))
        .otherwise("invalid")
    )
    return (
        read_table(spark, data_dir, "http_events")
        .filter("kind = 'response'")
        .withColumn("is_valid", json_text.is_json(body))
        .select(
            "event_id",
            json_type.alias("json_type"),
            when(is_valid, json_text.json_size(body)).alias("size"),
            (is_valid & json_text.has_key(body, traffic.TOKEN_KEY)).alias(
                "has_access_token"
            ),
        )
        # Deduplicate after the projection to avoid shuffling response bodies.
        .distinct()
    )


def api_body_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's top-level fields and types, with first and last seen timestamps."""
    members = json_text.json_members(col("body"))
    fields = (
        _read_json_responses(spark, data_dir)
        .select(
            "event_id",
            "ts",
            traffic.endpoint_column(),
            posexplode(members).alias("at", "member"),
        )
        .groupBy("event_id", "ts", "endpoint", expr("member.key AS field"))
        .agg(expr("max_by(member.json_type, at) AS json_type"))
    )
    return fields.groupBy("endpoint", "field", "json_type").agg(
        expr("count(*) AS bodies"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )


def api_bodies_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each endpoint's responses into a typed table, as an alternative to workbook exports.

    Array elements become rows, and nested fields become columns such as ``rows_price``. Each
    endpoint's schema is inferred only from its own responses, and access tokens are masked.
    Endpoints with identical schemas, such as those with an ID in their path, share a table.
    ``api_endpoints`` maps endpoints to tables, and :func:`read_endpoint_table` reads one endpoint.

    Returns every stored record as a JSON ``row``, with its table's name and ``columns``.
    """
    responses = _read_json_responses(spark, data_dir)
    bodies = responses.select(
        traffic.endpoint_column(), "event_id", "ts", "status", "body"
    ).distinct()
    warehouse = open_warehouse(spark, data_dir, (), output_dir)
    with ScratchDir(spark) as scratch:
        records = scratch.keep(flatten.explode_json_records(bodies, traffic.TOKEN_KEY))
        table_name = expr(
            "'api_' || left(sha2(to_json(columns), 256), 16) AS table_name"
        )
        endpoints = scratch.keep(
            flatten.column_types(records, ["endpoint"]).select("*", table_name)
        )
        # Partition by table name so that each write scans only its own records.
        routed_records = null_safe_join(
            records, endpoints.drop("columns"), ["endpoint"]
        )
        routed_records = scratch.keep(routed_records, partition_by=["table_name"])

        def write_table(table: Row) -> DataFrame:
            table_records = routed_records.filter(
                col("table_name") == table.table_name
            ).drop("table_name")
            target = warehouse.table(table.table_name)
            target.recreate(
                flatten.fields_to_columns(table_records, dict(table.columns))
            )
            return _to_json_rows(target.read(), table.table_name)

        # Only one row per target table is collected to the driver.
        tables = run_in_parallel(
            spark, write_table, endpoints.drop("endpoint").distinct().collect()
        )
        warehouse.table(_ENDPOINTS_TABLE).replace(endpoints)
    empty_df = spark.createDataFrame([], records.drop("fields").schema)
    return union_all(tables or [_to_json_rows(empty_df, "")])


def read_endpoint_table(warehouse: Warehouse, endpoint: str) -> DataFrame:
    """Read the typed rows that :func:`api_bodies_to_tables` stored for one endpoint."""
    endpoint_filter = col("endpoint") == endpoint
    entry = warehouse.table(_ENDPOINTS_TABLE).read().filter(endpoint_filter).first()
    if entry is None:
        raise KeyError(f"no bodies of {endpoint} are stored")
    return (
        warehouse.table(entry.table_name)
        .read()
        .filter(endpoint_filter)
        .drop("endpoint")
    )


def _to_json_rows(df: DataFrame, table_name: str) -> DataFrame:
    field_types = dict(df.drop(*_RECORD_COLUMNS).dtypes)
    return df.select(
        *_RECORD_COLUMNS,
        lit(table_name).alias("table_name"),
        lit(", ".join(f"{name} {dtype}" for name, dtype in field_types.items())).alias(
            "columns"
        ),
        to_json(struct(*map(quoted, field_types)), _JSON_TIMESTAMP_OPTIONS).alias(
            "row"
        ),
    )
