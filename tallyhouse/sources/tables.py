"""Read input tables, each stored in the data directory as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallyhouse.catalog import LOOKUPS, REPORTS
from tallyhouse.files import Folder
from tallyhouse.functions.sql_text import literal, quoted
from tallyhouse.sources.workbooks import read_workbook_folder
from tallyhouse.spec import LoadSpec

_LOOKUP_FIELDS = {field.name: field for spec in LOOKUPS for field in spec.table_schema}

SCHEMAS: dict[str, str | StructType] = {
    "workbooks": (
        "path string, area string, book_id bigint, file_name string, modified_at timestamp_ntz, "
        "content binary"
    ),
    "sheet_rows": (
        "sheet_id bigint, row_no bigint, run_at timestamp_ntz, report string, "
        "cells array<string>, kinds array<string>"
    ),
    "downloads": (
        "seq bigint, run_id bigint, book_id bigint, finished_at timestamp_ntz, label string, "
        "url string, export_index int, attempt int, suggested_name string, rename_to string, "
        "src_path string"
    ),
    "http_events": (
        "event_id bigint, run_id bigint, kind string, ts timestamp_ntz, method string, "
        "url string, payload string, status int, body string"
    ),
    "mail_messages": (
        "mailbox string, seq bigint, received_at timestamp_ntz, seen boolean, raw binary"
    ),
    # The four small dimensions share one table, with ``report`` as the discriminator column.
    "dim_lookups": StructType(list(_LOOKUP_FIELDS.values())).add(
        "report", StringType()
    ),
    **{spec.report: spec.table_schema for spec in REPORTS if spec not in LOOKUPS},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``workbooks`` table, falling back to the files in the ``workbooks`` directory."""
    if has_table(spark, data_dir, "workbooks"):
        return read_table(spark, data_dir, "workbooks")
    if not Folder(spark, data_dir).exists("workbooks"):
        raise FileNotFoundError(
            f"{data_dir} has neither a table nor a folder of workbooks"
        )
    return read_workbook_folder(spark, f"{data_dir}/workbooks")


def read_stored_table(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    """Read the warehouse table for one of the ten reports from the data directory."""
    if spec not in LOOKUPS:
        return read_table(spark, data_dir, spec.report)
    return (
        read_table(spark, data_dir, "dim_lookups")
        .filter(f"report = {literal(spec.report)}")
        .selectExpr(*map(quoted, spec.table_schema.names))
    )
