"""Append-only logs in UTF-8 JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tallyhouse.functions.json_text import to_json_record


def append_jsonl(records: DataFrame, log_dir: str) -> None:
    """Append one JSON line per row to the log in ``log_dir``."""
    records.select(to_json_record(*records.columns)).write.mode("append").text(log_dir)


def read_jsonl(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """Read and parse a log, keeping each record's raw text in the ``line`` column."""
    lines = spark.read.text(log_dir).withColumnRenamed("value", "line")
    return lines.withColumn("record", from_json("line", schema)).select(
        "record.*", "line"
    )
