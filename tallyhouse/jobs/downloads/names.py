"""Jobs that derive file names, URL keys and sanitized labels for downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import (
    landed_file_name,
    safe_label,
    staged_file_name,
    url_key,
)
from tallyhouse.operators.merge import key_counts
from tallyhouse.sources.tables import read_table


def resolve_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download entry's URL key, landed name, staged name and filename-safe label."""
    downloads = read_table(spark, data_dir, "downloads")
    return downloads.select(
        "seq",
        url_key(downloads.url).alias("url_key"),
        landed_file_name(
            downloads.suggested_name, downloads.url, downloads.export_index
        ).alias("landed_name"),
        staged_file_name(downloads.rename_to, downloads.src_path).alias("staged_name"),
        safe_label(downloads.label).alias("safe_label"),
    )


def summarize_file_name_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the download entries for each mapping from landed name to staged name."""
    file_names = resolve_file_names(spark, data_dir)
    return key_counts(file_names, ["landed_name", "staged_name"], "entries")


def sanitize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page title with its filename-safe form and entry count."""
    label_counts = key_counts(
        read_table(spark, data_dir, "downloads"), ["label"], "entries"
    )
    return label_counts.withColumn("safe_label", safe_label(col("label")))


def md5_url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export URL with its key, to trace a generated file name back to its page."""
    url_counts = key_counts(
        read_table(spark, data_dir, "downloads"), ["url"], "entries"
    )
    return url_counts.withColumn("url_key", url_key(col("url")))
