"""Jobs that stage downloaded files for loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.catalog import REPORTS
from tallyhouse.functions.sql_text import literal_list
from tallyhouse.jobs.common import open_warehouse
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.plans import staging
from tallyhouse.plans.exports import route_by_name
from tallyhouse.sources.tables import read_table, read_workbooks


def route_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every download whose file still exists, with its target file name in its book."""
    downloads = read_table(spark, data_dir, "downloads")
    return staging.get_usable_entries(downloads, read_workbooks(spark, data_dir))


def latest_file_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable download for each book and staged name, as a staging dry run."""
    return staging.get_latest_per_target(route_landed_files(spark, data_dir))


def stage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the downloads and return each file's source path, size, MD5 and overwrite flag."""
    workbooks = read_workbooks(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, (), output_dir)
    staged_files = staging.stage_workbooks(
        read_table(spark, data_dir, "downloads"), workbooks, warehouse
    )
    file_metadata = staged_files.selectExpr(
        "book_id",
        "file_name AS staged_name",
        "seq",
        "path AS src_path",
        "bigint(length(content)) AS size_bytes",
        "md5(content) AS content_md5",
    )
    existing_files = workbooks.filter("area = 'raw'").selectExpr(
        "book_id", "file_name AS staged_name", "true AS replaces"
    )
    return lookup_join(
        file_metadata, existing_files.distinct(), staging.TARGET_KEYS
    ).fillna(False, "replaces")


def check_source_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each book and report has an export in the raw area or a download to stage."""
    workbooks = read_workbooks(spark, data_dir)
    downloads = read_table(spark, data_dir, "downloads")
    books = workbooks.select("book_id").union(downloads.select("book_id")).distinct()
    reports_sql = literal_list(spec.report for spec in REPORTS)
    expected_exports = books.selectExpr(
        "book_id", f"explode(array({reports_sql})) AS report"
    )
    existing_files = route_by_name(workbooks.filter("area = 'raw'"), REPORTS)
    pending_files = route_by_name(
        staging.get_usable_entries(downloads, workbooks), REPORTS, "staged_name"
    )
    group_keys = ["book_id", "report"]
    return (
        union_all(
            [
                expected_exports,
                existing_files.select(*group_keys, "path"),
                pending_files.select(*group_keys, "seq"),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            expr("if(count(path) > 0, 'found', 'skipped') AS status"),
            expr("min(path) AS path"),
            expr("count(seq) > 0 AS has_download"),
        )
    )
