"""Success, retry and failure metrics for download runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.catalog import REPORTS
from tallyhouse.functions.text import strip_query_string
from tallyhouse.operators import sheets
from tallyhouse.operators.joins import lookup_join, null_safe_join, prefilter_by_keys
from tallyhouse.operators.merge import key_counts, get_latest_per_key
from tallyhouse.plans import staging
from tallyhouse.plans.exports import route_by_name, read_workbook_grid
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table, read_workbooks


def download_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per export page that succeeded first try or on retry, failed or left no file."""
    downloads = read_table(spark, data_dir, "downloads")
    visits = (
        staging.with_file_exists(downloads, read_workbooks(spark, data_dir))
        .groupBy("run_id", "url")
        .agg(
            expr("count_if(src_path <> '') > 0 AS worked"),
            expr("count_if(src_path <> '' AND attempt = 1) > 0 AS at_once"),
            expr("bool_or(file_exists) AS left_a_file"),
        )
    )
    return visits.groupBy(strip_query_string(col("url")).alias("page")).agg(
        expr("count(*) AS visits"),
        expr("count_if(at_once) AS first_try"),
        expr("count_if(worked AND NOT at_once) AS after_retry"),
        expr("count_if(NOT worked) AS failed"),
        expr("count_if(worked AND NOT left_a_file) AS vanished"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed, stageable and rejected files for each download run."""
    downloads = read_table(spark, data_dir, "downloads")
    workbooks = read_workbooks(spark, data_dir)
    latest_entries = get_latest_per_key(
        staging.get_landed_entries(downloads), ["run_id", *staging.TARGET_KEYS], ["seq"]
    )
    landed_files = materialize(staging.with_file_exists(latest_entries, workbooks))
    file_counts = landed_files.groupBy("run_id").agg(
        expr("count(*) AS files_landed"), expr("count_if(file_exists) AS files_staged")
    )
    run_counts = lookup_join(
        key_counts(downloads, ["run_id"], "entries"), file_counts, ["run_id"]
    )
    return (
        lookup_join(
            run_counts, _get_rejected_files(landed_files, workbooks), ["run_id"]
        )
        .fillna(0)
        .fillna("")
    )


def _get_rejected_files(landed_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Summarize rejected files per run, validating each file once per name across all runs."""
    staged_files = route_by_name(landed_files, REPORTS, "staged_name")
    distinct_files = staged_files.selectExpr(
        "src_path AS path", "staged_name AS file_name"
    ).distinct()
    candidate_workbooks = prefilter_by_keys(
        workbooks.drop("file_name"), distinct_files, ["path"]
    )
    grid = read_workbook_grid(
        null_safe_join(candidate_workbooks, distinct_files, ["path"]), REPORTS
    )
    rejected_files = (
        sheets.validate_sheets(grid, REPORTS)
        .filter(f"NOT {sheets.IS_ACCEPTED}")
        .selectExpr(
            "sheet_id.path AS src_path",
            "report",
            "concat(report, ':', status) AS failure",
        )
    )
    # Pre-aggregate so that collect_list gets at most one row per report and reason in each run.
    failure_counts = key_counts(
        null_safe_join(staged_files, rejected_files, ["src_path", "report"]),
        ["run_id", "failure"],
        "n",
    )
    sorted_counts_sql = "sort_array(collect_list(struct(failure, n)))"
    failure_list_sql = f"flatten(transform({sorted_counts_sql}, kind -> array_repeat(kind.failure, int(kind.n))))"
    return failure_counts.groupBy("run_id").agg(
        expr("sum(n) AS failures"),
        expr(f"array_join({failure_list_sql}, ',') AS failed_reports"),
    )
