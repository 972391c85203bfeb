"""Rebuild the row history that upserts overwrite (SCD Type 2) from the export backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import KEYED_REPORTS
from tallyhouse.functions.sql_text import literal, quoted, quote_identifiers
from tallyhouse.jobs.common import open_warehouse, read_typed_backlog
from tallyhouse.operators.joins import keys_not_null_sql, union_all
from tallyhouse.operators.merge import get_latest_per_key
from tallyhouse.operators.sizing import estimate_sort_partitions
from tallyhouse.scratch import ScratchDir
from tallyhouse.spec import LoadSpec
from tallyhouse.threads import run_in_parallel

_VERSION_COLUMNS = (
    "version",
    "valid_from",
    "valid_to",
    "sheet_id",
    "row_no",
    "changed_columns",
)


def build_version_history(batch: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the initial and changed versions of each fully non-null key, with validity periods.

    Rows are first deduplicated to the latest per key and run, so a window partition holds at most
    one row per run no matter how often a key is exported.
    """
    latest_rows = _get_latest_rows_per_run(
        batch.filter(keys_not_null_sql(spec.keys)), spec
    )
    window_sql = f"OVER (PARTITION BY {quote_identifiers(spec.keys)} ORDER BY run_at)"
    diff_exprs = [
        f"if({quoted(name)} <=> _before.{quoted(name)}, NULL, {literal(name)})"
        for name in spec.names
    ]
    changed_columns_sql = f"nvl2(_before, concat_ws(',', {', '.join(diff_exprs)}), '')"
    return (
        latest_rows.selectExpr(
            "*", f"lag(struct({quote_identifiers(spec.names)})) {window_sql} AS _before"
        )
        .selectExpr("*", f"{changed_columns_sql} AS changed_columns")
        .filter("_before IS NULL OR changed_columns <> ''")
        .selectExpr(
            "*",
            f"bigint(row_number() {window_sql}) AS version",
            "run_at AS valid_from",
            f"lead(run_at) {window_sql} AS valid_to",
        )
        .select(*map(quoted, spec.names), *_VERSION_COLUMNS)
    )


def _get_latest_rows_per_run(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the latest row per key and run, repartitioning large inputs to bound task size."""
    partition_keys = [quoted(key) for key in spec.keys]
    dedup_keys = [*spec.keys, "run_at"]
    if (num_partitions := estimate_sort_partitions(df)) > 1:
        # Deduplicate on salted keys first, so that no single task receives all rows of a hot key.
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64(sheet_id, row_no), {num_partitions}) AS _share"
        )
        deduplicated_df = get_latest_per_key(
            salted_df.repartition(num_partitions, *partition_keys, "_share"),
            [*dedup_keys, "_share"],
        )
        df = deduplicated_df.drop("_share").repartition(num_partitions, *partition_keys)
    return get_latest_per_key(df, dedup_keys)


def keyed_row_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every exported row version to ``<report>_history`` for each keyed report.

    Returns the versions of all reports, with their keys as strings and the columns that changed.
    """
    warehouse = open_warehouse(spark, data_dir, (), output_dir)
    with ScratchDir(spark) as scratch:
        exports = read_typed_backlog(spark, data_dir, KEYED_REPORTS, scratch)

        def write_history(spec: LoadSpec) -> DataFrame:
            table = warehouse.table(f"{spec.table_name}_history")
            table.replace(build_version_history(exports.batch(spec), spec))
            key_exprs = [
                f"string({quoted(key)}) AS key_{i}"
                for i, key in enumerate(spec.keys, 1)
            ]
            return table.read().selectExpr(
                f"{literal(spec.report)} AS report", *key_exprs, *_VERSION_COLUMNS
            )

        histories = run_in_parallel(spark, write_history, KEYED_REPORTS)
    return union_all(histories).select(
        "report", "key_1", "key_2", "key_3", *_VERSION_COLUMNS
    )
