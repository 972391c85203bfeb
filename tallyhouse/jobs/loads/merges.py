"""Standalone jobs for each step of merging the backlog batch into the stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.catalog import DIM_CUSTOMER, DIM_SUPPLIER, STOCK_IN, STOCK_REMAINING
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.jobs.common import (
    LOAD_TIME,
    read_backlog,
    read_backlog_batch,
    open_warehouse,
    read_typed_backlog,
)
from tallyhouse.operators import merge
from tallyhouse.operators.joins import null_safe_join, prefilter_by_keys, anti_join
from tallyhouse.plans.ingest import load_exports
from tallyhouse.plans.journal import FAILED, LoadJournal
from tallyhouse.plans.load import LoadRun, load_report
from tallyhouse.plans.replay import reload_newest
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.store import find_commit_metadata
from tallyhouse.sinks.warehouse import TableTransaction, Warehouse
from tallyhouse.sources.tables import read_stored_table
from tallyhouse.spec import CONFLICT, LINEAGE_COLUMNS, UPDATED_AT_COLUMN, LoadSpec

logger = logging.getLogger(__name__)


def _read_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the backlog's purchase batch and the stored purchase table."""
    batch = read_typed_backlog(spark, data_dir, [STOCK_IN]).batch(STOCK_IN)
    return batch, read_stored_table(spark, data_dir, STOCK_IN)


def count_rows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each key in the stored purchase table."""
    return merge.key_counts(
        read_stored_table(spark, data_dir, STOCK_IN), STOCK_IN.keys, "stored_rows"
    )


def find_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported purchase lines whose key is not in the stored table."""
    return merge.filter_new_rows(*_read_purchases(spark, data_dir), STOCK_IN.keys)


def find_existing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported purchase lines whose key is already in the stored table."""
    return merge.filter_existing_rows(*_read_purchases(spark, data_dir), STOCK_IN.keys)


def get_latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exported version of each purchase line, with lineage and version count."""
    batch = read_backlog_batch(spark, data_dir, STOCK_IN)
    latest_rows = merge.get_latest_per_key(batch, STOCK_IN.keys, versions="count(*)")
    return latest_rows.selectExpr(
        *STOCK_IN.names, "sheet_id", "run_at", "row_no", "versions"
    )


def preview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the purchase upsert, classifying each line as insert, update, superseded or lost."""
    keys = STOCK_IN.keys
    return merge.with_upsert_actions(
        *_read_purchases(spark, data_dir), keys
    ).selectExpr(
        "sheet_id",
        "row_no",
        *keys,
        f"{merge.STORED_ROWS} AS stored_rows",
        f"{merge.ACTION} AS action",
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each purchase sheet that an upsert would read, insert, update and lose."""
    return (
        merge.with_upsert_actions(*_read_purchases(spark, data_dir), STOCK_IN.keys)
        .withColumn(merge.BATCH_ROWS, lit(1))
        .groupBy("run_at", "sheet_id")
        .agg(*[expr(sql).alias(name) for name, sql in merge.ROW_COUNTS.items()])
    )


def append_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the purchase lines with new keys. Existing rows are neither updated nor rewritten."""
    table = open_warehouse(spark, data_dir, [STOCK_IN], output_dir).table(
        STOCK_IN.table_name
    )
    with ScratchDir(spark) as scratch:
        batch = (
            read_typed_backlog(spark, data_dir, [STOCK_IN], scratch)
            .batch(STOCK_IN)
            .drop(*LINEAGE_COLUMNS)
        )
        inserted_count = table.append(
            merge.filter_new_rows(batch, table.read(), STOCK_IN.keys)
        )
    logger.info("%s: %d rows inserted", STOCK_IN.report, inserted_count)
    return table.read()


def update_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Update existing customers from the exports without inserting new ones."""
    spec = DIM_CUSTOMER
    table = open_warehouse(spark, data_dir, [spec], output_dir).table(spec.table_name)
    batch = read_backlog_batch(spark, data_dir, spec)
    table.merge(
        merge.build_update_changes(batch, spec, timestamp_literal(load_time)), spec.keys
    )
    return table.read()


def _load_backlog(
    warehouse: Warehouse, data_dir: str, spec: LoadSpec, load_time: datetime
) -> DataFrame:
    """Load a report's entire backlog as a single batch and return the resulting table."""
    with ScratchDir(warehouse.spark) as scratch:
        exports = read_typed_backlog(warehouse.spark, data_dir, [spec], scratch)
        load_exports(exports, warehouse, LoadJournal(warehouse), LoadRun(load_time))
    return warehouse.table(spec.table_name).read()


def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert all purchase lines in the backlog as a single batch."""
    warehouse = open_warehouse(spark, data_dir, [STOCK_IN], output_dir)
    return _load_backlog(warehouse, data_dir, STOCK_IN, load_time)


def upsert_and_get_updated_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert backlog suppliers and return the rows updated at ``load_time``, for CDC consumers."""
    warehouse = open_warehouse(spark, data_dir, [DIM_SUPPLIER], output_dir)
    suppliers = _load_backlog(warehouse, data_dir, DIM_SUPPLIER, load_time)
    return suppliers.filter(f"{UPDATED_AT_COLUMN} = {timestamp_literal(load_time)}")


def merge_on_unique_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge the purchase lines so that each fully non-null key has exactly one row.

    ``CONFLICT`` mode requires unique keys, so existing rows with duplicate keys are first
    quarantined in ``stock_in_set_aside``. Their removal and the merge commit atomically, and
    retrying after a failure never quarantines a row twice.
    """
    spec = replace(STOCK_IN, mode=CONFLICT)
    run = LoadRun(load_time)
    warehouse = open_warehouse(spark, data_dir, [STOCK_IN], output_dir)
    transaction = TableTransaction(warehouse.table(spec.table_name))
    quarantine_table = warehouse.table("stock_in_set_aside")
    target_df = transaction.read()
    commit_metadata = {"from_version": transaction.latest().number}
    with ScratchDir(spark) as scratch:
        duplicate_keys = scratch.keep(merge.find_duplicate_keys(target_df, spec.keys))
        transaction.replace(anti_join(target_df, duplicate_keys, spec.keys))
        exports = read_typed_backlog(spark, data_dir, [spec], scratch)
        LoadJournal(warehouse).report_rejected(exports, run.run_id)
        if load_report(exports, spec, transaction, run).status != FAILED:
            if not find_commit_metadata(quarantine_table, **commit_metadata):
                candidates = prefilter_by_keys(target_df, duplicate_keys, spec.keys)
                quarantine_table.append(
                    null_safe_join(candidates, duplicate_keys, spec.keys, "left_semi"),
                    commit_metadata,
                )
            transaction.commit()
    return transaction.read()


def truncate_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stock balances with the latest backlog run that has no rejected sheets."""
    spec = STOCK_REMAINING
    table = open_warehouse(spark, data_dir, [spec], output_dir).table(spec.table_name)
    reload_newest(read_backlog(spark, data_dir, [spec]), spec, table)
    return table.read()
