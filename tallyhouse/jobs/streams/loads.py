"""Streaming ingestion jobs for workbooks and backlog runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import KEYED_REPORTS, STOCK_IN, STOCK_REMAINING
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.jobs.common import open_warehouse
from tallyhouse.operators.merge import ROW_COUNTS
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.plans.replay import applied_through
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import read_table, read_workbooks
from tallyhouse.streaming.backfill import Backfill
from tallyhouse.streaming.loads import ingest_landing, reload_snapshots


def _load_as_landed(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir, KEYED_REPORTS, output_dir)
    backfill = Backfill(spark)
    backfill.of_workbooks(read_workbooks(spark, data_dir).filter("area = 'raw'"))
    journal = LoadJournal(warehouse)
    backfill.run(
        ingest_landing, spark, backfill.inbox, KEYED_REPORTS, warehouse, journal
    )
    return warehouse


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw workbooks into the eight keyed tables as they land, and return the purchases."""
    return (
        _load_as_landed(spark, data_dir, output_dir).table(STOCK_IN.table_name).read()
    )


def stream_load_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load as in :func:`stream_landing_ingest`; return each workbook's row counts or failure."""
    log = LoadJournal(_load_as_landed(spark, data_dir, output_dir)).read()
    return log.filter("path IS NOT NULL").selectExpr(
        "path",
        "report",
        "run_at AS load_time",
        "status",
        "reason",
        *ROW_COUNTS,
        "rows_after",
    )


def stream_snapshot_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload stock balances from the latest valid run, and return them with its timestamp."""
    spec = STOCK_REMAINING
    warehouse = open_warehouse(spark, data_dir, [spec], output_dir)
    backfill = Backfill(spark)
    grid = backfill.of_rows(
        read_table(spark, data_dir, "sheet_rows"), together="run_at"
    )
    backfill.run(reload_snapshots, grid, spec, warehouse, LoadJournal(warehouse))
    table = warehouse.table(spec.table_name)
    run_at = applied_through(table)
    run_at_sql = timestamp_literal(run_at) if run_at else "CAST(NULL AS TIMESTAMP_NTZ)"
    return table.read().selectExpr("*", f"{run_at_sql} AS run_at")
