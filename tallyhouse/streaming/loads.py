"""Streaming loads: upsert workbooks into keyed tables and reload snapshot tables from runs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import with_running_aggregate
from tallyhouse.operators.sheets import Specs, filter_by_reports, report_setting_sql
from tallyhouse.plans.exports import Exports, TypedExports, read_workbook_grid
from tallyhouse.plans.journal import FAILED, LOADED, LoadJournal
from tallyhouse.plans.replay import Backlog, apply_in_turn, row_counts, table_states
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.store import ChangeRejectedError, Store, Table
from tallyhouse.sinks.warehouse import ParquetTable
from tallyhouse.spec import TRUNCATE, LoadSpec, require_distinct
from tallyhouse.streaming.landing import (
    read_file_stream,
    find_hidden_workbook,
    read_landed_workbooks,
)
from tallyhouse.streaming.queries import POLL_INTERVAL, BatchMarker, start
from tallyhouse.threads import run_in_parallel

logger = logging.getLogger(__name__)

_WORKBOOK_KEYS = ["run_at", "sheet_id"]
_COUNT_COLUMNS = ("rows_read", "inserted", "lost")


def ingest_landing(
    spark: SparkSession,
    folder: str,
    specs: Specs,
    store: Store,
    journal: LoadJournal,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Load the workbooks of keyed reports as they land in ``folder``.

    Each workbook is a separate load with its own timestamp. A micro-batch runs one merge per table,
    equivalent to applying its workbooks sequentially, so the result does not depend on batch
    boundaries. Every workbook gets one row in the load log, with its row counts or its error.
    A failed workbook leaves the table unchanged.
    """
    require_distinct(specs, "table_name")
    if snapshot_reports := [spec.report for spec in specs if spec.mode == TRUNCATE]:
        raise ValueError(
            f"one workbook cannot replace a table of all books: {snapshot_reports}"
        )

    outcomes_table = ParquetTable(spark, f"{checkpoint}/forecast")

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        marker = BatchMarker.of(files_df, batch_id)
        if not marker.is_new_to(journal.load_log):
            return
        if hidden_workbook := find_hidden_workbook(
            spark, folder, [spec.file_name for spec in specs]
        ):
            logger.error(
                "%s is not loaded: streams skip names that start with _ or .",
                hidden_workbook,
            )
        workbooks_df = read_landed_workbooks(files_df, folder, checkpoint, batch_id)
        with ScratchDir(spark) as scratch:
            exports = TypedExports(
                read_workbook_grid(workbooks_df, specs, copy="place"), specs, scratch
            )
            journal.report_rejected(exports, marker.run_id)
            _load_micro_batch(exports, store, journal, outcomes_table, marker)

    return start(
        read_file_stream(spark, folder).writeStream.foreachBatch(load_batch),
        checkpoint,
        every,
    )


def _load_micro_batch(
    exports: Exports,
    store: Store,
    journal: LoadJournal,
    outcomes_table: ParquetTable,
    marker: BatchMarker,
) -> None:
    """Apply one micro-batch and record it in the load log.

    Row counts depend on the state of the tables before the batch, so they are first staged in
    ``outcomes_table`` to survive a restart. They are logged once every table has been processed.
    """
    specs = [spec for spec in exports.specs if exports.tallies[spec.report].sheets]
    if not specs:
        return
    tables = {spec.report: store.table(spec.table_name) for spec in specs}
    if marker.is_new_to(outcomes_table):
        outcomes_table.replace(
            _compute_load_outcomes(exports, specs, tables), marker.as_note()
        )

    def load_table(spec: LoadSpec) -> str | None:
        table, (sheet_count, rejected_count) = (
            tables[spec.report],
            exports.tallies[spec.report],
        )
        try:
            if sheet_count > rejected_count and marker.is_new_to(table):
                apply_in_turn(
                    exports.batch(spec), spec, table, _WORKBOOK_KEYS, marker.as_note()
                )
        except ChangeRejectedError as error:
            logger.error("%s: failed, %s", spec.report, error)
            return str(error)
        return None

    write_errors = dict(zip(tables, run_in_parallel(exports.spark, load_table, specs)))
    write_error_sql = report_setting_sql(
        specs, lambda spec: write_errors[spec.report], "string"
    )
    journal.log_rows(
        _build_log_rows(outcomes_table.read(), write_error_sql),
        marker.run_id,
        marker.as_note(),
    )


def _compute_load_outcomes(
    exports: Exports, specs: Specs, tables: Mapping[str, Table]
) -> DataFrame:
    """Return each workbook's validation result, target table state and row counts if it loads."""
    count_dfs = row_counts(
        [(spec, exports.batch(spec)) for spec in specs], tables, _WORKBOOK_KEYS
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
    return (
        union_all(
            [exports.sheets.select("report", *_WORKBOOK_KEYS, "status"), *count_dfs]
        )
        .groupBy("report", *_WORKBOOK_KEYS)
        .agg(expr("nullif(min(status), 'accepted') AS flaw"), *sum_exprs)
        .selectExpr(
            "*",
            f"{report_setting_sql(specs, lambda spec: spec.mode, 'string')} AS mode",
            f"{table_states(exports.spark, specs, tables)} AS stored",
        )
    )


def _build_log_rows(outcomes_df: DataFrame, write_error_sql: str) -> DataFrame:
    reason_sql = f"""coalesce(
        flaw, nvl2(stored.problem, 'duplicate_key', NULL), nvl2({write_error_sql}, 'refused', NULL)
    )"""
    error_sql = f"coalesce('the workbook was rejected as ' || flaw, stored.problem, {write_error_sql})"
    count_exprs = {name: expr(f"nvl2(reason, 0, {name})") for name in _COUNT_COLUMNS}
    loads_df = outcomes_df.selectExpr(
        "*", f"{reason_sql} AS reason", f"{error_sql} AS error"
    ).withColumns(count_exprs)
    minute_sql = "(run_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MINUTE"
    return with_running_aggregate(
        loads_df, ["report"], "(run_at, sheet_id)", minute_sql, "sum", "inserted"
    ).selectExpr(
        "* EXCEPT (sheet_id, flaw, stored, running)",
        "sheet_id.path",
        f"nvl2(reason, '{FAILED}', '{LOADED}') AS status",
        "1L AS sheets",
        "nvl2(flaw, 1L, 0L) AS rejected",
        "rows_read - inserted AS updated",
        "stored.size + running AS rows_after",
    )


def reload_snapshots(
    grid_df: DataFrame,
    spec: LoadSpec,
    store: Store,
    journal: LoadJournal,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Keep a snapshot table in sync with the latest run that has no rejected sheets.

    Each run must arrive within one micro-batch. The table records which run it holds, so neither a
    late-arriving run nor a replayed batch can overwrite newer data. Every run gets a row in the
    load log.
    """
    spark = grid_df.sparkSession

    def reload_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        marker = BatchMarker.of(batch_df, batch_id)
        if not marker.is_new_to(journal.load_log):
            return
        with ScratchDir(spark) as scratch:
            exports = TypedExports(batch_df, [spec], scratch)
            journal.report_rejected(exports, marker.run_id)
            # An earlier attempt at this batch may have updated the table without writing the log.
            backlog = Backlog(
                exports, store, logged={} if journal.begin(marker.run_id) else None
            )
            log_df = scratch.keep(
                backlog.load_log(exports.sheets.select("run_at").distinct())
            )
            backlog.catch_up()
            journal.log_rows(log_df, marker.run_id, marker.as_note())

    report_df = filter_by_reports(grid_df, [spec]).drop("kinds")
    return start(report_df.writeStream.foreachBatch(reload_snapshot), checkpoint, every)
