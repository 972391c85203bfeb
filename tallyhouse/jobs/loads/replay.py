"""Jobs that backfill warehouse tables by replaying pending runs from the backlog."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.catalog import REPORTS, STOCK_IN
from tallyhouse.jobs.common import open_warehouse, read_typed_backlog
from tallyhouse.plans.journal import LOG_COUNTS, LoadJournal
from tallyhouse.plans.load import LoadRun
from tallyhouse.plans.replay import TOO_LATE, Backlog
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_table
from tallyhouse.threads import run_in_parallel

# All replays share one ID, so that each (run, report) pair is logged only once.
REPLAY_ID = "backlog"
_LOAD_KEYS = ["report", "run_at"]


def replay_backlog_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return the purchase table in one merge, as if each missed run loaded in order.

    Runs that arrive too late to be applied are recorded as failed in the load log.
    """
    warehouse = open_warehouse(spark, data_dir, [STOCK_IN], output_dir)
    with ScratchDir(spark) as scratch:
        exports = read_typed_backlog(spark, data_dir, [STOCK_IN], scratch)
        backlog = Backlog(exports, warehouse)
        journal = LoadJournal(warehouse)
        if {run_at for _, run_at in backlog.too_late()} - _get_logged_runs(journal)[
            STOCK_IN.report
        ]:
            load_log = backlog.load_log(exports.sheets.select("run_at").distinct())
            late_runs = load_log.filter(col("error") == TOO_LATE)
            if journal.has_run(REPLAY_ID):
                late_runs = late_runs.join(
                    journal.rows_of(REPLAY_ID), _LOAD_KEYS, "left_anti"
                )
            journal.log_rows(late_runs, REPLAY_ID)
        backlog.catch_up()
    return warehouse.table(STOCK_IN.table_name).read()


def replay_backlog_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all ten tables and return the load log, with one row per replayed run and report.

    Rerunning after a crash or with additional runs appends only the missing log rows.
    """
    warehouse = open_warehouse(spark, data_dir, REPORTS, output_dir)
    journal = LoadJournal(warehouse)
    run_times = read_table(spark, data_dir, "sheet_rows").select("run_at").distinct()
    with ScratchDir(spark) as scratch:
        exports = read_typed_backlog(spark, data_dir, REPORTS, scratch)
        backlog = Backlog(exports, warehouse, _get_logged_runs(journal))
        # The log query is pinned to the current table versions, so it can run during the backfill.
        tasks = [
            partial(scratch.keep, backlog.load_log(run_times)),
            partial(
                journal.report_rejected,
                exports,
                LoadRun().run_id,
                backlog.is_unlogged(),
            ),
            backlog.catch_up,
        ]
        load_log, *_ = run_in_parallel(spark, call, tasks)
        journal.log_rows(load_log, REPLAY_ID)
    return journal.rows_of(REPLAY_ID).select(
        "run_at", "report", "status", "sheets", *LOG_COUNTS
    )


def _get_logged_runs(journal: LoadJournal) -> dict[str, set[datetime]]:
    runs_by_report = defaultdict(set)
    if journal.has_run(REPLAY_ID):
        # Safe to collect: there is only one row per run and report.
        for report, run_at in journal.rows_of(REPLAY_ID).select(*_LOAD_KEYS).collect():
            runs_by_report[report].add(run_at)
    return runs_by_report
