"""Workbook ingestion: decode each workbook once, then load the report tables in parallel."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from tallyhouse.functions.values import CellType
from tallyhouse.operators.profile import with_inferred_types
from tallyhouse.operators.sheets import Specs
from tallyhouse.plans.exports import Exports, TypedExports, read_workbook_grid
from tallyhouse.plans.journal import FAILED, LoadJournal, LoadResult
from tallyhouse.plans.load import LoadRun, load_report
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.store import Store, Table, find_commit_metadata
from tallyhouse.spec import LoadSpec
from tallyhouse.threads import run_in_parallel

logger = logging.getLogger(__name__)


def read_exports(
    workbooks: DataFrame, specs: Specs, store: Store, scratch: ScratchDir
) -> Exports:
    """Decode and validate the raw workbooks, resolving any column types missing from the specs."""
    grid = read_workbook_grid(workbooks.filter("area = 'raw'"), specs)
    if all(cell_type for spec in specs for cell_type in spec.types.values()):
        return TypedExports(grid, specs, scratch)
    grid = scratch.keep(grid)
    specs = [_with_table_types(spec, store.table(spec.table_name)) for spec in specs]
    return TypedExports(
        grid, [with_inferred_types(spec, grid) for spec in specs], scratch
    )


def load_exports(
    exports: Exports,
    store: Store,
    journal: LoadJournal,
    run: LoadRun,
    isolate: bool = False,
) -> list[LoadResult]:
    """Record the rejected sheets and call :func:`load_report` for every report.

    Tables load in parallel; reports that share a table load sequentially, in spec order.
    """
    results = {}

    def load_table(name: str) -> None:
        for spec in exports.specs:
            if spec.table_name == name:
                results[spec.report] = load_report(
                    exports, spec, store.table(name), run, isolate
                )

    table_names = dict.fromkeys(spec.table_name for spec in exports.specs)
    tasks = [partial(load_table, name) for name in table_names]
    tasks.append(partial(journal.report_rejected, exports, run.run_id))
    run_in_parallel(exports.spark, call, tasks)
    return [results[spec.report] for spec in exports.specs]


def load_workbooks(
    workbooks: DataFrame,
    specs: Specs,
    store: Store,
    journal: LoadJournal,
    run: LoadRun,
    isolate: bool = False,
) -> list[LoadResult]:
    """Load the raw workbooks of the given reports into their tables."""
    with ScratchDir(workbooks.sparkSession) as scratch:
        exports = read_exports(workbooks, specs, store, scratch)
        return load_exports(exports, store, journal, run, isolate)


def ingest(
    workbooks: DataFrame,
    specs: Specs,
    store: Store,
    journal: LoadJournal,
    run: LoadRun | None = None,
) -> DataFrame:
    """Load the raw workbooks, append the results to the load log and return the run's log rows.

    A failed load never stops the others.

    Each load's result is committed atomically with its rows, so restarting an interrupted run with
    the same ``run_id`` loads exactly the tables it has not yet committed. A run that is already in
    the log is a no-op.
    """
    run = run or LoadRun()
    tables = {spec.report: store.table(spec.table_name) for spec in specs}
    results = []
    if journal.begin(f"run {run.run_id}"):
        if journal.has_run(run.run_id):
            return journal.rows_of(run.run_id)
        commits = (
            find_commit_metadata(table, run_id=run.run_id, report=name)
            for name, table in tables.items()
        )
        results = [LoadResult.from_note(metadata) for metadata in commits if metadata]

    completed_reports = {result.report for result in results}
    if pending_specs := [
        spec for spec in specs if spec.report not in completed_reports
    ]:
        results += load_workbooks(
            workbooks, pending_specs, store, journal, run, isolate=True
        )
    results.sort(key=lambda result: list(tables).index(result.report))

    def with_row_count(result: LoadResult) -> LoadResult:
        table = tables[result.report]
        return replace(
            result, rows_after=0 if table.schema() is None else table.count()
        )

    journal.log_results(
        run_in_parallel(workbooks.sparkSession, with_row_count, results), run.run_id
    )
    if failed := [result.report for result in results if result.status == FAILED]:
        logger.error(
            "run %s ended with failed loads: %s", run.run_id, ", ".join(failed)
        )
    return journal.rows_of(run.run_id)


def _with_table_types(spec: LoadSpec, table: Table) -> LoadSpec:
    """Fill in the spec's missing column types from the target table's schema, if it exists."""
    fields = table.schema() or ()
    table_types = {
        field.name.lower(): CellType.holding(field.dataType) for field in fields
    }
    columns = {
        name: cell_type or table_types.get(name.lower())
        for name, cell_type in spec.types.items()
    }
    return replace(spec, columns=columns)
