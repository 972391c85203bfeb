"""Bulk loading of multiple books into shared tables keyed by book ID.

Each (book, report) pair is an independent load: keys match within the book, a reload replaces only
that book's rows, and a failure leaves them intact. All books of a report share one table commit.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.sql_text import literal, timestamp_literal
from tallyhouse.functions.values import CellType
from tallyhouse.operators import merge
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.operators.sheets import IS_ACCEPTED, Specs, filter_by_reports
from tallyhouse.plans.exports import Exports
from tallyhouse.plans.ingest import read_exports
from tallyhouse.plans.journal import LOAD_STATUS, REJECTION_ERROR, LoadJournal
from tallyhouse.plans.load import LoadRun, summarize_error
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.warehouse import ParquetTable, Warehouse
from tallyhouse.spec import (
    CONFLICT,
    LINEAGE_COLUMNS,
    TRUNCATE,
    LoadSpec,
    require_distinct,
)
from tallyhouse.threads import run_in_parallel

logger = logging.getLogger(__name__)

BOOK_ID_COLUMN = "book_id"

_COUNT_COLUMNS = ("sheets", "rejected", *merge.ROW_COUNTS, "rows_after")


def with_book_key(spec: LoadSpec) -> LoadSpec:
    """Return the spec for a multi-book table, with the book ID as its first column and key."""
    return replace(
        spec,
        columns={BOOK_ID_COLUMN: CellType.INTEGER, **spec.types},
        keys=(BOOK_ID_COLUMN, *spec.keys),
    )


def ingest_books(
    workbooks: DataFrame,
    books: DataFrame,
    specs: Specs,
    warehouse: Warehouse,
    run: LoadRun,
) -> DataFrame:
    """Load the raw workbooks and return the run's log rows, one per report and book in ``books``.

    Restarting an interrupted run with the same ID only writes the tables it has not yet committed.
    """
    require_distinct(specs, "table_name")
    journal = LoadJournal(warehouse)
    if not journal.has_run(run.run_id):
        with ScratchDir(warehouse.spark) as scratch:
            exports = read_exports(workbooks, specs, warehouse, scratch)
            journal.report_rejected(exports, run.run_id)

            def load_table(spec: LoadSpec) -> DataFrame:
                table = warehouse.table(spec.table_name)
                metrics = union_all(
                    [books, *_load_report(exports, spec, table, run, scratch)]
                )
                label_exprs = (
                    f"{literal(spec.report)} AS report",
                    f"{literal(spec.mode)} AS mode",
                )
                return metrics.selectExpr("*", *label_exprs)

            metrics = union_all(
                run_in_parallel(warehouse.spark, load_table, exports.specs)
            )
            sum_exprs = [
                expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
            ]
            results = metrics.groupBy(BOOK_ID_COLUMN, "report", "mode").agg(
                *sum_exprs, expr("min(error) AS error")
            )
            audit_exprs = (
                f"{timestamp_literal(run.load_time)} AS run_at",
                f"{LOAD_STATUS} AS status",
            )
            journal.log_rows(results.selectExpr("*", *audit_exprs), run.run_id)
    return journal.rows_of(run.run_id)


def _load_report(
    exports: Exports,
    spec: LoadSpec,
    table: ParquetTable,
    run: LoadRun,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Load one table and return partial per-book counts and errors for the caller to aggregate."""
    book_spec = with_book_key(spec)
    metadata = {"run_id": run.run_id}
    if table.schema() is None:
        table.create(book_spec.table_schema)
    # If this run has already committed, recompute its counts from the version it started from.
    base_version = next(
        version for version in table.history() if version.note != metadata
    )
    needs_commit = base_version == table.latest()
    target = table.read(base_version)
    validation = scratch.keep(
        _validate_books(filter_by_reports(exports.sheets, [spec]), target, book_spec)
    )
    valid_books = validation.filter("error IS NULL").select(BOOK_ID_COLUMN)
    try:
        source = exports.batch(spec).withColumn(
            BOOK_ID_COLUMN, col(f"sheet_id.{BOOK_ID_COLUMN}")
        )
        batch = null_safe_join(source, valid_books, [BOOK_ID_COLUMN], "left_semi")
        if spec.mode == TRUNCATE:
            results = merge.key_counts(batch, [BOOK_ID_COLUMN], "inserted")
            results = results.withColumn("rows_read", col("inserted"))
            if needs_commit:
                unchanged_rows = null_safe_join(
                    target, valid_books, [BOOK_ID_COLUMN], "left_anti"
                )
                table.replace(
                    union_all([unchanged_rows, batch.drop(*LINEAGE_COLUMNS)]), metadata
                )
        else:
            build_changes = (
                merge.conflict_changes
                if spec.mode == CONFLICT
                else merge.upsert_changes
            )
            changes = scratch.keep(
                build_changes(
                    batch, target, book_spec, timestamp_literal(run.load_time)
                )
            )
            count_exprs = [
                expr(f"{sql} AS {name}") for name, sql in merge.ROW_COUNTS.items()
            ]
            results = changes.groupBy(BOOK_ID_COLUMN).agg(*count_exprs)
            if needs_commit:
                table.merge(changes, book_spec.keys, metadata)
    except Exception as error:
        logger.exception("%s: failed", spec.report)
        results = valid_books.withColumn("error", lit(summarize_error(error)))
    zero_counts = dict.fromkeys(merge.ROW_COUNTS, lit(0))
    final_counts = merge.key_counts(table.read(), [BOOK_ID_COLUMN], "rows_after")
    return [validation.withColumns(zero_counts), results, final_counts]


def _validate_books(sheets: DataFrame, target: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return total and rejected sheet counts and any blocking error for each book with workbooks."""
    checks = [
        sheets.selectExpr(
            f"sheet_id.{BOOK_ID_COLUMN}", "status", "string(NULL) AS problem"
        )
    ]
    if spec.mode == CONFLICT:
        duplicates = merge.find_duplicate_keys(target, spec.keys)
        checks.append(
            duplicates.selectExpr(
                BOOK_ID_COLUMN, "'stored keys are not unique' AS problem"
            )
        )
    return (
        union_all(checks)
        .groupBy(BOOK_ID_COLUMN, lit(spec.mode).alias("mode"))
        .agg(
            expr("count(status) AS sheets"),
            expr(f"count_if(NOT {IS_ACCEPTED}) AS rejected"),
            expr("min(problem) AS problem"),
        )
        .filter("sheets > 0")
        .selectExpr(
            BOOK_ID_COLUMN,
            "sheets",
            "rejected",
            f"coalesce({REJECTION_ERROR}, problem) AS error",
        )
    )
