"""Load a single report into its target table."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.sql_text import quoted, timestamp_literal
from tallyhouse.operators import merge
from tallyhouse.operators.profile import longest_values
from tallyhouse.plans.exports import Exports
from tallyhouse.plans.journal import FAILED, LOADED, SKIPPED, LoadResult
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.store import Table
from tallyhouse.spec import CONFLICT, LINEAGE_COLUMNS, TRUNCATE, LoadSpec

logger = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when the exports or the target table's contents prevent a load."""


@dataclass(frozen=True)
class LoadRun:
    """A single load run across the reports.

    Attributes:
        load_time: Timestamp written to updated rows. Timezone-aware values are converted to UTC.
        run_id: Idempotency key. Restarting with the same ID resumes the run instead of repeating it.
    """

    load_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if self.load_time.tzinfo:
            naive_utc = self.load_time.astimezone(UTC).replace(tzinfo=None)
            object.__setattr__(self, "load_time", naive_utc)


def load_report(
    exports: Exports, spec: LoadSpec, table: Table, run: LoadRun, isolate: bool = False
) -> LoadResult:
    """Load a report's accepted sheets. Any failure leaves the table unchanged.

    A :class:`LoadError` is returned as a failed result. Other errors, such as a rejected write, are
    returned the same way if ``isolate`` is set and re-raised otherwise.
    """
    report = spec.report
    num_sheets, num_rejected = exports.tallies[report]
    result = LoadResult(
        run.run_id, run.load_time, report, spec.mode, SKIPPED, num_sheets, num_rejected
    )
    if not num_sheets:
        logger.warning("%s: skipped, there is no %s", report, spec.file_name)
        return result
    try:
        # Reloading from a snapshot with a missing sheet would silently delete that sheet's rows.
        if num_rejected == num_sheets or (num_rejected and spec.mode == TRUNCATE):
            raise LoadError(f"{num_rejected} of {num_sheets} exports were rejected")
        return _load_batch(exports.batch(spec), spec, table, result)
    except LoadError as error:
        logger.error("%s: failed, %s", report, error)
        return replace(result, status=FAILED, error=str(error))
    except Exception as error:
        if not isolate:
            raise
        logger.exception("%s: failed", report)
        return replace(result, status=FAILED, error=summarize_error(error))


def _load_batch(
    batch: DataFrame, spec: LoadSpec, table: Table, result: LoadResult
) -> LoadResult:
    """Write a batch with its result as commit metadata, so both are committed atomically."""
    max_lengths = longest_values(batch, spec.text_columns) if spec.profiled else {}
    result = replace(result, status=LOADED, longest_values=max_lengths)
    if spec.mode == TRUNCATE:
        with_counts = partial(_with_reload_counts, result)
        result = with_counts(
            table.reload(
                batch.drop(*LINEAGE_COLUMNS), lambda count: with_counts(count).as_note()
            )
        )
    else:
        with ScratchDir(batch.sparkSession) as scratch:
            changes = _build_change_set(
                batch, spec, table, timestamp_literal(result.run_at)
            )
            changes, counts = scratch.keep_measured(changes, **merge.ROW_COUNTS)
            result = replace(result, **counts)
            table.merge(changes, spec.keys, result.as_note())
    _log_result(result)
    return result


def _with_reload_counts(result: LoadResult, rows: int) -> LoadResult:
    return replace(result, rows_read=rows, inserted=rows)


def _build_change_set(
    batch: DataFrame, spec: LoadSpec, table: Table, stamp: str
) -> DataFrame:
    stored_keys = read_stored_keys(table, batch, spec)
    if violation := find_key_violation(stored_keys, spec):
        raise LoadError(violation)
    if spec.mode == CONFLICT:
        return merge.conflict_changes(batch, stored_keys, spec, stamp)
    return merge.upsert_changes(batch, stored_keys, spec, stamp)


def read_stored_keys(table: Table, batch: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the table's key columns, or an empty DataFrame before its first load."""
    df = batch.limit(0) if table.schema() is None else table.read()
    return df.selectExpr(*map(quoted, spec.keys))


def find_key_violation(stored_keys: DataFrame, spec: LoadSpec) -> str | None:
    """Return an error message if the load mode requires unique keys and the table has duplicates."""
    if spec.mode == CONFLICT and (
        duplicate := merge.find_duplicate_keys(stored_keys, spec.keys).first()
    ):
        return f"stored keys are not unique, for example {duplicate.asDict()}"
    return None


def _log_result(result: LoadResult) -> None:
    logger.info(
        "%s: %d rows read and %s, %d inserted and %d updated",
        result.report,
        result.rows_read,
        "reloaded" if result.mode == TRUNCATE else "upserted",
        result.inserted,
        result.updated,
    )
    if result.lost:
        logger.warning(
            "%s: %d rows lost to keys that hold a null", result.report, result.lost
        )
    if result.longest_values:
        logger.info("%s: longest values %s", result.report, result.longest_values)


def summarize_error(error: Exception) -> str:
    """Return the error message without any JVM stack trace."""
    return str(error).partition("\n\tat ")[0].strip() or type(error).__name__
