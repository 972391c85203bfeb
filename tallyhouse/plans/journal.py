"""Audit tables for loads: the load log and the rejected sheets."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.plans.exports import Exports
from tallyhouse.sinks.store import CommitMetadata, find_commit_metadata
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.spec import TRUNCATE

logger = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

LOG_COUNTS = ("rejected", "rows_read", "inserted", "updated", "lost", "rows_after")
LOG_SCHEMA = (
    "run_id string, run_at timestamp_ntz, report string, mode string, status string, "
    "sheets bigint, rejected bigint, rows_read bigint, inserted bigint, updated bigint, "
    "lost bigint, rows_after bigint, error string, longest_values map<string, int>, "
    # Populated only for per-book or per-workbook loads.
    "book_id bigint, path string, reason string"
)

# SQL for computing log rows in bulk from ``mode``, ``sheets`` and ``rejected``.
REJECTION_ERROR = f"""CASE WHEN rejected > 0 AND (rejected = sheets OR mode = '{TRUNCATE}')
    THEN format_string('%d of %d exports were rejected', rejected, sheets)
END"""
LOAD_STATUS = f"if(sheets = 0, '{SKIPPED}', nvl2(error, '{FAILED}', '{LOADED}'))"


@dataclass(frozen=True)
class LoadResult:
    """Status and metrics for the load of one report.

    Counts refer to batch rows, not affected table rows: ``rows_read`` is ``inserted`` plus
    ``updated``, and ``lost`` is the subset of ``updated`` that could not match any target row.
    """

    run_id: str
    run_at: datetime
    report: str
    mode: str
    status: str
    sheets: int
    rejected: int
    rows_read: int = 0
    inserted: int = 0
    updated: int = 0
    lost: int = 0
    rows_after: int | None = None
    error: str | None = None
    longest_values: dict[str, int | None] = field(default_factory=dict)

    def as_note(self) -> CommitMetadata:
        return asdict(self) | {"run_at": self.run_at.isoformat()}

    @classmethod
    def from_note(cls, metadata: CommitMetadata) -> LoadResult:
        return cls(**{**metadata, "run_at": datetime.fromisoformat(metadata["run_at"])})


class LoadJournal:
    """Manages a warehouse's ``load_log`` and ``rejected_sheets`` tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.load_log = warehouse.table("load_log")
        self.rejected_sheets = warehouse.table("rejected_sheets")
        self._started = Folder(warehouse.spark, f"{warehouse.path}/started")

    def begin(self, operation: str) -> bool:
        """Write a start marker for an operation and return whether one already existed.

        Only a restarted operation needs to search commit metadata for work it already completed.
        """
        marker = hashlib.sha256(operation.encode()).hexdigest()
        if self._started.exists(marker):
            return True
        self._started.publish_text(marker, operation)
        return False

    def report_rejected(
        self, exports: Exports, run_id: str, predicate: str = "true"
    ) -> None:
        """Record the rejected sheets that match ``predicate``, once per run and report."""
        counts = {
            report: rejected
            for report, (_, rejected) in exports.tallies.items()
            if rejected
        }
        if counts and self.begin(f"rejections of {run_id}"):
            commits = (
                metadata
                for metadata in self.rejected_sheets.notes()
                if metadata.get("run_id") == run_id
            )
            recorded = {
                report for metadata in commits for report in metadata["reports"]
            }
            counts = {
                report: count
                for report, count in counts.items()
                if report not in recorded
            }
        if not counts:
            return
        rejected = (
            exports.rejected().where(col("report").isin(*counts)).where(predicate)
        )
        table = self.rejected_sheets
        metadata = {"run_id": run_id, "reports": list(counts)}
        table.compact()
        table.append(rejected.select(lit(run_id).alias("run_id"), "*"), metadata)
        for report, count in counts.items():
            logger.warning(
                "%s: %d exports rejected, listed in %s", report, count, table.path
            )

    def has_run(self, run_id: str) -> bool:
        return find_commit_metadata(self.load_log, run_id=run_id) is not None

    def log_results(self, results: Sequence[LoadResult], run_id: str) -> None:
        self.log_rows(self._frame(results), run_id)

    def log_rows(
        self, df: DataFrame, run_id: str, metadata: CommitMetadata | None = None
    ) -> None:
        """Append a run's rows to the load log, filling missing columns with nulls."""
        log_df = self._frame([]).unionByName(df, allowMissingColumns=True)
        self.load_log.compact()
        self.load_log.add_columns(log_df.schema)
        metadata = {"run_id": run_id, **(metadata or {})}
        self.load_log.append(log_df.withColumn("run_id", lit(run_id)), metadata)

    def read(self) -> DataFrame:
        """Return the full load log, or an empty DataFrame if nothing has been logged."""
        return self.load_log.read() if self.load_log.schema() else self._frame([])

    def rows_of(self, run_id: str) -> DataFrame:
        return self.read().where(col("run_id") == run_id)

    def _frame(self, results: Sequence[LoadResult]) -> DataFrame:
        schema = StructType.fromDDL(LOG_SCHEMA)
        arrow_table = pa.Table.from_pylist(
            list(map(asdict, results)), to_arrow_schema(schema)
        )
        return self.load_log.spark.createDataFrame(arrow_table, schema).coalesce(1)
