"""Exported sheets that are validated once and reused across loads."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.functions.sql_text import literal, literal_list, quoted
from tallyhouse.operators import sheets
from tallyhouse.operators.sheets import IS_ACCEPTED, Specs
from tallyhouse.operators.sizing import estimate_input_bytes
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.workbooks import scan_workbooks
from tallyhouse.spec import LINEAGE_COLUMNS, LoadSpec, require_distinct

_ONE_FOLDER_BYTES = 128 << 20
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def route_by_name(
    files: DataFrame, specs: Specs, name_col: str = "file_name"
) -> DataFrame:
    """Keep files whose ``name_col`` exactly matches a spec's file name, and add ``report``."""
    reports_by_file = defaultdict(list)
    for spec in specs:
        reports_by_file[spec.file_name].append(spec.report)
    routes_sql = f"from_json({literal(json.dumps(reports_by_file))}, 'map<string, array<string>>')"
    matched_files = files.filter(f"{name_col} IN ({literal_list(reports_by_file)})")
    return matched_files.withColumn(
        "report", expr(f"explode({routes_sql}[{name_col}])")
    )


def read_workbook_grid(
    workbooks: DataFrame, specs: Specs, copy: str = "book_id"
) -> DataFrame:
    """Read the workbooks that match a spec into a grid, without decoding other files.

    A workbook's ``run_at`` is its modification time. Its ``sheet_id`` is a struct of its path and
    the column named by ``copy``, since one landed file can, for example, be staged in several books.
    """
    id_exprs = ("report", "modified_at AS run_at", f"struct(path, {copy}) AS sheet_id")
    return scan_workbooks(
        route_by_name(workbooks, specs).selectExpr(*id_exprs, "content")
    )


class SheetCounts(NamedTuple):
    """Total and rejected sheet counts for a report."""

    sheets: int
    rejected: int


class Exports:
    """A grid and the validation result for each of its sheets.

    The results, one row per sheet, are materialized eagerly. As long as they are small enough to
    broadcast, removing footers and dropping rejected sheets does not shuffle the grid.
    """

    def __init__(self, grid: DataFrame, specs: Specs, scratch: ScratchDir) -> None:
        require_distinct(specs, "report")
        self.spark = scratch.spark
        self.specs = specs
        self.grid = sheets.filter_by_reports(grid, specs)
        metric_exprs = {}
        for i, spec in enumerate(specs):
            report_filter = f"report = {literal(spec.report)}"
            metric_exprs[f"sheets_{i}"] = f"count_if({report_filter})"
            metric_exprs[f"rejected_{i}"] = (
                f"count_if({report_filter} AND NOT {IS_ACCEPTED})"
            )
        validation = sheets.summarize_row_checks(self._read_rows(scratch), specs)
        self.sheets, counts = scratch.keep_measured(validation, **metric_exprs)
        self.tallies = {
            spec.report: SheetCounts(counts[f"sheets_{i}"], counts[f"rejected_{i}"])
            for i, spec in enumerate(specs)
        }

    def batch(self, spec: LoadSpec, predicate: str = "true") -> DataFrame:
        """Return a report's typed rows with ``LINEAGE_COLUMNS``, after applying its cleanup hook.

        Rows come from the accepted sheets that match ``predicate``, a SQL condition on ``run_at``.
        """
        accepted = sheets.filter_by_reports(self.sheets, [spec]).filter(
            f"{IS_ACCEPTED} AND {predicate}"
        )
        batch = self._typed_rows(spec, accepted).filter(predicate)
        if hook := spec.cleanup.hook:
            return hook(batch).selectExpr(*LINEAGE_COLUMNS, *map(quoted, spec.names))
        return batch

    def data_rows(self, status_filter: str = IS_ACCEPTED) -> DataFrame:
        """Return a text grid of the data rows in sheets whose status matches a SQL condition."""
        return sheets.data_rows(
            self.grid, self.sheets.filter(status_filter), self.specs
        )

    def rejected(self) -> DataFrame:
        """Return one row per rejected ``sheet`` (the path, for a workbook) with its ``reason``."""
        is_file = isinstance(self.sheets.schema["sheet_id"].dataType, StructType)
        return self.sheets.filter(f"NOT {IS_ACCEPTED}").selectExpr(
            "report",
            f"{'sheet_id.path' if is_file else 'string(sheet_id)'} AS sheet",
            "run_at",
            "status AS reason",
            "width",
            "misfit_row",
        )

    def _read_rows(self, scratch: ScratchDir) -> DataFrame:
        return sheets.with_row_checks(self.grid, self.specs)

    def _typed_rows(self, spec: LoadSpec, accepted: DataFrame) -> DataFrame:
        return sheets.bind_columns(sheets.data_rows(self.grid, accepted, [spec]), spec)


class TypedExports(Exports):
    """Exports that compute the grid only once, for expensive grids or frequently reused batches.

    A single pass casts and materializes all rows, with separate columns for each report. Validation
    and batches then read only the columns they need.
    """

    def _read_rows(self, scratch: ScratchDir) -> DataFrame:
        spec_index_sql = f"if(is_data, {sheets.report_setting_sql(self.specs, self.specs.index)}, NULL)"
        typed_exprs = [
            f"if(slot = {i}, {sql}, NULL) AS {quoted(f'{i}:{name}')}"
            for i, spec in enumerate(self.specs)
            for name, sql in sheets.build_column_expressions(spec).items()
        ]
        df = sheets.normalize_nulls(super()._read_rows(scratch), self.specs).drop(
            "kinds"
        )
        df = df.withColumn("slot", expr(spec_index_sql)).selectExpr(
            "* EXCEPT (cells, slot)", *typed_exprs
        )
        # Partition large grids by report so each load can prune the other reports' files.
        is_large = len(self.specs) > 1 and estimate_input_bytes(df) > _ONE_FOLDER_BYTES
        self._path = (
            self._write_by_report(df, scratch) if is_large else scratch.write(df)
        )
        self._schema = df.schema
        return self._read(df.columns[: -len(typed_exprs)])

    def _typed_rows(self, spec: LoadSpec, accepted: DataFrame) -> DataFrame:
        spec_index = self.specs.index(spec)
        column_mapping = {f"{spec_index}:{name}": name for name in spec.names}
        df = self._read([*LINEAGE_COLUMNS, "report", "is_data", *column_mapping])
        report_rows = sheets.filter_by_reports(df, [spec]).filter("is_data")
        data_rows = sheets.skip_footer(report_rows, accepted, [spec])
        return data_rows.drop("report", "is_data").withColumnsRenamed(column_mapping)

    def _write_by_report(self, df: DataFrame, scratch: ScratchDir) -> str:
        # Allow one open file writer per report; otherwise each task sorts all its rows by report.
        conf = df.sparkSession.conf
        previous_limit = conf.get(_MAX_FILE_WRITERS_CONF)
        conf.set(_MAX_FILE_WRITERS_CONF, len(self.specs) + 1)
        try:
            return scratch.write(df, partition_by=["report"])
        finally:
            conf.set(_MAX_FILE_WRITERS_CONF, previous_limit)

    def _read(self, columns: Sequence[str]) -> DataFrame:
        # Spark estimates a projection's size from its share of the read schema. Including the other
        # reports' null columns would make a large batch look small enough to broadcast.
        schema = StructType([self._schema[name] for name in columns])
        return self.spark.read.schema(schema).parquet(self._path)
