"""Shared job helpers for reading the sheet backlog and opening the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import LOOKUPS, REPORTS
from tallyhouse.operators.sheets import Specs
from tallyhouse.plans.exports import Exports, TypedExports
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import (
    has_table,
    read_stored_table,
    read_table,
    table_path,
)
from tallyhouse.spec import LoadSpec
from tallyhouse.threads import run_in_parallel

# Default timestamp for updated rows, fixed so that job results are reproducible.
LOAD_TIME = datetime(2024, 2, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or ScratchDir(spark).path("output")


def open_warehouse(
    spark: SparkSession, data_dir: str, specs: Specs = (), output_dir: str | None = None
) -> Warehouse:
    """Open a warehouse, creating missing tables for the specs whose columns all have types.

    New tables for the ten reports are seeded with any rows in ``data_dir``; others start empty.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))

    def initialize_table(spec: LoadSpec) -> None:
        table = warehouse.table(spec.table_name)
        if table.schema() is not None or not all(spec.types.values()):
            return
        source_table = "dim_lookups" if spec in LOOKUPS else spec.report
        if spec not in REPORTS or not has_table(spark, data_dir, source_table):
            table.create(spec.table_schema)
        elif spec in LOOKUPS:
            table.replace(read_stored_table(spark, data_dir, spec))
        else:
            table.create(spec.table_schema, [table_path(data_dir, spec.report)])

    specs_by_table = {spec.table_name: spec for spec in (*reversed(specs), *REPORTS)}
    run_in_parallel(
        spark,
        initialize_table,
        map(specs_by_table.get, {spec.table_name for spec in specs}),
    )
    return warehouse


def read_backlog(spark: SparkSession, data_dir: str, specs: Specs = REPORTS) -> Exports:
    """Read the pending exported sheets for the given reports from ``sheet_rows``."""
    return Exports(read_table(spark, data_dir, "sheet_rows"), specs, ScratchDir(spark))


def read_typed_backlog(
    spark: SparkSession, data_dir: str, specs: Specs, scratch: ScratchDir | None = None
) -> Exports:
    """Read the backlog and cast it once, for jobs that read several batches or reread one."""
    grid = read_table(spark, data_dir, "sheet_rows")
    return TypedExports(grid, specs, scratch or ScratchDir(spark))


def read_backlog_batch(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    """Return one report's typed rows from :func:`read_backlog`, for jobs that read them once."""
    return read_backlog(spark, data_dir, [spec]).batch(spec)
