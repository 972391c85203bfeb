"""Jobs that each load one report from its raw workbooks into its target table.

Each job returns the table as read back after the load. Rejected workbooks are recorded with the
rejection reason in the ``rejected_sheets`` table, and row counts are logged. ``options`` are passed
through to :func:`load_table`.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, upper

from tallyhouse import catalog
from tallyhouse.jobs.common import LOAD_TIME, open_warehouse
from tallyhouse.plans.ingest import load_exports, read_exports
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.plans.load import LoadRun
from tallyhouse.plans.staging import get_files_to_load
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_workbooks
from tallyhouse.spec import LoadSpec


def load_table(
    spark: SparkSession,
    data_dir: str,
    spec: LoadSpec = catalog.STOCK_IN,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the load defined by ``spec`` and return the target table.

    The ten catalog tables are initialized with their stored rows; any other table starts empty.
    """
    seed_specs = [
        report for report in catalog.REPORTS if report.table_name == spec.table_name
    ]
    warehouse = open_warehouse(spark, data_dir, seed_specs, output_dir)
    table = warehouse.table(spec.table_name)
    workbooks = get_files_to_load(read_workbooks(spark, data_dir), warehouse)
    with ScratchDir(spark) as scratch:
        exports = read_exports(workbooks, [spec], warehouse, scratch)
        load_exports(exports, warehouse, LoadJournal(warehouse), LoadRun(load_time))
    if table.schema() is None:
        return spark.createDataFrame([], exports.specs[0].table_schema)
    return table.read()


def load_dim_measurement_unit(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Merge units of measurement, keeping one row per name."""
    return load_table(spark, data_dir, catalog.DIM_MEASUREMENT_UNIT, **options)


def load_dim_storage(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Upsert warehouses on the report's sequence number."""
    return load_table(spark, data_dir, catalog.DIM_STORAGE, **options)


def load_dim_storage_group(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Upsert the manually maintained warehouse-to-group mapping on warehouse name."""
    return load_table(spark, data_dir, catalog.DIM_STORAGE_GROUP, **options)


def load_dim_storage_group_category(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Upsert the manually maintained mapping from warehouse group to category on group name."""
    return load_table(spark, data_dir, catalog.DIM_STORAGE_GROUP_CATEGORY, **options)


def load_dim_supplier(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Upsert suppliers on the report's sequence number."""
    return load_table(spark, data_dir, catalog.DIM_SUPPLIER, **options)


def load_dim_customer(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Upsert customers on customer code."""
    return load_table(spark, data_dir, catalog.DIM_CUSTOMER, **options)


def load_dim_product(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Upsert products and their bills of materials on the report's sequence number."""
    return load_table(spark, data_dir, catalog.DIM_PRODUCT, **options)


def load_stock_in(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Upsert purchase lines on order, supplier and product, excluding total rows."""
    return load_table(spark, data_dir, catalog.STOCK_IN, **options)


def load_stock_out(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Overwrite the sales lines table, unless a workbook is rejected."""
    return load_table(spark, data_dir, catalog.STOCK_OUT, **options)


def load_stock_remaining(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Overwrite the stock balances table, unless a workbook is rejected."""
    return load_table(spark, data_dir, catalog.STOCK_REMAINING, **options)


def _normalize_supplier_codes(rows: DataFrame) -> DataFrame:
    normalized_code = upper(trim("supplier_code"))
    return rows.withColumn("supplier_code", normalized_code).filter(
        "supplier_code <> ''"
    )


SUPPLIERS_BY_CODE = LoadSpec(
    report="suppliers_by_code",
    table=catalog.DIM_SUPPLIER.table_name,
    file_name=catalog.DIM_SUPPLIER.file_name,
    header_rows=3,
    footer_rows=1,
    keys=("supplier_code",),
    stamped=True,
    preprocess=_normalize_supplier_codes,
    columns={
        "index": catalog.INTEGER,
        "supplier_code": catalog.TEXT,
        "supplier_name": catalog.TEXT,
        "supplier_address": catalog.TEXT,
        "accounts_payable": catalog.DECIMAL,
    },
)


def load_with_custom_spec(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Upsert suppliers on their normalized code, which is stable, unlike the sequence number.

    The spec defines only five columns; the table's other columns keep their values.
    """
    return load_table(spark, data_dir, SUPPLIERS_BY_CODE, **options)


PURCHASES_WITH_CUSTOM_FORMATS = replace(
    catalog.STOCK_IN,
    missing_tokens=("na", "-", "chưa rõ", " "),
    date_spellings=("M/d/yyyy HH:mm", "d/M/yyyy", "dd.MM.yy"),
)


def load_with_own_formats(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Load purchase lines with extra date formats and null tokens found in manually entered data.

    The default rules would parse these dates as null and reject a workbook with these tokens.
    """
    return load_table(spark, data_dir, PURCHASES_WITH_CUSTOM_FORMATS, **options)


def load_with_inferred_types(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Load exported customers into a new table, using a spec with column names but no types.

    Each column gets the narrowest type that fits all its values, so type mismatches cannot occur.
    """
    base_spec = catalog.DIM_CUSTOMER
    spec = replace(
        base_spec, report="exported_customers", columns=base_spec.names, stamped=False
    )
    return load_table(spark, data_dir, spec, **options)


def load_same_exports_twice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the same purchase lines on two consecutive days, as when no new export arrives.

    Every key already exists in the second load, so it updates timestamps but inserts no rows.
    """
    spec = catalog.STOCK_IN
    warehouse = open_warehouse(spark, data_dir, [spec], output_dir)
    workbooks = get_files_to_load(read_workbooks(spark, data_dir), warehouse)
    with ScratchDir(spark) as scratch:
        exports = read_exports(workbooks, [spec], warehouse, scratch)
        for run_at in (load_time, load_time + timedelta(days=1)):
            load_exports(exports, warehouse, LoadJournal(warehouse), LoadRun(run_at))
    return warehouse.table(spec.table_name).read()
