"""Tests for each audit and report, using small datasets with hand-calculated expected results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.catalog import DIM_SUPPLIER, STOCK_IN, STOCK_REMAINING
from tallyhouse.jobs.audits import amounts, keys, sheets
from tallyhouse.jobs.loads.history import keyed_row_history
from tallyhouse.jobs.reports import parties, stock, trade
from tallyhouse.sources.tables import SCHEMAS
from tests.support.rows import assert_same_rows

D1, D2, D3 = (datetime(2024, 1, day) for day in (1, 2, 3))
SEP, NOV, DEC = (datetime(2023, month, 2) for month in (9, 11, 12))


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


def sheet(sheet_id, run_at, spec, records, titles=None, footer=("Signed",)):
    """Build a sheet's grid rows from records that map column names to cell text."""
    cell_rows = [
        titles or spec.names,
        *(list(map(row.get, spec.names)) for row in records),
        footer,
    ]
    sheet_metadata = {"sheet_id": sheet_id, "run_at": run_at, "report": spec.report}
    return [
        sheet_metadata
        | {"row_no": row_no, "cells": cells, "kinds": [cell and "s" for cell in cells]}
        for row_no, cells in enumerate(cell_rows, start=spec.header_rows)
    ]


BALANCE_COLUMNS = "storage_name good_code stock_remaining_quantity"
SUPPLIER_COLUMNS = "index supplier_code supplier_name"
SWAPPED_HEADER = ["good_code", "storage_name", *STOCK_REMAINING.names[2:]]
# Company names and phone numbers are fictitious.
TABLES = {
    "sheet_rows": [
        *sheet(
            1,
            D1,
            STOCK_REMAINING,
            rows(BALANCE_COLUMNS, ("K1", "A", "5"), ("K1", "B", "1")),
        ),
        *sheet(
            2,
            D2,
            STOCK_REMAINING,
            rows(BALANCE_COLUMNS, ("K1", "A", "many")),
            titles=SWAPPED_HEADER,
        ),
        *sheet(
            3,
            D3,
            STOCK_REMAINING,
            rows(BALANCE_COLUMNS, ("K1", "A", "7")),
            footer=("K1", "C", "N/A"),
        ),
        *sheet(
            4,
            D1,
            DIM_SUPPLIER,
            rows(SUPPLIER_COLUMNS, ("1", "S1", "One"), ("2", "S2", "Two")),
        ),
        *sheet(5, D2, DIM_SUPPLIER, rows(SUPPLIER_COLUMNS, ("1", "S1", "One"))),
        *sheet(6, D3, DIM_SUPPLIER, rows(SUPPLIER_COLUMNS, ("1", "S2", None))),
        *sheet(
            7,
            D1,
            STOCK_IN,
            rows(
                "bank_code purchase_value order_date",
                ("b", "2", "31/1/2024"),
                ("b", "3"),
                ("Tổng cộng", "6"),
            ),
        ),
    ],
    "stock_in": rows(
        "order_id supplier_code good_code remaining_quantity unit_price purchase_value order_date "
        "expected_deliver_date sale_contract",
        ("P1", "S1", "A", 2, 10, 20, SEP, SEP, "O1"),
        ("P1", "S1", "A", 3, 12, 36, NOV, DEC, "O1"),
        ("P2", " s2", "B", 1, None, None, SEP, None, "O9"),
    ),
    "stock_out": rows(
        "order_id customer_code good_code order_date ordered_quantity remaining_quantity "
        "expected_revenue realized_revenue",
        ("O1", "C1", "A", SEP, 2, 2, 50, 30),
        ("O2", "C1", "A", DEC, 1, 1, 20, 5),
        ("O3", "C2", "L", DEC, 1, 4, 9, 9),
    ),
    "stock_remaining": rows(
        f"{BALANCE_COLUMNS} stock_in_quantity stock_out_quantity",
        ("K1", "A", 4, 5, 1),
        ("K2", "B", 3, 2, 0),
    ),
    "dim_supplier": rows(
        f"{SUPPLIER_COLUMNS} phone_number",
        (1, "S1", "One", "09-01"),
        (2, "S2", None, "000"),
    ),
    "dim_customer": rows(
        "customer_code customer_name cellphone_number",
        ("C1", "Sao Mai", "0901"),
        ("C2", "SAO  MAI", "000"),
    ),
    "dim_product": rows(
        "index product_code material_code material_quantity inventory_quantity_threshold",
        (1, "A", "B", 2, 7),
        (2, "B", "M", 5),
        (3, "L", "L", 1),
    ),
    "dim_lookups": rows(
        "report index storage_name storage_group_name storage_group_category",
        ("dim_storage", 1, "K1"),
        ("dim_storage_group", None, "K1", "North"),
        ("dim_storage_group_category", None, None, "North", "Own"),
    ),
}

EXPECTED = {
    sheets.header_drift_audit: [
        (
            2,
            D2,
            "stock_remaining",
            1,
            "storage_name",
            "storage_name",
            "good_code",
            "good_code",
        ),
        (
            2,
            D2,
            "stock_remaining",
            2,
            "good_code",
            "good_code",
            "storage_name",
            "storage_name",
        ),
    ],
    sheets.footer_loss_audit: [(3, D3, "stock_remaining", 7, "K1", "C", 3)],
    sheets.total_row_reconciliation: [(7, D1, "stock_in", 8, 2, 6, 5, False)],
    sheets.misfit_cell_quarantine: [
        (
            2,
            D2,
            "stock_remaining",
            6,
            "stock_remaining_quantity",
            "many",
            "dec",
            "rejects",
        ),
        (7, D1, "stock_in", 6, "order_date", "31/1/2024", "ts", "nulled"),
    ],
    sheets.snapshot_changes_between_runs: [
        (D3, D1, "K1", "A", "changed", 5, 7),
        (D3, D1, "K1", "B", "removed", 1, None),
    ],
    keys.duplicate_key_audit: [("stock_in", "P1", "S1", "A", 2, 2, True)],
    keys.stale_rows_audit: [("dim_supplier", "2", 1, None, D1)],
    keys.index_shift_audit: [("dim_supplier", 1, "S1", "S2", 2)],
    keys.orphan_reference_audit: [
        ("stock_in", "supplier_code", " s2", 1, "S2"),
        ("stock_remaining", "storage_name", "K2", 1, None),
        ("dim_product", "material_code", "M", 1, None),
    ],
    amounts.derived_amount_audit: [
        ("stock_remaining", "K2", "B", "stock_remaining_quantity", 3, 2)
    ],
    trade.overdue_purchase_aging: [
        ("S1", "over_90", 1, 2, 20, SEP),
        ("S1", "1_30", 1, 3, 36, DEC),
        (" s2", "undated", 1, 1, 0, None),
    ],
    trade.customer_monthly_revenue: [
        ("C1", date(2023, 9, 1), "Sao Mai", 1, 50, 30, 30, 1),
        ("C1", date(2023, 12, 1), "Sao Mai", 1, 20, 5, 35, 2),
        ("C2", date(2023, 12, 1), "SAO  MAI", 1, 9, 9, 9, 1),
    ],
    trade.sales_at_latest_purchase_price: [
        ("O1", "A", SEP, 2, 50, SEP, 10, 30),
        ("O2", "A", DEC, 1, 20, NOV, 12, 8),
        ("O3", "L", DEC, 1, 9, None, None, None),
    ],
    trade.purchases_per_sales_order: [
        ("O1", 2, 2, 56, DEC, 1, 50),
        ("O9", 1, 1, 0, None, 0, 0),
    ],
    stock.stock_rollup_by_storage: [
        ("storage", "Own", "North", "K1", 1, 5, 1, 4),
        ("storage", None, None, "K2", 1, 2, 0, 3),
        ("group", "Own", "North", None, 1, 5, 1, 4),
        ("group", None, None, None, 1, 2, 0, 3),
        ("category", "Own", None, None, 1, 5, 1, 4),
        ("category", None, None, None, 1, 2, 0, 3),
        ("total", None, None, None, 2, 7, 1, 7),
    ],
    stock.stock_position_by_good: [
        ("A", 4, 5, 3, 6, 7, True),
        ("B", 3, 1, 0, 4, None, False),
        ("L", 0, 0, 4, -4, None, True),
    ],
    stock.bill_of_materials_closure: [
        ("A", "B", 1, False),
        ("A", "M", 2, True),
        ("B", "M", 1, True),
        ("L", "L", 1, False),
    ],
    stock.base_material_demand: [("M", "base", 30.0), ("L", "loop", 4.0)],
    parties.party_identity_clusters: [
        ("supplier", "S1", "customer:C1", 2),
        ("customer", "C1", "customer:C1", 2),
        ("supplier", "S2", "supplier:S2", 1),
        ("customer", "C2", "customer:C2", 1),
    ],
    parties.near_duplicate_customer_names: [("SAO  MAI", "Sao Mai", 1.0)],
    keyed_row_history: [
        ("dim_supplier", "1", None, None, 1, D1, D3, 4, 4, ""),
        (
            "dim_supplier",
            "1",
            None,
            None,
            2,
            D3,
            None,
            6,
            4,
            "supplier_code,supplier_name",
        ),
        ("dim_supplier", "2", None, None, 1, D1, None, 4, 5, ""),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("examples")
    for name, records in TABLES.items():
        schema = to_arrow_schema(spark.createDataFrame([], SCHEMAS[name]).schema)
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def assert_result_equals(result_df, expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, example_dir, job):
    assert_result_equals(job(spark, example_dir), EXPECTED[job])


def test_upsert_audit_returns_expected_change_counts(spark, example_dir):
    changes_df = keys.audit_upsert_changes(spark, example_dir).where(
        "changed + blanked + filled > 0"
    )
    expected = [("supplier_code", 2, 1, 0, 0), ("supplier_name", 2, 0, 1, 1)]
    expected.append(("phone_number", 2, 0, 2, 0))
    assert_result_equals(changes_df, [("dim_supplier", *row) for row in expected])
