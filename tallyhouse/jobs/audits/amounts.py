"""Consistency checks for derived amounts in stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import STOCK_IN, STOCK_OUT, STOCK_REMAINING
from tallyhouse.functions.amounts import rounded_product_sql
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import read_stored_table
from tallyhouse.spec import LoadSpec

_UNDELIVERED_QUANTITY_SQL = "ordered_quantity - delivered_quantity"

# Each table's derived columns and the SQL expressions that compute them.
DERIVED_COLUMNS = (
    (
        STOCK_IN,
        {
            "remaining_quantity": _UNDELIVERED_QUANTITY_SQL,
            "purchase_value": rounded_product_sql("ordered_quantity", "unit_price"),
        },
    ),
    (
        STOCK_OUT,
        {
            "remaining_quantity": _UNDELIVERED_QUANTITY_SQL,
            "unrealized_revenue": "expected_revenue - realized_revenue",
        },
    ),
    (
        STOCK_REMAINING,
        {"stock_remaining_quantity": "stock_in_quantity - stock_out_quantity"},
    ),
)


def derived_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts that differ from the value recomputed from the same row.

    This catches swapped numeric columns, which pass every type check. Amounts that are null or
    cannot be recomputed are not reported.
    """

    def recompute_amounts(spec: LoadSpec, formulas: dict[str, str]) -> DataFrame:
        checks_sql = ", ".join(
            f"struct({literal(column)} AS column_name, {column} AS stated, "
            f"CAST({formula} AS DECIMAL(37, 4)) AS computed)"
            for column, formula in formulas.items()
        )
        id_column = "order_id" if "order_id" in spec.names else "storage_name"
        return read_stored_table(spark, data_dir, spec).selectExpr(
            f"{literal(spec.report)} AS table_name",
            f"{id_column} AS order_or_storage",
            "good_code",
            f"inline(array({checks_sql}))",
        )

    return union_all(recompute_amounts(*entry) for entry in DERIVED_COLUMNS).filter(
        "stated <> computed"
    )
