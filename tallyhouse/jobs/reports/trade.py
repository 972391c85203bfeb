"""Purchase and sales reports: spend, revenue, margins and overdue deliveries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.catalog import DIM_CUSTOMER, DIM_SUPPLIER, STOCK_IN, STOCK_OUT
from tallyhouse.functions.amounts import month_start_sql, rounded_product_sql, total
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.jobs.common import LOAD_TIME, open_warehouse
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import as_of_join, with_rank
from tallyhouse.plans.ingest import load_workbooks
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.plans.load import LoadRun
from tallyhouse.plans.staging import get_files_to_load
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_stored_table, read_workbooks
from tallyhouse.spec import UPDATED_AT_COLUMN


def _with_party_name(df: DataFrame, parties: DataFrame, role: str) -> DataFrame:
    """Add the supplier or customer name, taking the minimum if a code has several names."""
    names = parties.groupBy(f"{role}_code").agg(
        expr(f"min({role}_name) AS {role}_name")
    )
    return lookup_join(df, names, [f"{role}_code"])


def load_then_supplier_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the purchase and supplier workbooks, then aggregate spend by supplier and month."""
    specs = [STOCK_IN, DIM_SUPPLIER]
    warehouse = open_warehouse(spark, data_dir, specs, output_dir)
    workbooks = get_files_to_load(read_workbooks(spark, data_dir), warehouse)
    load_workbooks(
        workbooks, specs, warehouse, LoadJournal(warehouse), LoadRun(load_time)
    )
    purchases, suppliers = (warehouse.table(spec.table_name).read() for spec in specs)
    spend = purchases.groupBy(
        "supplier_code", expr(f"{month_start_sql('order_date')} AS month")
    ).agg(
        expr("count(*) AS lines"),
        expr("count(DISTINCT order_id) AS orders"),
        expr(
            f"count_if({UPDATED_AT_COLUMN} = {timestamp_literal(load_time)}) AS stamped"
        ),
        expr(f"{total('purchase_value')} AS purchase_value"),
    )
    return _with_party_name(spend, suppliers, "supplier").selectExpr(
        "supplier_code",
        "month",
        "supplier_name",
        "lines",
        "orders",
        "stamped",
        "purchase_value",
    )


def overdue_purchase_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Aggregate each supplier's undelivered purchase lines into aging buckets by days overdue."""
    age_sql = f"datediff(DATE '{as_of_date}', CAST(expected_deliver_date AS DATE))"
    bucket_sql = f"""CASE
        WHEN expected_deliver_date IS NULL THEN 'undated'
        WHEN {age_sql} <= 0 THEN 'not_due'
        WHEN {age_sql} <= 30 THEN '1_30'
        WHEN {age_sql} <= 90 THEN '31_90'
        ELSE 'over_90'
    END"""
    value_sql = rounded_product_sql("remaining_quantity", "unit_price")
    return (
        read_stored_table(spark, data_dir, STOCK_IN)
        .filter("remaining_quantity > 0")
        .groupBy("supplier_code", expr(f"{bucket_sql} AS bucket"))
        .agg(
            expr("count(*) AS lines"),
            expr(f"{total('remaining_quantity')} AS open_quantity"),
            expr(
                f"CAST(coalesce(sum({value_sql}), 0) AS DECIMAL(38, 4)) AS open_value"
            ),
            expr("min(expected_deliver_date) AS oldest_due"),
        )
    )


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer and month, with a running total and a rank within the month."""
    monthly_revenue = materialize(
        read_stored_table(spark, data_dir, STOCK_OUT)
        .filter("order_date IS NOT NULL")
        .groupBy("customer_code", expr(f"{month_start_sql('order_date')} AS month"))
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            expr(f"{total('expected_revenue')} AS expected_revenue"),
            expr(f"{total('realized_revenue')} AS realized_revenue"),
        )
    )
    ranked = with_rank(monthly_revenue, ["month"], "realized_revenue", "month_rank")
    # Each window partition has one row per month, regardless of the customer's number of lines.
    running_total_sql = (
        "sum(realized_revenue) OVER (PARTITION BY customer_code ORDER BY month)"
    )
    return _with_party_name(
        ranked, read_stored_table(spark, data_dir, DIM_CUSTOMER), "customer"
    ).selectExpr(
        "customer_code",
        "month",
        "customer_name",
        "orders",
        "expected_revenue",
        "realized_revenue",
        f"CAST({running_total_sql} AS DECIMAL(30, 4)) AS realized_to_date",
        "month_rank",
    )


def sales_at_latest_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with the latest purchase price as of its order date and the margin."""
    sales, purchases = (
        read_stored_table(spark, data_dir, spec) for spec in (STOCK_OUT, STOCK_IN)
    )
    priced_sales = as_of_join(
        sales, purchases, ["good_code"], "order_date", "unit_price", span="1 DAY"
    )
    cost_sql = rounded_product_sql("ordered_quantity", "latest.unit_price")
    return priced_sales.selectExpr(
        "order_id",
        "good_code",
        "order_date",
        "ordered_quantity",
        "expected_revenue",
        "latest.order_date AS price_date",
        "latest.unit_price",
        f"CAST(expected_revenue - {cost_sql} AS DECIMAL(38, 4)) AS margin",
    )


def purchases_per_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases, open purchase lines and expected revenue for each sales contract."""
    is_open = "remaining_quantity > 0"
    purchase_totals = (
        read_stored_table(spark, data_dir, STOCK_IN)
        .filter("sale_contract IS NOT NULL")
        .groupBy("sale_contract")
        .agg(
            expr("count(*) AS purchase_lines"),
            expr(f"count_if({is_open}) AS open_lines"),
            expr(f"{total('purchase_value')} AS purchase_value"),
            expr(f"max(expected_deliver_date) FILTER (WHERE {is_open}) AS last_due"),
        )
    )
    sales_totals = (
        read_stored_table(spark, data_dir, STOCK_OUT)
        .groupBy(expr("order_id AS sale_contract"))
        .agg(expr("count(*) AS lines"), expr(f"{total('expected_revenue')} AS revenue"))
    )
    return purchase_totals.join(sales_totals, "sale_contract", "left").selectExpr(
        *purchase_totals.columns,
        "nvl(lines, 0) AS sold_lines",
        "nvl(revenue, 0) AS expected_revenue",
    )
