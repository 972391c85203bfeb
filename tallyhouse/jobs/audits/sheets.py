"""Audits for sheet errors that positional column mapping and fixed row trimming would hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhouse.catalog import REPORTS, STOCK_IN, STOCK_OUT, STOCK_REMAINING
from tallyhouse.functions.amounts import total
from tallyhouse.functions.values import CellType, has_value_sql, cast_cell_sql
from tallyhouse.jobs.common import read_backlog, open_warehouse
from tallyhouse.operators import sheets
from tallyhouse.operators.joins import lookup_join, null_safe_join, union_all
from tallyhouse.operators.merge import key_counts
from tallyhouse.operators.ordered import with_running_aggregate
from tallyhouse.operators.sheets import SHEET_COLUMNS
from tallyhouse.plans.replay import runs_of
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table

# The column summed by each report's total rows.
TOTALLED_COLUMNS = {
    STOCK_IN.report: "purchase_value",
    STOCK_OUT.report: "expected_revenue",
}


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column headers that differ from the report's most common header at that position.

    ``belongs_to`` names the column that usually has the header, which exposes swapped columns.
    """
    grid = sheets.filter_by_reports(read_table(spark, data_dir, "sheet_rows"), REPORTS)
    non_empty_sheets = (
        grid.filter(f"{sheets.ROW_WIDTH} > 0").select(*SHEET_COLUMNS).distinct()
    )
    header_rows = grid.filter(f"row_no = {sheets.header_rows(REPORTS)}").select(
        *SHEET_COLUMNS, "cells"
    )
    column_keys = ["report", "col_no", "column_name"]
    headers = materialize(
        lookup_join(non_empty_sheets, header_rows, SHEET_COLUMNS)
        .selectExpr(
            "*", f"posexplode({sheets.column_names(REPORTS)}) AS (at, column_name)"
        )
        .withColumn("found_title", expr("coalesce(get(cells, at), '')"))
        .selectExpr(*SHEET_COLUMNS, "at + 1 AS col_no", "column_name", "found_title")
    )
    # Both lookups are safe to broadcast: at most one row per column of the ten reports.
    expected_headers = (
        key_counts(headers, [*column_keys, "found_title"], "sheets")
        .groupBy(*column_keys)
        .agg(expr("min_by(found_title, struct(-sheets, found_title)) AS usual_title"))
    )
    columns_by_header = expected_headers.groupBy(
        "report", expr("usual_title AS found_title")
    ).agg(expr("min_by(column_name, col_no) AS belongs_to"))
    drifted = null_safe_join(headers, broadcast(expected_headers), column_keys).filter(
        "found_title <> usual_title"
    )
    return lookup_join(
        drifted, broadcast(columns_by_header), ["report", "found_title"]
    ).select(
        *SHEET_COLUMNS,
        "col_no",
        "column_name",
        "usual_title",
        "found_title",
        "belongs_to",
    )


def footer_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows dropped as footers even though they contain data (a populated second cell)."""
    specs = [spec for spec in REPORTS if spec.footer_rows == 1]
    exports = read_backlog(spark, data_dir, specs)
    footer_keys = exports.sheets.filter(sheets.IS_ACCEPTED).selectExpr(
        *SHEET_COLUMNS, "last_row AS row_no"
    )
    report_cells_sql = f"slice(cells, 1, {sheets.column_count_sql(specs)})"
    candidates = sheets.skip_header(exports.grid, specs).filter(
        has_value_sql("get(cells, 1)")
    )
    return null_safe_join(
        candidates, footer_keys, [*SHEET_COLUMNS, "row_no"], "left_semi"
    ).selectExpr(
        *SHEET_COLUMNS,
        "row_no",
        "nullif(cells[0], '') AS first_cell",
        "cells[1] AS second_cell",
        f"size(filter({report_cells_sql}, cell -> cell <> '')) AS filled_cells",
    )


def total_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each total row with the sum of the data rows since the previous total."""
    specs = [STOCK_IN, STOCK_OUT]
    exports = read_backlog(spark, data_dir, specs)
    amount_index_sql = sheets.report_setting_sql(
        specs, lambda spec: spec.names.index(TOTALLED_COLUMNS[spec.report])
    )
    amount_sql = cast_cell_sql(f"get(cells, {amount_index_sql})", CellType.DECIMAL)

    total_rows = sheets.skip_header(exports.grid, specs).filter(
        sheets.is_total_row_sql(specs)
    )
    accepted_totals = null_safe_join(
        total_rows,
        exports.sheets.filter(sheets.IS_ACCEPTED).select(*SHEET_COLUMNS),
        SHEET_COLUMNS,
        "left_semi",
    )
    rows = union_all(
        [
            accepted_totals.selectExpr(
                *SHEET_COLUMNS,
                "row_no",
                "row_no AS total_row",
                f"{amount_sql} AS stated",
            ),
            exports.data_rows().selectExpr(
                *SHEET_COLUMNS, "row_no", f"{amount_sql} AS amount"
            ),
        ]
    )
    # In descending row order, the running minimum of total_row is the total each row belongs to.
    assigned_rows = with_running_aggregate(
        rows, SHEET_COLUMNS, "-row_no", "-(row_no div 4096)", "min", "total_row"
    )
    return (
        assigned_rows.filter("running IS NOT NULL")
        .groupBy(*SHEET_COLUMNS, expr("running AS row_no"))
        .agg(
            expr("count_if(total_row IS NULL) AS lines"),
            expr("max(stated) AS stated"),
            expr(f"{total('amount')} AS computed"),
        )
        .withColumn("agrees", expr("stated <=> computed"))
    )


def misfit_cell_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every cell with a type mismatch to ``quarantined_cells``, along with its effect."""
    rows = read_backlog(spark, data_dir).data_rows(sheets.IS_WELL_FORMED)
    mismatches_sql = sheets.type_mismatch_columns_sql(REPORTS, lenient_too=True)
    invalid_cells = rows.selectExpr(
        "*", f"explode({mismatches_sql}) AS misfit"
    ).selectExpr(
        *SHEET_COLUMNS,
        "row_no",
        "misfit.name AS column_name",
        "cells[misfit.at] AS value",
        "misfit.type AS expected_type",
        "if(misfit.lenient, 'nulled', 'rejects') AS effect",
    )
    table = open_warehouse(spark, data_dir, (), output_dir).table("quarantined_cells")
    table.replace(invalid_cells)
    return table.read()


def snapshot_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances added, removed or changed between consecutive valid snapshots."""
    exports = read_backlog(spark, data_dir, [STOCK_REMAINING])
    # The window partition stays small: one row per run.
    window_sql = "OVER (PARTITION BY report ORDER BY run_at)"
    snapshots = (
        runs_of(exports.sheets)
        .filter("rejected = 0")
        .selectExpr(
            "run_at",
            f"lag(run_at) {window_sql} AS before",
            f"lead(run_at) {window_sql} AS after",
        )
    )
    # Emit each balance twice: as the new side of one comparison and the old side of the next.
    comparison_sides_sql = """inline(array(
        struct(run_at AS newer, before AS older, true AS is_new),
        struct(after AS newer, run_at AS older, false AS is_new)
    ))"""
    balance_template = "CAST(sum(if({}, quantity, NULL)) AS DECIMAL(30, 4))"
    change_type_sql = """CASE
        WHEN old_quantity IS NULL THEN 'added'
        WHEN new_quantity IS NULL THEN 'removed'
        ELSE 'changed'
    END"""
    item_keys = ["storage_name", "good_code"]
    return (
        null_safe_join(exports.batch(STOCK_REMAINING), snapshots, ["run_at"])
        .selectExpr(
            *item_keys,
            "nvl(stock_remaining_quantity, 0) AS quantity",
            comparison_sides_sql,
        )
        .filter("newer IS NOT NULL AND older IS NOT NULL")
        .groupBy("newer", "older", *item_keys)
        .agg(
            expr(f"{balance_template.format('NOT is_new')} AS old_quantity"),
            expr(f"{balance_template.format('is_new')} AS new_quantity"),
        )
        .filter("NOT old_quantity <=> new_quantity")
        .selectExpr(
            "newer AS run_at",
            "older AS previous_run_at",
            *item_keys,
            f"{change_type_sql} AS change",
            "old_quantity",
            "new_quantity",
        )
    )
