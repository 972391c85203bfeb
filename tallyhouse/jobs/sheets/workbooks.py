"""Jobs that inspect and validate workbook files before loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tallyhouse.catalog import REPORTS
from tallyhouse.functions.sql_text import literal_list
from tallyhouse.jobs.common import open_warehouse
from tallyhouse.operators import sheets
from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.layout import infer_layouts
from tallyhouse.operators.merge import key_counts
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_workbooks
from tallyhouse.sources.workbooks import scan_workbooks

logger = logging.getLogger(__name__)


def xlsx_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the position, type and text of every non-empty cell in each workbook's first sheet.

    Unreadable files are excluded and recorded in the ``unreadable_files`` table.
    """
    files = read_workbooks(spark, data_dir).select("path", "content")
    grid, metrics = ScratchDir(spark).keep_measured(
        scan_workbooks(files), broken="any(cells IS NULL)"
    )
    if metrics["broken"]:
        unreadable = open_warehouse(spark, data_dir, (), output_dir).table(
            "unreadable_files"
        )
        unreadable.replace(grid.filter("cells IS NULL").select("path").distinct())
        logger.warning("some files are unreadable, listed in %s", unreadable.path)
        grid = null_safe_join(grid, unreadable.read(), ["path"], "left_anti")
    return (
        grid.selectExpr("path", "row_no", "kinds", "posexplode(cells) AS (at, value)")
        .filter("value IS NOT NULL")
        .selectExpr("path", "row_no", "at + 1 AS col_no", "kinds[at] AS kind", "value")
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook against the report spec matching its file name.

    Returns the validation status and sheet dimensions of each workbook.
    """
    report_entries = literal_list(
        name for spec in REPORTS for name in (spec.file_name, spec.report)
    )
    files = read_workbooks(spark, data_dir).selectExpr(
        f"map({report_entries})[file_name] AS report",
        "modified_at AS run_at",
        "path AS sheet_id",
        "content",
    )
    row_checks = sheets.with_row_checks(scan_workbooks(files), REPORTS)
    row_checks = ScratchDir(spark).keep(row_checks.drop("cells", "kinds"))
    validation_results = sheets.summarize_row_checks(row_checks, REPORTS)
    data_rows = sheets.skip_footer(
        row_checks.filter("is_data"), validation_results, REPORTS
    )
    row_counts = key_counts(data_rows, ["sheet_id"], "data_rows")
    return lookup_join(validation_results, row_counts, ["sheet_id"]).selectExpr(
        "sheet_id AS path",
        "report",
        "status",
        "last_row",
        "width",
        f"if({sheets.IS_WELL_FORMED}, coalesce(data_rows, 0), NULL) AS data_rows",
    )


def infer_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a candidate load spec for each workbook that contains a table, using only its cells.

    Returns one row per workbook and column, with the header and footer row counts, the column's
    name, type, type mismatch count and key membership, and the key's uniqueness ratio. See
    :mod:`tallyhouse.operators.layout` for how to convert the result into a spec.
    """
    scratch = ScratchDir(spark)
    files = read_workbooks(spark, data_dir).selectExpr("path AS sheet_id", "content")
    grid = scratch.keep(scan_workbooks(files))
    unreadable = grid.filter("cells IS NULL").select("sheet_id").distinct()
    layouts = infer_layouts(
        null_safe_join(grid, unreadable, ["sheet_id"], "left_anti"), scratch
    )
    return layouts.select(
        "*", posexplode("column_names").alias("at", "column_name")
    ).selectExpr(
        "sheet_id AS path",
        "header_rows",
        "footer_rows",
        "has_total_rows",
        "data_rows",
        "at + 1 AS col_no",
        "column_name",
        "column_types[at] AS column_type",
        "column_misfits[at] AS misfits",
        "array_contains(key_columns, column_name) AS in_key",
        "key_share",
    )
