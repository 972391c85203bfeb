"""Audits of pending changes from keyed loads and of key integrity in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhouse import catalog
from tallyhouse.functions.sql_text import (
    string_array_sql,
    literal,
    quoted,
    quote_identifiers,
)
from tallyhouse.jobs.common import read_typed_backlog
from tallyhouse.operators.joins import (
    keys_not_null_sql,
    lookup_join,
    null_safe_join,
    union_all,
)
from tallyhouse.operators.merge import key_counts, get_latest_per_key
from tallyhouse.operators.sheets import IS_ACCEPTED
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_stored_table
from tallyhouse.spec import LINEAGE_COLUMNS, UPDATED_AT_COLUMN, UPSERT, LoadSpec

# Reports keyed by row index, each paired with its business key column.
INDEX_KEYED_REPORTS = (
    (catalog.DIM_STORAGE, "storage_code"),
    (catalog.DIM_SUPPLIER, "supplier_code"),
    (catalog.DIM_PRODUCT, "product_code"),
)

# Each entry is (referencing table, foreign key column, dimension table, referenced column).
FOREIGN_KEYS = (
    (catalog.STOCK_IN, "supplier_code", catalog.DIM_SUPPLIER, "supplier_code"),
    (catalog.STOCK_IN, "good_code", catalog.DIM_PRODUCT, "product_code"),
    (catalog.STOCK_OUT, "customer_code", catalog.DIM_CUSTOMER, "customer_code"),
    (catalog.STOCK_OUT, "good_code", catalog.DIM_PRODUCT, "product_code"),
    (catalog.STOCK_REMAINING, "storage_name", catalog.DIM_STORAGE, "storage_name"),
    (catalog.STOCK_REMAINING, "good_code", catalog.DIM_PRODUCT, "product_code"),
    (
        catalog.DIM_PRODUCT,
        "measurement_unit",
        catalog.DIM_MEASUREMENT_UNIT,
        "measurement_unit",
    ),
    (catalog.DIM_PRODUCT, "material_code", catalog.DIM_PRODUCT, "product_code"),
    (
        catalog.DIM_STORAGE_GROUP,
        "storage_group_name",
        catalog.DIM_STORAGE_GROUP_CATEGORY,
        "storage_group_name",
    ),
)


def _select_with_report(df: DataFrame, spec: LoadSpec, *columns: str) -> DataFrame:
    return df.selectExpr(f"{literal(spec.report)} AS report", *columns)


def audit_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values per column that the backlog would change, set to null or populate.

    An upsert sets ``updated_at`` on every matched row, so it does not indicate a real change.
    """
    specs = [spec for spec in catalog.REPORTS if spec.mode == UPSERT]
    exports = read_typed_backlog(spark, data_dir, specs)
    return union_all(
        _count_value_changes(
            exports.batch(spec), read_stored_table(spark, data_dir, spec), spec
        )
        for spec in specs
    )


def _count_value_changes(
    batch_df: DataFrame, stored_df: DataFrame, spec: LoadSpec
) -> DataFrame:
    values_sql = f"struct({quote_identifiers(spec.value_columns)})"
    updates_df = batch_df.filter(keys_not_null_sql(spec.keys)).selectExpr(
        *LINEAGE_COLUMNS, *spec.keys, f"{values_sql} AS new"
    )
    matched_df = null_safe_join(
        stored_df, get_latest_per_key(updates_df, spec.keys), spec.keys
    )

    def build_counts_sql(column: str) -> str:
        old, new = quoted(column), f"new.{quoted(column)}"
        return f"""struct(
            {literal(column)} AS column_name,
            count(*) AS matched,
            count_if({old} <> {new}) AS changed,
            count_if({old} IS NOT NULL AND {new} IS NULL) AS blanked,
            count_if({old} IS NULL AND {new} IS NOT NULL) AS filled
        )"""

    totals_df = matched_df.selectExpr(
        f"array({', '.join(map(build_counts_sql, spec.value_columns))}) AS columns"
    )
    return _select_with_report(totals_df, spec, "inline(columns)")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables, with total and distinct row counts for each."""

    def read_keyed_rows(spec: LoadSpec) -> DataFrame:
        key_exprs = [
            f"string({quoted(key)}) AS key_{i}"
            for i, key in enumerate(spec.keys, start=1)
        ]
        values_sql = f"{string_array_sql(spec.value_columns)} AS texts"
        blocks_index_sql = f"{keys_not_null_sql(spec.keys)} AS blocks_unique_index"
        return _select_with_report(
            read_stored_table(spark, data_dir, spec),
            spec,
            *key_exprs,
            blocks_index_sql,
            values_sql,
        )

    key_columns = ["report", "key_1", "key_2", "key_3"]
    stored_df = union_all(map(read_keyed_rows, catalog.KEYED_REPORTS))
    duplicate_keys_df = materialize(
        key_counts(stored_df, key_columns, "copies")
        .filter("copies > 1")
        .select(*key_columns)
    )
    return (
        null_safe_join(stored_df, duplicate_keys_df, key_columns, "left_semi")
        .groupBy(*key_columns, "blocks_unique_index")
        .agg(expr("count(*) AS copies"), expr("count(DISTINCT texts) AS variants"))
        .select(*key_columns, "copies", "variants", "blocks_unique_index")
    )


def stale_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored suppliers, customers and products missing from their report's latest export."""
    specs = [catalog.DIM_SUPPLIER, catalog.DIM_CUSTOMER, catalog.DIM_PRODUCT]
    exports = read_typed_backlog(spark, data_dir, specs)
    key_dfs = []
    for spec in specs:
        key_sql = f"string({quoted(spec.keys[0])}) AS key_value"
        key_dfs.append(
            _select_with_report(
                read_stored_table(spark, data_dir, spec),
                spec,
                key_sql,
                UPDATED_AT_COLUMN,
            )
        )
        key_dfs.append(
            _select_with_report(exports.batch(spec), spec, key_sql, "run_at")
        )
    key_stats_df = (
        union_all(key_dfs)
        .filter("key_value IS NOT NULL")
        .groupBy("report", "key_value")
        .agg(
            expr("count_if(run_at IS NULL) AS stored_rows"),
            expr(f"max({UPDATED_AT_COLUMN}) AS last_updated_at"),
            expr("max(run_at) AS last_exported_at"),
        )
    )
    accepted_sheets_df = exports.sheets.filter(IS_ACCEPTED)
    # One row per report, so this is small enough to broadcast.
    latest_runs_df = accepted_sheets_df.groupBy("report").agg(
        expr("max(run_at) AS newest_run")
    )
    return (
        null_safe_join(key_stats_df, broadcast(latest_runs_df), ["report"])
        .filter("stored_rows > 0 AND NOT last_exported_at <=> newest_run")
        .drop("newest_run")
    )


def index_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row indexes an upsert would reassign to a different warehouse, supplier or product."""
    exports = read_typed_backlog(
        spark, data_dir, [spec for spec, _ in INDEX_KEYED_REPORTS]
    )
    exported_df = union_all(
        _select_with_report(
            exports.batch(spec),
            spec,
            "index",
            f"{business_key} AS new_code",
            *LINEAGE_COLUMNS,
        )
        for spec, business_key in INDEX_KEYED_REPORTS
    )
    stored_df = union_all(
        _select_with_report(
            read_stored_table(spark, data_dir, spec),
            spec,
            "index",
            f"{business_key} AS stored_code",
        )
        for spec, business_key in INDEX_KEYED_REPORTS
    )
    join_keys = ["report", "index"]
    latest_df = get_latest_per_key(
        exported_df.filter("index IS NOT NULL"), join_keys
    ).drop(*LINEAGE_COLUMNS)
    shifted_df = null_safe_join(stored_df.distinct(), latest_df, join_keys).filter(
        "NOT stored_code <=> new_code"
    )
    previous_indexes_df = stored_df.groupBy(
        "report", expr("stored_code AS new_code")
    ).agg(expr("min(index) AS moved_from"))
    return lookup_join(shifted_df, previous_indexes_df, ["report", "new_code"])


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values missing from their dimension, with a near match where one exists."""
    reference_dfs, dimension_dfs = [], {}
    for table, column, dimension, dimension_column in FOREIGN_KEYS:
        dimension_sql = f"{literal(dimension.report)} AS dimension"
        reference_dfs.append(
            read_stored_table(spark, data_dir, table).selectExpr(
                f"{literal(table.report)} AS table_name",
                f"{literal(column)} AS column_name",
                f"{column} AS value",
                dimension_sql,
            )
        )
        if dimension.report not in dimension_dfs:
            stored_df = read_stored_table(spark, data_dir, dimension)
            dimension_dfs[dimension.report] = stored_df.selectExpr(
                dimension_sql, f"{dimension_column} AS value"
            )

    foreign_keys_df = union_all(reference_dfs).filter("value IS NOT NULL")
    dimension_keys_df = union_all(dimension_dfs.values()).distinct()
    reference_counts_df = key_counts(
        foreign_keys_df, foreign_keys_df.columns, "orphan_rows"
    )
    orphans_df = null_safe_join(
        reference_counts_df, dimension_keys_df, ["dimension", "value"], "left_anti"
    )
    normalized_key = expr("lower(trim(value)) AS loosely")
    near_matches_df = dimension_keys_df.groupBy("dimension", normalized_key).agg(
        expr("min(value) AS near_match")
    )
    joined_df = lookup_join(
        orphans_df.select("*", normalized_key),
        near_matches_df,
        ["dimension", "loosely"],
    )
    return joined_df.drop("dimension", "loosely")
