"""Inventory reports: balances by location, projected stock and material requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse import catalog
from tallyhouse.functions.amounts import total
from tallyhouse.operators import graph
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_stored_table

_QUANTITY_COLUMNS = (
    "stock_in_quantity",
    "stock_out_quantity",
    "stock_remaining_quantity",
)


def stock_rollup_by_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock balances by warehouse, group and category, with a grand total."""
    quantity_sums = [expr(f"{total(name)} AS {name}") for name in _QUANTITY_COLUMNS]
    storage_totals = (
        read_stored_table(spark, data_dir, catalog.STOCK_REMAINING)
        .groupBy("storage_name")
        .agg(expr("count(*) AS balance_rows"), *quantity_sums)
    )
    enriched = storage_totals
    for spec in (catalog.DIM_STORAGE_GROUP, catalog.DIM_STORAGE_GROUP_CATEGORY):
        child, parent = spec.names
        parents = (
            read_stored_table(spark, data_dir, spec)
            .groupBy(child)
            .agg(F.min(parent).alias(parent))
        )
        enriched = lookup_join(enriched, parents, [child])

    hierarchy = ["storage_group_category", "storage_group_name", "storage_name"]
    measures = [expr("coalesce(sum(balance_rows), 0) AS balance_rows"), *quantity_sums]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'storage' WHEN 1 THEN 'group' ELSE 'category' END"
    grouped = enriched.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    )
    # Compute the grand total separately because grouping sets return no rows for an empty table.
    return union_all(
        [
            grouped.agg(expr(f"{level_sql} AS level"), *measures),
            storage_totals.agg(expr("'total' AS level"), *measures),
        ]
    ).selectExpr("level", "* EXCEPT (level)")


def stock_position_by_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's stock after open purchases and sales, and flag it if below minimum."""
    sources = (
        (catalog.STOCK_REMAINING, "good_code", "stock_remaining_quantity AS on_hand"),
        (catalog.STOCK_IN, "good_code", "remaining_quantity AS incoming"),
        (catalog.STOCK_OUT, "good_code", "remaining_quantity AS outgoing"),
        (
            catalog.DIM_PRODUCT,
            "product_code AS good_code",
            "inventory_quantity_threshold AS threshold",
            "true AS is_listing",
        ),
    )
    measure_columns = ("on_hand", "incoming", "outgoing")
    positions = (
        union_all(
            read_stored_table(spark, data_dir, spec).selectExpr(*exprs)
            for spec, *exprs in sources
        )
        .filter("good_code IS NOT NULL")
        .groupBy("good_code")
        .agg(
            *[expr(f"{total(name)} AS {name}") for name in measure_columns],
            expr("max(threshold) AS threshold"),
            expr("bool_or(is_listing IS NULL) AS is_traded"),
        )
    )
    projected_sql = "CAST(on_hand + incoming - outgoing AS DECIMAL(30, 4))"
    return positions.filter("is_traded").selectExpr(
        "good_code",
        *measure_columns,
        f"{projected_sql} AS projected",
        "threshold",
        f"{projected_sql} < coalesce(threshold, 0) AS below_threshold",
    )


def _read_bom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bill of materials (BOM) edge per product row that references a material."""
    return (
        read_stored_table(spark, data_dir, catalog.DIM_PRODUCT)
        .filter("product_code IS NOT NULL AND material_code IS NOT NULL")
        .selectExpr(
            "product_code AS source", "material_code AS target", "material_quantity"
        )
    )


def bill_of_materials_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and indirect materials of each product (the transitive closure).

    A product that appears as its own material is part of a cycle.
    """
    edges = _read_bom_edges(spark, data_dir)
    assemblies = edges.selectExpr("source AS target", "true AS has_recipe").distinct()
    return lookup_join(graph.shortest_paths(edges), assemblies, ["target"]).selectExpr(
        "source AS product_code",
        "target AS material_code",
        "depth",
        "has_recipe IS NULL AS is_base",
    )


def base_material_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base material quantities required by open sales.

    Products whose bill of materials contains a cycle are returned unexpanded.
    """
    edges = materialize(
        _read_bom_edges(spark, data_dir)
        .filter("material_quantity > 0")
        .groupBy("source", "target")
        .agg(expr("double(max(material_quantity)) AS weight"))
    )
    demand = materialize(
        read_stored_table(spark, data_dir, catalog.STOCK_OUT)
        .filter("good_code IS NOT NULL AND remaining_quantity > 0")
        .groupBy(expr("good_code AS node"))
        .agg(expr("double(sum(remaining_quantity)) AS amount"))
    )
    cyclic_boms = graph.find_sources_reaching_cycles(edges).toDF("node")
    demand_by_state = {
        "loop": demand.join(cyclic_boms, "node", "left_semi"),
        "base": graph.propagate_to_leaves(
            demand.join(cyclic_boms, "node", "left_anti"), edges
        ),
    }
    return union_all(
        df.selectExpr("node AS good_code", f"'{state}' AS state", "amount AS quantity")
        for state, df in demand_by_state.items()
    )
