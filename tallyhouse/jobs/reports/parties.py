"""Entity resolution for suppliers and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.catalog import DIM_CUSTOMER, DIM_SUPPLIER
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, null_safe_join, union_all
from tallyhouse.operators.similarity import find_similar_names
from tallyhouse.sources.tables import read_stored_table

ROLE_SPECS = {"supplier": DIM_SUPPLIER, "customer": DIM_CUSTOMER}

# Columns that identify a company. Identifiers only match others of the same type.
IDENTIFIER_TYPES = {
    "tax_identification_number": "tax",
    "phone_number": "phone",
    "cellphone_number": "phone",
}


def party_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplier and customer code to a cluster based on shared tax or phone numbers.

    Parties that share an identifier are linked only to the one with the minimum node ID, so the
    edge count grows linearly rather than quadratically, even for very common identifiers.
    """
    party_rows = union_all(_read_parties(spark, data_dir, role) for role in ROLE_SPECS)
    join_keys = ["kind", "digits"]
    identifiers = party_rows.selectExpr("node", "inline(numbers)").filter(
        "digits RLIKE '[1-9]'"
    )
    min_nodes = identifiers.groupBy(*join_keys).agg(
        expr("min(node) AS b"), expr("count(*) AS uses")
    )
    edges = null_safe_join(
        identifiers, min_nodes.filter("uses > 1"), join_keys
    ).selectExpr("node AS a", "b")

    components = connected_components(edges.filter("a <> b"))
    clusters = components.groupBy("component").agg(
        expr("min(node) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    parties = party_rows.select("role", "code", "node").distinct()
    return lookup_join(
        parties, null_safe_join(components, clusters, ["component"]), ["node"]
    ).selectExpr(
        "role",
        "code",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _read_parties(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    spec = ROLE_SPECS[role]
    identifiers_sql = ", ".join(
        f"struct('{id_type}' AS kind, regexp_replace({column}, '[^0-9]', '') AS digits)"
        for column, id_type in IDENTIFIER_TYPES.items()
        if column in spec.names
    )
    return (
        read_stored_table(spark, data_dir, spec)
        .filter(f"{role}_code IS NOT NULL")
        .selectExpr(
            f"'{role}' AS role",
            f"{role}_code AS code",
            f"concat('{role}:', {role}_code) AS node",
            f"array({identifiers_sql}) AS numbers",
        )
    )


def near_duplicate_customer_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs of customer names that are spelling variants of each other."""
    names = read_stored_table(spark, data_dir, DIM_CUSTOMER).selectExpr(
        "customer_name AS name"
    )
    return find_similar_names(names, threshold)
