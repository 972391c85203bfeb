"""Graph algorithms for recipe hierarchies and identity resolution.

Shortest paths and connected components take a number of iterations logarithmic in the depth or size
of the graph. Cycle detection and propagation take one iteration per level, but never hold more than
one row per edge. Each iteration is materialized, which truncates the lineage and gives both sides
of the next join their own shuffle, so adaptive execution can handle skew from high-degree nodes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.joins import lookup_join, null_safe_join, union_all
from tallyhouse.scratch import ScratchDir, materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (``source``, ``target``) pair with its minimum ``depth``.

    Uses path doubling: once all pairs up to depth d are known, any new shortest path of up to 2d
    edges is a path of exactly d edges followed by a known one. Cycles never shorten a path, so
    they do not prevent termination.
    """
    scratch = ScratchDir(edges.sparkSession)
    paths = scratch.keep(
        edges.select("source", "target").distinct().withColumn("depth", lit(1))
    )
    max_depth = 1
    while True:
        frontier = paths.filter(f"depth = {max_depth}").selectExpr(
            "source", "target AS via"
        )
        extensions = paths.selectExpr(
            "source AS via", "target", f"depth + {max_depth} AS depth"
        )
        candidates = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        max_depth *= 2
        paths, metrics = scratch.keep_measured(
            candidates.groupBy("source", "target").agg(expr("min(depth) AS depth")),
            open_ends=f"count_if(depth = {max_depth})",
        )
        if not metrics["open_ends"]:
            return paths


def find_sources_reaching_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``source`` from which a cycle is reachable.

    Edges into sink nodes are pruned repeatedly until only those that lead to a cycle remain.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges, prev_count = edges.select("source", "target"), None
        while True:
            non_sinks = edges.selectExpr("source AS target").distinct()
            edges, metrics = scratch.keep_measured(
                null_safe_join(edges, non_sinks, ["target"], "left_semi"),
                left="count(*)",
            )
            if metrics["left"] in (0, prev_count):
                return materialize(edges.select("source").distinct())
            prev_count = metrics["left"]


def propagate_to_leaves(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the total ``amount`` that reaches each leaf ``node`` (one with no outgoing edges).

    Amounts propagate along every edge, multiplied by its ``weight``, and are summed per node at
    each level. They must not start at a node returned by :func:`find_sources_reaching_cycles`.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        leaf_amounts, active = [], True
        while active:
            propagated = amounts.join(edges, expr("node = source"), "left").selectExpr(
                "coalesce(target, node) AS node",
                "target IS NOT NULL AS moved",
                "amount * coalesce(weight, 1) AS amount",
            )
            level, metrics = scratch.keep_measured(
                propagated.groupBy("node", "moved").agg(expr("sum(amount) AS amount")),
                moving="count_if(moved)",
            )
            leaf_amounts.append(level.filter("NOT moved"))
            amounts, active = level.filter("moved"), metrics["moving"]
        return materialize(
            union_all(leaf_amounts).groupBy("node").agg(expr("sum(amount) AS amount"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    neighbour with the smallest hash. The graph shrinks geometrically regardless of its topology.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("a", "b"))
        leader_mappings = []
        for seed in count():
            leaders = _select_leaders(edges, seed)
            contraction, metrics = scratch.keep_measured(
                union_all([leaders, _contract_edges(edges, leaders)]), links="count(a)"
            )
            leader_mappings.append(
                contraction.filter("a IS NULL").select("node", "leader")
            )
            edges = contraction.filter("a IS NOT NULL").select("a", "b")
            if not metrics["links"]:
                break
        labels = leader_mappings.pop().withColumnRenamed("leader", "component")
        for mapping in reversed(leader_mappings):
            joined = lookup_join(
                mapping, labels.withColumnRenamed("node", "leader"), ["leader"]
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return materialize(labels)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"""least(
        struct(xxhash64({seed}, a) AS draw, a AS leader),
        struct(xxhash64({seed}, b) AS draw, b AS leader)
    )"""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS candidate"
    )
    return endpoints.groupBy("node").agg(expr("min(candidate).leader AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges,
            leaders.selectExpr(f"node AS {endpoint}", f"leader AS to_{endpoint}"),
            [endpoint],
        )
    cross_edges = edges.filter("to_a <> to_b")
    return cross_edges.selectExpr(
        "least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b"
    ).distinct()
