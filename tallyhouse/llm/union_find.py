"""Union-find over a table of links, and over the links that one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.llm.frames import StepMaterializer


def union_find(links: DataFrame, steps: StepMaterializer) -> DataFrame:
    """The ``root`` of each ``node``: the least node that links between ``a`` and ``b`` lead to.

    Roots themselves get no row. In every pass each node hooks onto its least neighbour, that
    pointer jumps to the grandparent, and all other links move up to the parents of their ends
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    Links never become more, and a chain of n nodes takes about log n passes. Only built-in
    aggregates and joins are used, so a node with very many links is pre-aggregated or split.
    """
    pointers = steps.keep(_canonicalize_edges(links))
    while True:
        hooks, unsettled = steps.keep_counted(_find_parents(pointers))
        if not unsettled:
            return pointers.selectExpr("b AS node", "a AS root")
        pointers = steps.keep(_canonicalize_edges(_jump_pointers(pointers, hooks)))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_parents(pointers: DataFrame) -> DataFrame:
    """The parent of every node that is neither a root nor a leaf with a single link."""
    ends = pointers.selectExpr("stack(2, a, NULL, b, a) AS (node, parent)")
    nodes = ends.groupBy("node").agg(
        F.min("parent").alias("parent"), count("*").alias("links")
    )
    return nodes.filter("parent IS NOT NULL AND links > 1").drop("links")


def _jump_pointers(pointers: DataFrame, hooks: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        parents = hooks.selectExpr(f"node AS {end}", f"parent AS above_{end}")
        pointers = pointers.join(parents, end, "left")
    return pointers.selectExpr(
        "coalesce(above_a, a) AS a", "if(above_b < a, above_b, b) AS b"
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each position's least connected position, after adding links to the forest ``roots``.

    Tasks use this to send one link per member of a dense group instead of all its pairs.
    """
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
    return roots
