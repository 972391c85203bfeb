"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors with its own random hyperplane, and vectors close to the plane
spill into both children. The planes pass through the origin and are generated from the seed, so
nothing is fitted or broadcast, and the probability of finding a pair depends only on its angle.
Vectors that share a leaf are compared by exact cosine similarity, and union-find merges the linked
pairs into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import StepMaterializer, quoted_col
from tallyhouse.llm.union_find import merge_roots, union_find
from tallyhouse.operators.joins import null_safe_join, union_all

# Size of the pool of random hyperplanes shared by the nodes of a tree.
_NUM_HYPERPLANES = 2048
# Number of low-order hash bits in a leaf id. The high bits store the tree index.
_LEAF_BITS = 56
# Search a few trees per pass to limit the number of vector copies on disk.
_TREES_PER_PASS = 2
_TILE_KEYS = ["leaf", "low", "high"]
_VECTOR_KEYS = ["family", "digest"]


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the spill tree forest.

    Trees are grown until leaves hold about ``leaf_rows`` vectors. ``spill`` is the half-width of
    the overlap, in units of the typical distance between the projections of two vectors at the
    similarity threshold. At 0.5, a split separates such a pair 1.3% of the time, so eight trees of
    depth 25 miss it with probability 0.00005. Leaves larger than ``tile_rows`` are compared in
    tiles of that size.
    """

    trees: int = 8
    leaf_rows: int = 256
    spill: float = 0.5
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1 <= self.trees <= 128
            or min(self.leaf_rows, self.tile_rows) < 1
            or self.spill < 0
        ):
            raise ValueError(
                f"need 1 to 128 trees, positive sizes and a spill from 0: {self}"
            )


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Return each row's ``vec_id``, near-duplicate count ``n_links`` and ``component_id``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and
    they have the same dimension and ``group_col`` value. A row has no links if its group is null or
    its vector is null, empty, all zeros or contains a null or non-finite value. ``component_id`` is
    the minimum id in the connected component. Duplicate rows are all returned and link to each
    other. Identical vectors are deduplicated before comparison. A cluster of n distinct, mutually
    similar vectors takes O(n^2) dot products, distributed across tiles, but never O(n^2) rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    keyed = _with_vector_keys(embeddings, id_col, vector_col, group_col)
    with StepMaterializer(keyed.sparkSession) as materializer:
        distinct_vectors = materializer.keep(
            keyed.filter("family IS NOT NULL")
            .groupBy(*_VECTOR_KEYS, "vector")
            .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        routed = materializer.keep(
            _route_to_leaves(distinct_vectors, threshold, forest)
        )
        matches = union_all(
            materializer.keep(
                _compare_within_leaves(
                    routed, first_tree, threshold, forest, materializer
                )
            )
            for first_tree in range(0, forest.trees, _TREES_PER_PASS)
        )
        roots = union_find(matches.selectExpr("node AS a", "root AS b"), materializer)
        merged = materializer.keep(
            union_all([distinct_vectors.drop("vector"), matches.drop("root"), roots])
            .groupBy("node")
            .agg(
                *[F.max(name).alias(name) for name in (*_VECTOR_KEYS, "least_id")],
                expr("max(copies) - 1 + coalesce(sum(links), 0) AS n_links"),
                expr("coalesce(max(root), node) AS root"),
            )
        )
        component_ids = merged.groupBy("root").agg(
            F.min("least_id").alias("component_id")
        )
        labels = StepMaterializer(keyed.sparkSession).keep(
            null_safe_join(merged, component_ids, ["root"])
        )
    return keyed.join(labels, _VECTOR_KEYS, "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _with_vector_keys(
    df: DataFrame, id_col: str, vector_col: str, group_col: str | None
) -> DataFrame:
    """Compute each row's blocking key ``family`` (null for invalid rows) and 128-bit ``digest``."""
    vector = quoted_col(vector_col)
    group = quoted_col(group_col) if group_col else lit(0)
    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    has_no_nulls = array_contains(vector, math.nan).isNotNull()
    is_valid = group.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    digest_halves = [
        xxhash64(lit(half), vector).alias(f"half_{half}") for half in (0, 1)
    ]
    return df.select(
        quoted_col(id_col).alias("vec_id"),
        when(is_valid, xxhash64(group, size(vector))).alias("family"),
        struct(*digest_halves).alias("digest"),
        vector.alias("vector"),
    )


def _route_to_leaves(
    distinct_vectors: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Assign each distinct vector a sorted ``leaves`` array of its leaf ids across all trees."""
    depth = greatest(ceil(log2(count("*") / forest.leaf_rows)), lit(0))
    depths = distinct_vectors.groupBy("family").agg(depth.alias("depth"))
    vectors = null_safe_join(
        distinct_vectors.select("node", "copies", "vector", "family"),
        depths,
        ["family"],
    )
    schema = vectors.select("node", "copies", "vector").schema
    margin = forest.spill * math.sqrt(2 - 2 * threshold)
    return vectors.mapInArrow(
        partial(_route_batches, forest, margin),
        schema.add("leaves", ArrayType(LongType())),
    )


def _compare_within_leaves(
    routed: DataFrame,
    first_tree: int,
    threshold: float,
    forest: ForestConfig,
    materializer: StepMaterializer,
) -> DataFrame:
    """Return each linked ``node``, its new ``links`` count and tile-local ``root`` for one pass.

    Oversized leaves are hash-partitioned into shards, and each pair of shards forms a tile.
    """
    tree_range = first_tree, first_tree + _TREES_PER_PASS - 1
    members = routed.withColumn("leaf", explode("leaves")).filter(
        shiftright("leaf", _LEAF_BITS).between(*tree_range)
    )
    n_shards = ceil(count("*") / forest.tile_rows).alias("shards")
    large_leaves, n_large = materializer.keep_counted(
        members.groupBy("leaf").agg(n_shards).filter("shards > 1")
    )
    if n_large:
        members = members.join(large_leaves, "leaf", "left").fillna(1, "shards")
    else:
        members = members.withColumn("shards", lit(1))
    tiles = (
        members.withColumn("shard", pmod(xxhash64("node"), "shards"))
        .withColumn("other", explode(expr("sequence(0, shards - 1)")))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .select(*_TILE_KEYS, "shard", *routed.columns)
    )
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "shard")
        .mapInArrow(
            partial(_compare_batches, threshold), "node long, links long, root long"
        )
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _route_batches(
    forest: ForestConfig, margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            leaves = _compute_leaf_ids(dim_batch, forest, margin)
            yield dim_batch.select(["node", "copies", "vector"]).append_column(
                "leaves", leaves
            )


def _compute_leaf_ids(
    batch: pa.RecordBatch, forest: ForestConfig, margin: float
) -> pa.ListArray:
    vectors = _normalize_vectors(batch["vector"])
    depths = batch["depth"].to_numpy()
    blocking_keys = batch["family"].to_numpy().view(np.uint64)
    members, leaves = [], []
    for tree in range(forest.trees):
        planes = np.random.default_rng([forest.seed, tree]).normal(
            size=(_NUM_HYPERPLANES, vectors.shape[1])
        )
        # A block that fits in one leaf is compared exhaustively in the first tree only.
        row_idx = np.flatnonzero((depths > 0) | (tree == 0))
        nodes = np.ones(len(row_idx), np.uint64)
        for level in range(depths.max() + 1):
            is_leaf = depths[row_idx] == level
            members.append(row_idx[is_leaf])
            hashes = arrays.mix64(nodes[is_leaf] ^ blocking_keys[row_idx[is_leaf]])
            leaves.append(hashes >> 64 - _LEAF_BITS | np.uint64(tree << _LEAF_BITS))
            row_idx = row_idx[~is_leaf]
            nodes = nodes[~is_leaf]
            projections = np.einsum(
                "ij,ij->i",
                vectors[row_idx],
                planes[arrays.mix64(nodes) % _NUM_HYPERPLANES],
            )
            left = projections < margin
            right = projections >= -margin
            row_idx = np.concatenate([row_idx[left], row_idx[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
    members = np.concatenate(members)
    leaves = np.concatenate(leaves).view(np.int64)
    offsets = arrays.lengths_to_offsets(np.bincount(members)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, leaves[np.lexsort([leaves, members])])


def _compare_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_group(batches, _TILE_KEYS):
        link_counts = np.zeros(table.num_rows, np.int64)
        roots = np.arange(table.num_rows)
        copies = table["copies"].to_numpy()
        nodes = table["node"].to_numpy()
        for start, stop in pairwise(arrays.group_offsets(table, _TILE_KEYS).tolist()):
            left, right = _find_new_links(table.slice(start, stop - start), threshold)
            roots[start:stop] = start + merge_roots(
                np.arange(stop - start), left, right
            )
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "links": link_counts[linked],
                "root": nodes[roots[linked]],
            }
        )


def _find_new_links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked pairs, skipping any that share a lower leaf id so each counts once."""
    leaf, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    vectors = _normalize_vectors(tile["vector"])
    if low == high:
        left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    else:
        split_idx = np.searchsorted(tile["shard"].to_numpy(), high)
        left, right = np.nonzero(
            vectors[:split_idx] @ vectors[split_idx:].T >= threshold
        )
        right = right + split_idx
    if not len(left):
        return left, right
    leaves = pc.list_flatten(tile["leaves"]).to_numpy()
    is_lower = leaves < leaf
    lower_leaf_ids, col_idx = np.unique(leaves[is_lower], return_inverse=True)
    membership = np.zeros((tile.num_rows, len(lower_leaf_ids)), np.float32)
    membership[pc.list_parent_indices(tile["leaves"]).to_numpy()[is_lower], col_idx] = 1
    linked, inverse = np.unique(np.stack([left, right]), return_inverse=True)
    is_new = (membership[linked] @ membership[linked].T)[
        tuple(inverse.reshape(2, -1))
    ] == 0
    return left[is_new], right[is_new]
