"""Test the spill-tree forest against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import ForestConfig, find_embedding_components
from tallyhouse.llm.union_find import merge_roots
from tests.support.rows import assert_same_rows, collect_rows, create_df


@pytest.mark.parametrize(
    "forest",
    [ForestConfig(leaf_rows=8), ForestConfig(trees=6, leaf_rows=200, tile_rows=50)],
    ids=["deep", "tiled"],
)
def test_edges_near_threshold_are_found_and_counted_once(spark, forest):
    rng = np.random.default_rng(11)
    centroids = rng.normal(size=(200, 32))
    cluster_ids = np.where(rng.random(900) < 1 / 3, 0, rng.integers(200, size=900))
    vectors = (centroids[cluster_ids] + rng.normal(size=(900, 32)) * 0.14).astype(
        np.float32
    )
    vectors[:40] = vectors[40]
    labels = (np.arange(900) % 5 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    embeddings_df = create_df(
        spark, vec_id=range(900), embedding=list(vectors), label=labels
    )

    result_df = find_embedding_components(
        embeddings_df, 0.98, forest, group_col="label"
    )

    rows = collect_rows(result_df.orderBy("vec_id"))
    assert adjacency.sum() > 5000
    assert [row["n_links"] for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    roots = merge_roots(np.arange(900), *np.nonzero(adjacency))
    assert [row["component_id"] for row in rows] == roots.tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        (10 + i, vector, 1, 0, 10 + i) for i, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        (1, [1e300, 2e300], 1, 3, 1),
        (2, [1e-300, 2e-300], 1, 3, 1),
        (2, [1e-300, 2e-300], 1, 3, 1),
        (None, [1.0, 2.1], 1, 3, 1),
        (3, [1.0, 2.0, 0.0], 1, 0, 3),
        (4, [1.0, 2.0], 2, 0, 4),
        (5, [1.0, 2.0], None, 0, 5),
        (6, [1.0, 2.0], None, 0, 6),
    ]
    ids, vectors, labels, *_ = zip(*cases)
    embeddings_df = create_df(
        spark, vec_id=ids, embedding=list(vectors), label=labels, node=ids, family=ids
    )
    expected = [{"vec_id": c[0], "n_links": c[3], "component_id": c[4]} for c in cases]
    assert_same_rows(
        find_embedding_components(embeddings_df, group_col="label"), expected
    )
