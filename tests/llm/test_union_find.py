"""Tests for union-find on worst cases for naive label propagation: long chains, stars and cliques."""

import random
from itertools import combinations, pairwise

import numpy as np

from tallyhouse.llm.frames import StepMaterializer
from tallyhouse.llm.union_find import merge_roots, union_find
from tests.support.rows import assert_same_rows, create_df

COMPONENTS = [range(60), range(100, 140), range(200, 300), range(400, 412)]
EDGES = [
    *pairwise(random.Random(1).sample(COMPONENTS[0], 60)),
    *pairwise(COMPONENTS[1]),
    *((299, node) for node in COMPONENTS[2]),
    *combinations(COMPONENTS[3], 2),
]


def test_root_is_minimum_node_of_each_component(spark):
    src_nodes, dst_nodes = zip(*EDGES)
    expected = [
        {"node": node, "root": component[0]}
        for component in COMPONENTS
        for node in component[1:]
    ]
    assert_same_rows(
        union_find(create_df(spark, a=src_nodes, b=dst_nodes), StepMaterializer(spark)),
        expected,
    )


def test_merges_edges_incrementally():
    roots = np.arange(412)
    for edge_batch in np.array_split(np.array(EDGES), 5):
        roots = merge_roots(roots, *edge_batch.T)
    assert [set(roots[component]) for component in COMPONENTS] == [
        {component[0]} for component in COMPONENTS
    ]
