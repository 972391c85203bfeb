"""Test graph operators on worst cases for naive algorithms: long chains, cycles, hubs, lattices."""

import random

from tallyhouse.operators import graph
from tests.support.rows import assert_same_rows, collect_rows, collect_column, create_df


def shortest_path_lengths(edges, source):
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        depth += 1
        frontier = {b for a, b in edges if a in frontier} - set(distances)
        distances |= dict.fromkeys(frontier, depth)
    return distances


def test_shortest_paths(spark):
    randrange = random.Random(3).randrange
    edges = [(n, n + 1) for n in range(37)] + [(37, 20), (50, 50), (50, 50)]
    edges += [(100 + randrange(25), 100 + randrange(25)) for _ in range(35)]
    sources, targets = zip(*edges)
    expected = [
        {"source": source, "target": target, "depth": depth}
        for source in set(sources)
        for target, depth in shortest_path_lengths(edges, source).items()
    ]
    assert_same_rows(
        graph.shortest_paths(create_df(spark, source=sources, target=targets)), expected
    )


def test_sums_weights_over_a_billion_paths_and_detects_cycles(spark):
    levels = 31
    edges = [
        (f"{a}{n}", f"{b}{n + 1}", 1.5)
        for n in range(levels)
        for a in "xy"
        for b in "xy"
    ]
    edges += [
        ("above", "x0", 1.0),
        ("above", "p", 1.0),
        ("p", "q", 1e9),
        ("q", "p", 1e9),
    ]
    edges_df = create_df(
        spark, **dict(zip(("source", "target", "weight"), zip(*edges)))
    )
    amounts_df = create_df(
        spark, node=["x0", "y29", "x31", "alone"], amount=[2.0, 1.0, 1.0, 5.0]
    )

    leaf_totals = dict(graph.propagate_to_leaves(amounts_df, edges_df).collect())

    amount_per_leaf = 3.0**levels + 4.5
    assert leaf_totals == {
        "x31": amount_per_leaf + 1,
        "y31": amount_per_leaf,
        "alone": 5,
    }
    assert sorted(
        collect_column(graph.find_sources_reaching_cycles(edges_df), "source")
    ) == ["above", "p", "q"]


def test_connected_components(spark):
    chain = range(120)
    star = range(200, 400)
    pair = (500, 501)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star[1:]),
        pair,
        pair[::-1],
    ]
    a, b = zip(*edges)
    components = {}
    for row in collect_rows(graph.connected_components(create_df(spark, a=a, b=b))):
        components.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(pair),
    ]
