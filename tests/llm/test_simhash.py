"""Test SimHash fingerprints and connected components against a pure-Python reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.frames import StepMaterializer
from tallyhouse.llm.simhash import (
    find_close_pairs,
    drop_simhash_duplicates,
    build_fingerprint_edges,
    find_simhash_components,
)
from tallyhouse.llm.union_find import merge_roots
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    find_connected_components,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_prose,
)
from tests.support.rows import collect_rows, collect_column, create_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def generate_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    centroids = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = rng.sample(range(64), 24)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
        for _ in range(count)
    )
    return list(dict.fromkeys(rng.choice(centroids) ^ mask for mask in flip_masks))


def test_fingerprints_and_components_match_reference(spark):
    rng = random.Random(5)
    originals = [generate_prose(rng, 20) for _ in range(8)]
    texts = [
        f"{rng.choice(originals)} {' '.join(rng.sample(WORDS, n % 6))}"
        for n in range(90)
    ]
    texts += [text for _, text in edge_case_rows()] + [
        "One",
        "one  TWO",
        "one\vtwo",
        "É",
        "é",
    ]
    fingerprints = list(map(fingerprint, texts))
    roots = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    assert len(set(roots)) < len(set(fingerprints))

    rows = collect_rows(
        find_simhash_components(create_documents_df(spark, texts)).orderBy("doc_id")
    )

    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == roots
    assert {row["doc_id"] for row in rows if row["is_first"]} == set(roots)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_counters_match_hamming_distance(radius):
    fingerprints = [*generate_clustered_fingerprints(400, radius), 5, 5]
    bucket_offsets = [0, 1, 64, 65, 200, len(fingerprints)]
    expected = [
        (a, b)
        for start, stop in pairwise(bucket_offsets)
        for a, b in combinations(range(start, stop), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    pair_batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_offsets), radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == expected


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(500, 9)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        build_fingerprint_edges(
            create_df(spark, fingerprint=signed), 2, 16, StepMaterializer(spark)
        )
    )
    endpoints = [
        np.array([signed.index(edge[column]) for edge in edges]) for column in "ab"
    ]
    expected = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    assert merge_roots(np.arange(len(fingerprints)), *endpoints).tolist() == expected


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    deduped_df = drop_simhash_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(collect_column(deduped_df, "doc_id")) == Counter(
        [1, None, 5, 5, 6, 7]
    )
