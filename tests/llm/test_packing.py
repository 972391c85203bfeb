"""Test token chunks against the reference tokenizer, and bin packing against optimal solutions."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bin_completion import best_fit_decreasing, bin_completion
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_chunks
from tests.llm.corpus import create_edge_case_documents_df, edge_case_rows
from tests.support.rows import collect_rows, create_df

TEXT_FRAGMENTS = [
    *"aZ9.'é×漢𝒄 \t\n\x1f\x85\xa0 ",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def tokenizers(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def optimal_bin_count(items, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count and the last bin's load for a set of item indices."""
        if not remaining:
            return 1, 0
        partial_solutions = [(*solve(remaining - {i}), items[i]) for i in remaining]
        return min(
            (n, used + size) if used + size <= capacity else (n + 1, size)
            for n, used, size in partial_solutions
        )

    return solve(frozenset(range(len(items))))[0]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(7), 0
    for _ in range(150):
        items = [
            rng.randint(rng.choice([3, 15]), rng.choice([45, 70])) for _ in range(9)
        ]
        counts = np.bincount(items, minlength=101)
        bins = bin_completion(counts, 100, 10**6)
        assert Counter(size for sizes in bins for size in sizes) == Counter(items)
        assert max(map(sum, bins)) <= 100 and len(bins) == optimal_bin_count(items, 100)
        num_improved += len(bins) < len(best_fit_decreasing(counts, 100))
    assert num_improved


@pytest.mark.parametrize("steps", [0, 50, 5000])
def test_packs_all_items_when_search_hits_step_limit(steps):
    items = np.random.default_rng(8).integers(100, 600, 2000)
    counts = np.bincount(items, minlength=1025)
    bins = bin_completion(counts, 1024, steps)
    assert sorted(size for sizes in bins for size in sizes) == sorted(items)
    assert max(map(sum, bins)) <= 1024 and len(bins) <= len(
        best_fit_decreasing(counts, 1024)
    )


def test_large_input_reaches_lower_bound_that_best_fit_misses():
    items = np.random.default_rng(20).lognormal(6.3, 0.9, 6000).astype(int) % 1024 + 1
    counts = np.bincount(items, minlength=1025)
    lower_bound = -(-items.sum() // 1024)
    assert (
        len(bin_completion(counts, 1024, 100_000))
        == lower_bound
        < len(best_fit_decreasing(counts, 1024))
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    chunks_df = tokenize_into_chunks(
        create_edge_case_documents_df(spark), max_tokens=100, end_id=2
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'own' AS shard"), max_tokens=100, shard_pieces=300
    )
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }

    actual = Counter()
    for row in collect_rows(packed_df):
        ids = np.frombuffer(sequences[row["sequence_id"]]["token_ids"], "<u4")
        assert len(ids) <= 100 and row["shard"] == "own"
        chunk_tokens = tuple(ids[row["offset"] :][: row["length"]])
        actual[row["doc_id"], row["piece"], row["start"], chunk_tokens] += 1

    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = (*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 2)
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -100))):
            expected[
                doc_id, chunk_index, max(stop - 100, 0), ids[max(stop - 100, 0) : stop]
            ] += 1
    assert actual == expected


def test_packing_of_equal_length_chunks_is_independent_of_partitioning(spark):
    chunks_df = create_df(
        spark, doc_id=range(60), piece=[0] * 60, length=[4, 3, 3] * 20
    )
    first, second = (
        collect_rows(
            pack_pieces(chunks_df.repartition(n), max_tokens=10).orderBy("doc_id")
        )
        for n in (1, 5)
    )
    assert first == second and len({row["sequence_id"] for row in first}) == 20


def test_chunks_with_same_id_are_distributed_across_shards(spark):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "4L AS length",
        "id AS shard",
    )

    rows = pack_pieces(chunks_df, max_tokens=8, shard_pieces=300).collect()

    assert sorted(row.shard for row in rows) == list(range(3000))
    assert len({(row.sequence_id, row.offset) for row in rows}) == 3000
    assert np.bincount([row.sequence_id % 10 for row in rows]).max() <= 600


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_df(spark, doc_id=[1, 2], piece=[0, 0], length=[1, length]),
            max_tokens=10,
        )
