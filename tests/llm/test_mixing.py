"""Test source mixing: per-source targets and balanced, unbiased sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    sample_balanced_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    run_flight_phase,
    repeat_documents,
    compute_source_targets,
)
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
)
from tests.support.rows import assert_same_rows, collect_rows, collect_column, create_df


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["B", "a", "src10", "src2", "～", "𝒄", None]
    weights_df = assign_cyclic_weights(
        create_df(spark, source=sorted_sources[::-1] * 2), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(
        zip(sorted_sources, [5, 2, 1, 5, 2, 1, 5])
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes_df = create_df(spark, source=list("abcde"), size=[10, 100, 445, 440, 5])
    weights_df = create_df(spark, source=list("abcd"), weight=[5, 2, 1, 2])
    targets = dict(
        compute_source_targets(sizes_df, weights_df)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 670 / 3, "d": 1340 / 3, "e": 0}
    )


@pytest.mark.parametrize(
    "sizes", [[900, 90, 70, 50, 50, 20, 9, 1, 0, 0], [7] * 10, [9] + [0] * 9]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities = np.array(sizes, float), np.linspace(0.1, 0.85, 10)
    rng = np.random.default_rng(9)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng, window=6) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum())
    assert np.allclose(samples @ sizes, probabilities @ sizes)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_multilevel_sampling_of_skewed_source_is_balanced_and_deterministic(spark):
    rng = random.Random(10)
    sources = ["hot"] * 1200 + ["small", None] * 150
    texts = ["word " * int(rng.lognormvariate(3, 1)) for _ in sources]
    sizes_df = compute_document_sizes(create_documents_df(spark, texts, source=sources))
    weights_df = create_df(spark, source=["hot", "small", None], weight=[5, 2, 1])

    rows = collect_rows(sample_balanced_mix(sizes_df, weights_df, flight_rows=32))

    for source in set(sources):
        source_rows = [row for row in rows if row["source"] == source]
        sampling_rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert sampled_size == pytest.approx(source_rows[0]["target"], rel=0.01)
    assert_same_rows(
        sample_balanced_mix(sizes_df.repartition(7), weights_df, flight_rows=32), rows
    )


def test_edge_case_rows_are_repeated_as_planned(spark):
    docs_df = create_edge_case_documents_df(spark)
    plan_df = queries.build_mixing_plan(docs_df)
    rows = collect_rows(plan_df)
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        expected_sizes
    )
    assert {row["copies"] for row in rows} <= {0, 1, 2, 3}

    mixed_df = repeat_documents(docs_df, plan_df)

    assert mixed_df.columns == docs_df.columns
    expected_ids = [row["doc_id"] for row in rows for _ in range(row["copies"])]
    assert Counter(collect_column(mixed_df, "doc_id")) == Counter(expected_ids)
