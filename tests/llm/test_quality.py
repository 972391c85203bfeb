"""Test the weak-label model and the quality scorer it trains, using synthetic low-quality text."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from tallyhouse.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_prose,
)
from tests.support.rows import collect_rows, collect_column, table_rows


def test_accuracies_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(16)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    accuracy_on_bad = np.array([0.6, 0.9, 0.85, 0.7, 0.95])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_drops_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(17)
    corruptions = [
        lambda text: text.upper().replace(" ", "!!! "),
        lambda text: text.replace(" ", " >> "),
        lambda text: f"{rng.choice(WORDS)} " * 80,
    ]
    texts = [generate_prose(rng) for _ in range(240)] + [
        corrupt(generate_prose(rng)) for corrupt in corruptions * 12
    ]
    docs_df = create_documents_df(spark, texts)
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df, max_examples=200)
    )
    assert sorted(collect_column(filtered_df, "doc_id")) == list(range(240))


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(18)
    docs_df = create_documents_df(
        spark, [generate_prose(rng, rng.randint(1, 30)) for _ in range(150)]
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 150


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    scored_df = with_quality_score(docs_df, fit_quality_model(docs_df))
    assert scored_df.columns == docs_df.columns
    rows = collect_rows(scored_df)
    assert {row["doc_id"] for row in rows if row["score"] == 0} == {1, 2, 3}
    assert all(row["score"] > 0.5 for row in rows if row["doc_id"] in (None, 5, 6))


def test_accuracy_on_held_out_manual_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(sample_dir, "labels")}
    rows = collect_rows(queries.quality_classifier(spark, sample_dir))
    is_correct = [
        row["kept"] == labels[row["doc_id"]] for row in rows if row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
