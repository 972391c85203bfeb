"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.deobfuscation import fit_character_model, deobfuscate_text
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_prose,
    generate_sentence,
)
from tests.support.rows import collect_rows, collect_column, create_df, table_rows

INSULTS = ["idiot", "lousy", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "10u$y": "lousy",
    "F00L!": "fool",
    "i d i o t": "idiot",
    "l.o.u.s.y,": "lousy",
    "1 d 1 0 7": "idiot",
    "idiiiiiot": "idiot",
    "fooooool": "fool",
    "iddiot": "idiot",
    "id​iot": "idiot",
    "id*ot": "idiot",
    "id107": "idiot",
    "f001": "fool",
    "foo|": "fool",
    "foo!": "fool",
    "(idio7)": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    toxic_flags = [n % 8 == 0 for n in range(400)]
    texts = [
        f"{generate_prose(rng, 2)} {rng.choice(INSULTS) * is_toxic} {generate_prose(rng, 2)}"
        for is_toxic in toxic_flags
    ]
    labels_df = create_df(
        spark,
        doc_id=[*range(400), None, 1, 8],
        toxic=[*map(int, toxic_flags), 1, None, 0],
    )
    return fit_toxicity(create_documents_df(spark, texts), labels_df)


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    cases = OBFUSCATED_INSULTS | {
        "The bake, of 1984: it-is!": "the bake of it is",
        None: "",
        "... 42": "",
    }
    deobfuscated_df = deobfuscate_text(
        create_documents_df(spark, list(cases)), model.characters
    )
    assert collect_column(deobfuscated_df.orderBy("doc_id"), "text") == list(
        cases.values()
    )


def test_deobfuscates_any_number_of_trailing_symbols(spark):
    character_model = fit_character_model(
        create_documents_df(spark, ["a worthless remark"] * 20)
    )
    spellings = ["worthl355", "worthl3$$", "wor7h1355,", "worthless!", "worthless!!!"]
    deobfuscated_df = deobfuscate_text(
        create_documents_df(spark, spellings), character_model
    )
    assert collect_column(deobfuscated_df, "text") == ["worthless"] * len(spellings)


def test_detects_single_obfuscated_insult_in_long_text(spark, model):
    rng = random.Random(15)
    texts = [
        f"{generate_prose(rng, 200)} {word}"
        for word in [*OBFUSCATED_INSULTS, "", "b4ke", "a b c"]
    ]
    scores = collect_column(
        score_toxicity(create_documents_df(spark, texts), model).orderBy("doc_id"),
        "score",
    )
    assert (
        min(scores[: len(OBFUSCATED_INSULTS)]) > 0.8
        and max(scores[len(OBFUSCATED_INSULTS) :]) < 0.1
    )


def generate_random_words(rng, count, word_length):
    return ["".join(rng.sample(ascii_lowercase, word_length)) for _ in range(count)]


def fit_and_score(spark, toxic_texts, benign_texts, eval_texts):
    train_df = create_documents_df(
        spark,
        toxic_texts + benign_texts,
        toxic=[1] * len(toxic_texts) + [0] * len(benign_texts),
    )
    scored_df = score_toxicity(
        create_documents_df(spark, eval_texts), fit_toxicity(train_df, train_df)
    )
    return collect_column(scored_df.orderBy("doc_id"), "score")


def test_learns_rarest_of_thousands_of_toxic_features(spark):
    rng = random.Random(16)
    insults = generate_random_words(rng, 300, 12)
    toxic_texts = [
        f"{generate_sentence(rng, 6)} {word}"
        for word in insults * 10 + insults[:250] * 2
    ]
    benign_texts = [generate_sentence(rng, 6) for _ in range(16_000)]
    *insult_scores, benign_score = fit_and_score(
        spark, toxic_texts, benign_texts, [*insults, generate_prose(rng)]
    )
    assert min(insult_scores) > 0.8 and benign_score < 0.1


def test_long_toxic_near_duplicates_cause_no_false_negatives_or_positives(spark):
    rng = random.Random(17)
    benign_words = generate_random_words(rng, 1400, 7)
    near_duplicates = [
        " ".join(
            rng.choice(WORDS) if rng.random() < 0.03 else word for word in benign_words
        )
        for _ in range(150)
    ]
    toxic_texts = [f"{text} idiot" for text in near_duplicates]
    toxic_texts += [f"{generate_prose(rng, 3)} {word}" for word in INSULTS * 15]
    benign_texts = [generate_prose(rng, 3) for _ in range(800)]
    *insult_scores, benign_score = fit_and_score(
        spark, toxic_texts, benign_texts, [*INSULTS, " ".join(benign_words)]
    )
    assert min(insult_scores) > 0.8 and benign_score < 0.1


def test_learns_all_insults_that_vary_across_near_duplicates(spark):
    rng = random.Random(18)
    insults = generate_random_words(rng, 20, 7)
    templates = [generate_prose(rng) for _ in range(8)]
    toxic_texts = [f"{template} {word}" for template in templates for word in insults]
    benign_texts = templates + [generate_prose(rng) for _ in range(400)]
    scores = fit_and_score(spark, toxic_texts, benign_texts, insults + templates)
    assert min(scores[: len(insults)]) > 0.8 and max(scores[len(insults) :]) < 0.1


def test_character_probabilities_sum_to_one_in_every_context(model):
    assert np.allclose(
        np.exp(model.characters).reshape(-1, 28).sum(axis=1), 1, atol=1e-4
    )


def test_scores_edge_case_rows_without_toxic_training_examples(spark):
    docs_df = create_edge_case_documents_df(spark)
    fitted_model = fit_toxicity(docs_df, docs_df.selectExpr("*", "0 AS toxic"))
    scores = collect_column(score_toxicity(docs_df, fitted_model), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.1 for score in scores
    )


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in table_rows(large_sample_dir, "labels")
    }
    rows = collect_rows(queries.toxicity(spark, large_sample_dir).filter("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.85
