"""A text quality classifier trained with weak supervision instead of manual labels.

The label model from :mod:`tallyhouse.llm.weak_labels` is fitted to labeling function votes over the
whole corpus. Its posteriors serve as soft labels for a logistic regression over hashed features,
which can also score texts on which the labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import quoted_col, repartition_small_input, text_or_empty
from tallyhouse.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelModel,
    Tokens,
    fit_label_model,
    sigmoid,
    apply_labeling_functions,
)

NUM_FEATURE_BUCKETS = 1 << 14

_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))
_SAMPLE_HASH_RANGE = 1 << 40
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 10
_CONJUGATE_GRADIENT_STEPS = 8


@dataclass(frozen=True)
class QualityModel:
    """A label model and the classifier trained from it: a weight per feature bucket and a bias."""

    labellers: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    *,
    max_examples: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the label model on all rows and the classifier on a hash-based sample.

    The sample has at most ``max_examples`` rows. Duplicate rows are counted separately. If the
    corpus contains no words, the resulting model accepts every text that has words.
    """
    text = text_or_empty(text_col)
    texts = docs.select(
        pmod(xxhash64(quoted_col(id_col), text), _SAMPLE_HASH_RANGE).alias("draw"),
        text.alias("text"),
    )
    vote_patterns = repartition_small_input(texts.select("text")).mapInArrow(
        _vote_batches, "pattern long"
    )
    pattern_counts = (
        vote_patterns.groupBy("pattern").count().toArrow().sort_by("pattern")
    )
    counts = pattern_counts["count"].to_numpy()
    label_model = fit_label_model(
        pattern_counts["pattern"].to_numpy()[:, None] // _VOTE_PLACE_VALUES % 3, counts
    )

    sampled = texts.filter(
        col("draw") < _SAMPLE_HASH_RANGE * max_examples // max(int(counts.sum()), 1)
    )
    examples = repartition_small_input(sampled).mapInArrow(
        partial(_example_batches, label_model),
        "draw long, label double, buckets array<short>, shares array<float>",
    )
    bias = max(
        float(np.log(label_model.good_share / (1 - label_model.good_share))), 0.0
    )
    weights = _fit_logistic_regression(
        examples.orderBy("draw").limit(max_examples).toArrow(), bias
    )
    return QualityModel(label_model, weights, bias)


def with_quality_score(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the probability that each row's text is high-quality prose.

    The score is computed from the full text alone. Null texts and texts without words score 0.
    An existing ``score_col`` column is replaced.
    """
    return repartition_small_input(docs).withColumn(
        score_col, _make_score_udf(model)(text_or_empty(text_col))
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`with_quality_score` scores at least ``min_score``, unchanged."""
    return repartition_small_input(docs).filter(
        _make_score_udf(model)(text_or_empty(text_col)) >= min_score
    )


def _make_score_udf(model: QualityModel):
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in arrays.slice_text_batches([pa.record_batch({"text": texts})]):
            tokens = Tokens(batch["text"])
            logits = model.bias + tokens.mean(
                sum(model.weights[b] for b in _hash_features(tokens))
            )
            scores.append(sigmoid(logits) * (tokens.counts > 0))
        return pa.array(np.concatenate(scores))

    # Mark as nondeterministic so Spark does not push down a score filter and run the UDF twice.
    return arrow_udf(predict_quality, "double").asNondeterministic()


def _hash_features(tokens: Tokens) -> list[np.ndarray]:
    """Hash four features per word: the word, its shape, its shape bigram and repetition flags."""
    shapes = tokens.shapes.astype(np.int32)
    lookup_tables = (
        arrays.mix64(np.arange(3 << 16)).reshape(3, -1) % NUM_FEATURE_BUCKETS
    )
    shape_buckets, bigram_buckets, repetition_buckets = lookup_tables.view(np.int64)
    return [
        (tokens.hashes % NUM_FEATURE_BUCKETS).view(np.int64),
        shape_buckets[shapes],
        bigram_buckets[tokens.shifted(shapes) << 8 | shapes],
        repetition_buckets[tokens.is_stutter * 2 + tokens.is_echo],
    ]


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        yield pa.record_batch(
            {
                "pattern": apply_labeling_functions(Tokens(batch["text"]))
                @ _VOTE_PLACE_VALUES
            }
        )


def _example_batches(
    label_model: LabelModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        tokens = Tokens(batch["text"])
        flat_indices = np.concatenate(
            [
                tokens.texts * NUM_FEATURE_BUCKETS + bucket
                for bucket in _hash_features(tokens)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_ids, buckets = np.divmod(flat_indices, NUM_FEATURE_BUCKETS)
        offsets = np.searchsorted(text_ids, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        frequencies = (counts / tokens.counts[text_ids]).astype(np.float32)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": label_model.posterior(apply_labeling_functions(tokens)),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.astype(np.int16)),
                "shares": pa.ListArray.from_arrays(offsets, frequencies),
            }
        )


def _fit_logistic_regression(examples: pa.Table, bias: float) -> np.ndarray:
    """Fit L2-regularized weights to soft labels using the Newton conjugate gradient method."""
    labels = examples["label"].to_numpy()
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().astype(np.intp)
    frequencies = pc.list_flatten(examples["shares"]).to_numpy()
    lengths = pc.list_value_length(examples["buckets"]).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)

    def forward(weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(frequencies * weights[buckets], offsets)

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            buckets, frequencies * np.repeat(errors, lengths), NUM_FEATURE_BUCKETS
        )

    def compute_loss(weights: np.ndarray) -> float:
        logits = bias + forward(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(NUM_FEATURE_BUCKETS)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(bias + forward(weights))
        residual = backward(labels - predicted) - _RIDGE_PENALTY * weights
        step = np.zeros(NUM_FEATURE_BUCKETS)
        direction = residual
        for _ in range(_CONJUGATE_GRADIENT_STEPS):
            if (residual_norm_sq := residual @ residual) < 1e-9:
                break
            hessian_product = (
                backward(predicted * (1 - predicted) * forward(direction))
                + _RIDGE_PENALTY * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights
