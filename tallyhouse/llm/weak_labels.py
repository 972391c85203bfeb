"""Weak supervision for text quality: heuristic labeling functions and a label model.

No manual labels are needed. The labeling functions overlap, and expectation-maximisation uses their
agreement to estimate each one's accuracy on good and on bad texts (Dawid and Skene, 1979). They use
the shapes of space-separated words rather than the vocabulary of any one language.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import batches as arrays

ABSTAIN, GOOD, BAD = range(3)

# Bit flags for word shape features.
LETTERS, CAPITALS, TITLE, SHORT, SYMBOL, DIGIT, STOP, PILED_UP = (
    1 << bit for bit in range(8)
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#$%&*<=>\\^_{|}~"))
_IS_DIGIT = np.isin(np.arange(256), list(string.digits.encode()))
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_EM_ITERATIONS = 50


class Tokens:
    """Flattened per-word features for a batch of texts: ``hashes``, ``shapes`` and repeat flags."""

    def __init__(self, texts: pa.Array) -> None:
        vocabulary, ids, self.bounds = arrays.encode_words(texts)
        self.counts = np.diff(self.bounds)
        self.texts = arrays.segment_ids(self.bounds)
        self.hashes = arrays.hash_strings(vocabulary)[ids]
        self.shapes = _compute_word_shapes(vocabulary)[ids]
        prev_hashes = self.shifted(self.hashes)
        self.is_stutter = self.hashes == prev_hashes
        trigrams = (
            self.hashes
            + 3 * prev_hashes
            + 5 * self.shifted(prev_hashes)
            + self.texts.view(np.uint64)
        )
        trigram_ids = pa.array(trigrams).dictionary_encode().indices.to_numpy()
        self.is_echo = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0

    def shifted(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using zero for the first word."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1][self.counts > 0]] = 0
        return lagged

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` per text, or zero for a text with no words."""
        return arrays.segment_sums(values, self.bounds) / np.maximum(self.counts, 1)

    def shaped(self, flags: int, without: int = 0) -> np.ndarray:
        return self.shapes & (flags | without) == flags


class LabelingFunction(NamedTuple):
    """Votes based on the fraction of words that ``marks`` flags; abstains below ``min_words``."""

    name: str
    marks: Callable[[Tokens], np.ndarray]
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int = 4


def _is_plain(tokens: Tokens) -> np.ndarray:
    return (
        tokens.shaped(LETTERS, without=CAPITALS | SYMBOL | PILED_UP)
        & ~tokens.is_stutter
    )


def _ends_sentence(tokens: Tokens) -> np.ndarray:
    return _is_plain(tokens) & tokens.shifted(tokens.shaped(STOP, without=PILED_UP))


LABELING_FUNCTIONS = (
    LabelingFunction(
        "plain_words", _is_plain, good=(0.75, 1), bad=(0, 0.6), min_words=12
    ),
    LabelingFunction(
        "symbols", lambda t: t.shaped(SYMBOL), good=(0, 0.1), bad=(0.25, 1)
    ),
    LabelingFunction(
        "shouting", lambda t: t.shaped(CAPITALS), good=(0, 0.15), bad=(0.5, 1)
    ),
    LabelingFunction(
        "piled_up_marks", lambda t: t.shaped(PILED_UP), good=(0, 0.1), bad=(0.3, 1)
    ),
    LabelingFunction(
        "stutter", lambda t: t.is_stutter, good=(0, 0.08), bad=(0.25, 1), min_words=8
    ),
    LabelingFunction(
        "echoes", lambda t: t.is_echo, good=(0, 0.2), bad=(0.5, 1), min_words=20
    ),
    LabelingFunction(
        "sentences", _ends_sentence, good=(0.02, 0.4), bad=(0, 0.008), min_words=60
    ),
    LabelingFunction(
        "function_words",
        lambda t: _is_plain(t) & t.shaped(SHORT),
        good=(0.12, 0.8),
        bad=(0, 0.06),
        min_words=30,
    ),
)


def apply_labeling_functions(tokens: Tokens) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    columns = []
    for lf in LABELING_FUNCTIONS:
        fraction = tokens.mean(lf.marks(tokens))
        is_good, is_bad = (
            fraction == np.clip(fraction, *bounds) for bounds in (lf.good, lf.bad)
        )
        columns.append(
            (is_good * GOOD + is_bad * BAD) * (tokens.counts >= lf.min_words)
        )
    return np.column_stack(columns)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of ``votes``."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + (votes == GOOD) @ good_log_ratio - (votes == BAD) @ bad_log_ratio
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    Each BAD vote halves a text's initial probability of being good. Pseudo-counts that assume the
    labeling functions are mostly right prevent label switching on a small or clean corpus.
    """
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    voted = patterns != ABSTAIN
    good_prob = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(_EM_ITERATIONS):
        good_counts = counts * good_prob
        bad_counts = counts * (1 - good_prob)
        model = LabelModel(
            (good_counts.sum() + 8) / (counts.sum() + 10),
            (good_counts @ voted_good + 9.9) / (good_counts @ voted + 10),
            (bad_counts @ voted_bad + 5) / (bad_counts @ voted + 10),
        )
        good_prob = model.posterior(patterns)
    return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_utf8_buffer(words)
    right_trimmed = pc.ascii_rtrim(words, string.punctuation)
    trimmed = pc.ascii_ltrim(right_trimmed, string.punctuation)
    letters = pc.replace_substring(pc.replace_substring(trimmed, "'", ""), "-", "")
    length = pc.utf8_length(trimmed).to_numpy()
    n_trailing_punct = np.diff(offsets) - pc.binary_length(right_trimmed).to_numpy()
    last_byte = data[offsets[1:] - 1]
    flags = {
        LETTERS: np.asarray(pc.utf8_is_alpha(letters)),
        CAPITALS: np.asarray(pc.utf8_is_upper(trimmed)) & (length > 1),
        TITLE: np.asarray(pc.utf8_is_title(trimmed)),
        SHORT: length <= 3,
        SYMBOL: arrays.segment_sums(_IS_SYMBOL[data], offsets) > 0,
        DIGIT: arrays.segment_sums(_IS_DIGIT[data], offsets) > 0,
        STOP: _IS_SENTENCE_END[last_byte],
        PILED_UP: (n_trailing_punct > 1)
        & (last_byte == data[np.maximum(offsets[1:] - 2, 0)]),
    }
    return sum(flag * is_set for flag, is_set in flags.items()).astype(np.uint8)
