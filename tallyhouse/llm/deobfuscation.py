"""Restore words obfuscated with leetspeak, spacing or repeated letters.

The input text is modeled as the output of a noisy channel. Each character has a few candidate
decodings, which form a lattice. Viterbi decoding finds the most likely path under the channel
model and a character language model fitted on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import (
    quoted_col,
    repartition_small_input,
    broadcast_helper,
    text_or_empty,
)

# Each distinct word is processed once per slice, so larger slices reduce repeated work.
SLICE_BYTES = 8 << 20

# Maps each leetspeak character to the letters it can represent.
_LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
_MASKED_LETTERS = "aeiou"

# Channel log-probabilities for edits to a letter or between two letters.
_LOG_P_SUBSTITUTION = log(0.5)
_LOG_P_MASK = log(0.1)
_LOG_P_WORD_BREAK = log(0.3)
_LOG_P_DIGIT_AS_BREAK = log(0.005)
_LOG_P_SPELT_OUT = log(0.9)
_LOG_P_SPELT_OUT_BREAK = log(0.05)
_LOG_P_INSERTION = log(0.02)
_LOG_P_DOUBLING = log(0.002)
_LOG_P_ELONGATION = log(0.7)

_LEET_CHARS = re.escape("".join(_LEET))
_SINGLE_LETTER_PATTERN = rf"^[^\pL\pN]?[\pL{_LEET_CHARS}][^\pL\pN]?$"
_TRIPLE_LETTER_PATTERN = "|".join(
    3 * chr(letter) for letter in range(ord("a"), ord("z") + 1)
)
# Matches words whose lattice has more than one plausible path.
_AMBIGUOUS_PATTERN = "|".join(
    [
        rf"[{_LEET_CHARS} ]\pL",
        rf"\pL\pM*[{_LEET_CHARS} ]",
        r"\pL[^\pL\pM'’]+\pL",
        _TRIPLE_LETTER_PATTERN,
    ]
)

# Symbol encoding: 0 for a word boundary, 1 to 26 for a to z, and 27 for any other letter.
_ALPHABET_SIZE = 28
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)
_WORD_CACHE_SIZE = 200_000


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Fit a character 4-gram model on all words in the corpus, with Witten-Bell smoothing.

    Returns ``log P(symbol | previous three symbols)`` as a table of 28 ** 4 entries, regardless of
    corpus size. An empty corpus gives a uniform distribution.
    """
    texts = repartition_small_input(docs).select(text_or_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "gram long, count double")
    observed = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    counts[observed["gram"].to_numpy()] = observed["count"].to_numpy()
    model = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        table = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        n_distinct = np.maximum((table > 0).sum(axis=-1, keepdims=True), 1)
        model = (table + n_distinct * model) / (
            table.sum(axis=-1, keepdims=True) + n_distinct
        )
    return np.log(model).astype(np.float32).ravel()


def deobfuscate_text(
    docs: DataFrame, model: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Replace each text with its deobfuscated words, lowercased and separated by single spaces.

    Null texts and texts without words become empty strings. Long texts are not truncated, and
    other columns pass through unchanged.
    """
    decoder = broadcast_helper(docs.sparkSession, Decoder(model))
    columns = [
        text_or_empty(c).alias(c) if c == text_col else quoted_col(c)
        for c in docs.columns
    ]
    temp_names = [f"column_{idx}" for idx in range(len(columns))]
    texts = repartition_small_input(docs).select(*columns).toDF(*temp_names)
    deobfuscate = partial(
        _deobfuscate_batches, decoder, temp_names[docs.columns.index(text_col)]
    )
    return texts.mapInArrow(deobfuscate, texts.schema).toDF(*docs.columns)


class Decoder:
    """Deobfuscates text using a character language model and caches decoded words."""

    def __init__(self, model: np.ndarray) -> None:
        self._model = model
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> arrays.EncodedWords:
        """Return the deobfuscated words of ``texts`` in dictionary-encoded form."""
        raw_words = _merge_spelt_out_words(arrays.encode_words(texts))
        lowercased = pc.utf8_lower(raw_words.vocabulary)
        cleaned = _replace_non_letters(lowercased)
        is_ambiguous = pc.or_(
            pc.match_substring_regex(lowercased, _AMBIGUOUS_PATTERN),
            self._stutters(cleaned),
        )
        decoded = pa.array(
            map(self.decode, lowercased.filter(is_ambiguous).to_pylist()), cleaned.type
        )
        terms = arrays.encode_words(
            pc.replace_with_mask(cleaned, is_ambiguous, decoded)
        )
        counts = np.diff(terms.bounds)[raw_words.ids]
        ids = terms.ids[arrays.concat_ranges(terms.bounds[raw_words.ids], counts)]
        return arrays.EncodedWords(
            terms.vocabulary, ids, arrays.lengths_to_offsets(counts)[raw_words.bounds]
        )

    def decode(self, token: str) -> str:
        """Return the most likely decoding of a lowercase token."""
        if token not in self._decoded:
            if len(self._decoded) >= _WORD_CACHE_SIZE:
                self._decoded.clear()
            self._decoded[token] = self._viterbi(token)
        return self._decoded[token]

    def _stutters(self, words: pa.Array) -> pa.Array:
        """Flag words with a doubled letter that is more likely noise than correct spelling."""
        ngrams, word_ids = _extract_ngrams(words)
        symbols = ngrams % _ALPHABET_SIZE
        doubled = (symbols == ngrams // _ALPHABET_SIZE % _ALPHABET_SIZE) & (
            self._model[ngrams] < _LOG_P_DOUBLING
        )
        return pa.array(np.bincount(word_ids[doubled], minlength=len(words)) > 0)

    def _viterbi(self, token: str) -> str:
        ngram_log_prob = self._model.item
        # Maps each context to its best score and a linked list of (backpointer, letter) pairs.
        paths = {0: (0.0, None)}
        for arcs in (*_build_lattice(token), [(" ", 0.0)]):
            next_paths = {}
            for letter, channel_log_prob in arcs:
                symbol = (
                    min(max(ord(letter) - ord("a") + 1, 0), _ALPHABET_SIZE - 1)
                    if letter
                    else 0
                )
                for context, (score, backpointer) in paths.items():
                    score += channel_log_prob
                    if letter and (symbol or context):
                        ngram = context * _ALPHABET_SIZE + symbol
                        score += ngram_log_prob(ngram)
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                        backpointer = (backpointer, letter)
                    if context not in next_paths or score > next_paths[context][0]:
                        next_paths[context] = score, backpointer
            paths = next_paths
        letters, backpointer = [], paths[0][1]
        while backpointer:
            backpointer, letter = backpointer
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def _build_lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidates (letter, space or empty) with channel log-probabilities."""
    padded = f"  {token}  "
    for idx, char in enumerate(token):
        prev2_char, prev_char, _, next_char, next2_char = padded[idx : idx + 5]
        if char.isalpha():
            arcs = [(char, 0.0)]
        elif char in _LEET:
            arcs = [(letter, _LOG_P_SUBSTITUTION) for letter in _LEET[char]]
            is_punctuation = not (char.isdigit() or _may_be_letter(next_char))
            arcs.append(
                (" ", _LOG_P_WORD_BREAK if is_punctuation else _LOG_P_DIGIT_AS_BREAK)
            )
        elif not _may_be_letter(prev2_char) and not _may_be_letter(next2_char):
            arcs = [("", _LOG_P_SPELT_OUT), (" ", _LOG_P_SPELT_OUT_BREAK)]
        else:
            arcs = [(" ", _LOG_P_WORD_BREAK), ("", _LOG_P_INSERTION)]
        if char == "*" and prev_char.isalpha() and next_char.isalpha():
            arcs += [(letter, _LOG_P_MASK) for letter in _MASKED_LETTERS]
        if char == prev_char:
            arcs.append(
                (
                    "",
                    (
                        _LOG_P_ELONGATION
                        if char in (prev2_char, next_char)
                        else _LOG_P_DOUBLING
                    ),
                )
            )
        yield arcs


def _may_be_letter(char: str) -> bool:
    return char.isalpha() or char in _LEET


def _merge_spelt_out_words(words: arrays.EncodedWords) -> arrays.EncodedWords:
    """Merge each run of three or more single-letter words into one token, keeping the spaces."""
    is_single_letter = np.asarray(
        pc.match_substring_regex(words.vocabulary, _SINGLE_LETTER_PATTERN)
    )[words.ids]
    continues_run = np.zeros(len(is_single_letter) + 1, bool)
    continues_run[1:-1] = is_single_letter[1:] & is_single_letter[:-1]
    continues_run[words.bounds] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2)
    ids, new_tokens = words.ids.copy(), [""]
    for first, last in runs[runs[:, 1] - runs[:, 0] >= 2].tolist():
        new_tokens.append(
            " ".join(words.vocabulary.take(ids[first : last + 1]).to_pylist())
        )
        ids[first : last + 1] = len(words.vocabulary)
        ids[first] += len(new_tokens) - 1
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(new_tokens, words.vocabulary.type)]
    )
    return arrays.EncodedWords(vocabulary, ids, words.bounds)


def _replace_non_letters(words: pa.Array) -> pa.Array:
    """Strip trailing punctuation and replace each remaining run of non-letters with a space."""
    trimmed = pc.ascii_rtrim(words, ".,;:!?")
    has_non_letters = pc.invert(pc.utf8_is_alpha(trimmed))
    replacements = pc.replace_substring_regex(
        trimmed.filter(has_non_letters), r"[^\pL\pM]+", " "
    )
    return pc.replace_with_mask(trimmed, has_non_letters, replacements)


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word end, along with their word indices."""
    data, offsets = arrays.to_utf8_buffer(words)
    data = np.insert(data, offsets[1:], ord(" "))
    is_char_start = (data & 0xC0) != 0x80
    word_ids = arrays.segment_ids(offsets + np.arange(len(offsets)))[is_char_start]
    symbols = np.clip(
        data[is_char_start].astype(np.int32) - ord("a") + 1, 0, _ALPHABET_SIZE - 1
    )
    ngrams = symbols.copy()
    prev_symbols = symbols
    in_word = True
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = np.roll(prev_symbols, 1)
        in_word = in_word & (prev_symbols > 0)
        ngrams += prev_symbols * in_word * _ALPHABET_SIZE**lag
    return ngrams[ngrams > 0], word_ids[ngrams > 0]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    for batch in arrays.slice_text_batches(batches, size=SLICE_BYTES):
        words = arrays.encode_words(batch["text"])
        ngrams, word_ids = _extract_ngrams(
            _replace_non_letters(pc.utf8_lower(words.vocabulary))
        )
        counts += np.bincount(ngrams, np.bincount(words.ids)[word_ids], len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def _deobfuscate_batches(
    decoder: Broadcast, text_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, text_col, SLICE_BYTES):
        words = decoder.value.restore(batch[text_col])
        word_lists = pa.LargeListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.ids)
        )
        texts = pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))
        col_idx = batch.schema.get_field_index(text_col)
        yield batch.set_column(
            col_idx, batch.field(col_idx), texts.cast(batch.field(col_idx).type)
        )
