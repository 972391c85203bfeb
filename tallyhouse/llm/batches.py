"""Vectorized helpers that view Arrow batches as arrays to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target text bytes per slice. Keeps intermediate arrays within a few tens of megabytes.
SLICE_BYTES = 2 << 20

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = to_utf8_buffer(batch[column])
            split_points = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
            for start, stop in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch so that no group spans two tables. Input must be sorted by the numeric ``keys``."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if table.num_rows:
            last_group_start = int(group_offsets(table, keys)[-2])
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start).combine_chunks()
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    columns = [table[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [table.num_rows]])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of ``texts``, which must have no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of :func:`to_utf8_buffer`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values[:0].sum().dtype)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=sums.dtype
        )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 well-mixed bits with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_utf8_buffer(texts)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix64(segment_sums(mix64(positions << 8 | data), offsets))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat word array and each text's offsets into it."""
    data, offsets = to_utf8_buffer(texts)
    in_word = ~IS_SPACE[data]
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    is_start = in_word & ~follows_word[:-1]
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    return from_utf8_buffer(word_bytes, word_offsets), np.searchsorted(
        np.flatnonzero(is_start), offsets
    )


def encode_words(texts: pa.Array) -> EncodedWords:
    """Tokenize and dictionary-encode texts so that each distinct word is processed only once."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    )
