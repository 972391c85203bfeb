"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import (
    quoted_col,
    repartition_small_input,
    broadcast_helper,
    text_or_empty,
    column_type,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
_SLICE_BYTES = 8 << 20
# A task clears its word cache once it exceeds this size.
_MEMORY_BYTES = 32 << 20
# The regex that byte-level BPE tokenizers use to split text before applying merges.
_PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Words that are safe to concatenate, in scripts that all Unicode versions classify identically.
_PLAIN_WORD_PATTERN = r"^ [\x00-\x{4FF}]*[!-~\x{C0}-\x{4FF}]$"
_MAX_PLAIN_WORD_LENGTH = 200


def tokenize_into_chunks(
    docs: DataFrame,
    *,
    max_tokens: int,
    end_id: int,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Only documents over the limit are split, and only their first chunk can be short. Each row has
    the ``doc_id``, the zero-based chunk index ``piece``, the ``start`` token offset within the
    document, the ``length`` and the ``token_ids`` as little-endian unsigned 32-bit integers. A null
    or empty text yields one chunk containing ``end_id``, and duplicate rows yield duplicate chunks.
    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine, by default in
    ``$TOKENIZER_DIR``.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = broadcast_helper(
        docs.sparkSession, Encoder(tokenizer_path.read_text("utf-8"))
    )
    texts = repartition_small_input(docs).select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, encoder, max_tokens, end_id),
        f"doc_id {column_type(texts, 'doc_id')}, piece int, start long, length long, token_ids binary",
    )


def _tokenize_batches(
    encoder: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark gives each task one core; the library would otherwise start a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in arrays.slice_text_batches(batches, size=_SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_tokens)
        doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_ends = (
            doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
        )
        lengths = np.minimum(chunk_ends, max_tokens)
        byte_offsets = pa.py_buffer(
            (arrays.lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_ends - lengths,
                "length": lengths,
                "token_ids": pa.Array.from_buffers(
                    pa.binary(), len(lengths), [None, byte_offsets, pa.py_buffer(ids)]
                ),
            }
        )


class Encoder:
    """Caching encoder that matches a tokenizer's ids exactly, without adding special tokens.

    A byte-level BPE never merges a character with a following space. Texts are therefore split at
    those spaces, and each distinct word is encoded once and cached. Plain words use the faster
    merge loop of ``tiktoken``, loaded with the same vocabulary. Other tokenizer types fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._merger = (
            _merger(config["model"]["vocab"]) if _is_plain_byte_bpe(config) else None
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._merger:
            return self._encode_each(texts)
        words, word_offsets = _split_before_spaces(texts)
        encoded = words.dictionary_encode()
        cache_idx = self._learn(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = np.diff(self._bounds)[cache_idx]
        ids = self._ids[arrays.concat_ranges(self._bounds[cache_idx], lengths)]
        return ids, arrays.lengths_to_offsets(lengths)[word_offsets]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for batch in arrays.slice_text_batches(
            [pa.record_batch({"text": texts})], size=1 << 14
        ):
            strings = batch["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), arrays.lengths_to_offsets(lengths)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_utf8_buffer(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMORY_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        miss_idx = np.flatnonzero(cache_idx < 0)
        new_words = words.take(miss_idx)
        is_plain = np.asarray(pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN))
        is_plain = is_plain & (
            pc.binary_length(new_words).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        )
        for token in self._added:
            is_plain &= ~np.asarray(pc.match_substring(new_words, token))
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_each),
        ):
            ids, offsets = encode(new_words.filter(mask))
            cache_idx[miss_idx[mask]] = len(self._words) + np.arange(mask.sum())
            self._words = pa.concat_arrays([self._words, new_words.filter(mask)])
            self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
            self._ids = np.concatenate([self._ids, ids])
        return cache_idx

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a standard byte-level BPE with ids in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type", "BPE")) != ("ByteLevel", "BPE"):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return (
        merge_ids == list(range(256, 256 + len(merge_ids)))
        and len(model["vocab"]) <= 256 + len(merge_ids) + len(config["added_tokens"])
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
        )
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    # Byte-level vocabularies keep printable bytes as is and map the rest to U+0100 onwards.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_bytes = dict(enumerate(unprintable, start=0x100))
    ranks = {
        token.translate(to_bytes).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a known non-whitespace character.

    Those characters are printable ASCII and the two-byte characters from U+00C0 onwards.
    """
    data, offsets = arrays.to_utf8_buffer(texts)
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (data[1:] == 0x20)
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return arrays.from_utf8_buffer(data, split_offsets), np.searchsorted(
        split_offsets, offsets
    )
