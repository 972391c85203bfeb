"""Detect near-duplicate documents with SimHash, comparing 64 fingerprints at a time.

Two fingerprints within Hamming distance r match in at least one of r + 1 bands, so only those that
share a band are compared. Oversized buckets are split by the same rule on their remaining bits,
with no loss of recall. Within buckets, fingerprints are stored as vertical bit planes: each machine
word holds one bit of 64 fingerprints, and distances to a query accumulate in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    repartition_small_input,
    text_or_empty,
    column_type,
    unique_column_name,
)
from tallyhouse.llm.union_find import merge_roots, union_find
from tallyhouse.operators.joins import null_safe_join, union_all

HASH_SEED = 42
MAX_DISTANCE = 7

_BITS = 64
_BUCKET_KEYS = ["mask", "key"]
_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Number of bit planes to accumulate between checks for blocks that can be pruned.
_PLANES_PER_CHECK = 8
_BLOCKS_PER_PASS = 1 << 18


def compute_simhash_fingerprints(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    text = text_or_empty(text_col)
    texts = repartition_small_input(docs).select(
        quoted_col(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    schema = f"doc_id {column_type(texts, 'doc_id')}, text_hash long, fingerprint long"
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def find_simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return :func:`compute_simhash_fingerprints` rows with ``component_id`` and ``is_first``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is
    exact. The component id is the smallest id in the connected component, with nulls first.
    ``is_first`` marks the document with that id, breaking ties by text hash. Duplicate rows each
    get the same output. ``bucket_rows`` caps the bucket size and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_rows < 2 ** (max_distance + 1):
        raise ValueError(
            f"need a distance d of 0 to {MAX_DISTANCE} and 2 ** (d + 1) bucket rows"
        )
    result_materializer = StepMaterializer(docs.sparkSession)
    fingerprints = result_materializer.keep(
        compute_simhash_fingerprints(
            docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col
        )
    )
    doc_key = struct("doc_id", "text_hash")
    with StepMaterializer(docs.sparkSession) as materializer:
        unique_fingerprints = materializer.keep(
            fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
        )
        edges = build_fingerprint_edges(
            unique_fingerprints.select("fingerprint"),
            max_distance,
            bucket_rows,
            materializer,
        )
        fingerprint_roots = materializer.keep(
            unique_fingerprints.join(
                union_find(edges, materializer), expr("fingerprint = node"), "left"
            ).select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            )
        )
        representatives = fingerprint_roots.groupBy("root").agg(
            F.min("first").alias("first")
        )
        component_labels = result_materializer.keep(
            null_safe_join(fingerprint_roots.drop("first"), representatives, ["root"])
        )
    return fingerprints.join(component_labels, "fingerprint").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (col("first") == doc_key).alias("is_first"),
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **simhash_params: int,
) -> DataFrame:
    """Keep one full row, the first document, per :func:`find_simhash_components` component."""
    components = find_simhash_components(
        docs, id_col=id_col, text_col=text_col, **simhash_params
    )
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    representatives = components.filter("is_first").select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    doc_key = struct(
        quoted_col(id_col).alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
    # Duplicate rows are reduced to one before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated = (
        docs.withColumn(key_col, doc_key)
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, rank_col
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_rows: int,
    materializer: StepMaterializer,
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks, finalized_entries, n_oversized = {0}, [], True
    while n_oversized:
        refined_masks = {
            mask: _refine_mask(mask, max_distance + 1) for mask in sorted(masks)
        }
        map_args_sql = ", ".join(
            f"{_to_long_literal(mask)}, array({', '.join(map(_to_long_literal, band_masks))})"
            for mask, band_masks in refined_masks.items()
        )
        entries = pending.selectExpr(
            "fingerprint", f"explode(map({map_args_sql})[mask]) AS mask"
        )
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        if masks != {0}:
            entries = entries.distinct()
        oversized, n_oversized = materializer.keep_counted(
            entries.groupBy(*_BUCKET_KEYS).count().filter(col("count") > bucket_rows)
        )
        finalized_entries.append(
            entries.join(oversized, _BUCKET_KEYS, "left_anti")
            if n_oversized
            else entries
        )
        if n_oversized:
            pending = materializer.keep(
                entries.join(oversized, _BUCKET_KEYS, "left_semi")
            )
            masks = {
                row.mask % 2**_BITS
                for row in oversized.select("mask").distinct().collect()
            }
    buckets = (
        union_all(finalized_entries)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return buckets.mapInArrow(
        partial(_generate_edge_batches, max_distance), "a long, b long"
    )


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_bands`` and return ``mask`` extended by each."""
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    return [mask | sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _to_long_literal(bits: int) -> str:
    return f"{bits - (bits >> _BITS - 1 << _BITS)}L"


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        hashes, offsets = _hash_shingles(batch["text"], shingle_words)
        fingerprints = pa.array(_compute_majority_bits(hashes, offsets).view(np.int64))
        yield batch.drop_columns(["text"]).append_column("fingerprint", fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    buffer, byte_offsets = arrays.to_utf8_buffer(
        pc.binary_join_element_wise(words, empty, space)
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = arrays.concat_ranges(word_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = map(
        slice,
        byte_offsets[shingle_starts].tolist(),
        (byte_offsets[shingle_ends] - 1).tolist(),
    )
    shingles = map(buffer.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return hashes, arrays.lengths_to_offsets(n_shingles)


def _compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    for bit in range(_BITS):
        votes = arrays.segment_sums(hashes >> bit & 1, offsets)
        fingerprints |= (2 * votes > np.diff(offsets)).astype(np.uint64) << bit
    return fingerprints


def _generate_edge_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_group(batches, _BUCKET_KEYS):
        fingerprints = table["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        offsets = arrays.group_offsets(table, _BUCKET_KEYS)
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), offsets, radius
        ):
            roots = merge_roots(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
        )


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j in the same segment with a Hamming distance of at most ``radius``.

    Each fingerprint is compared with the 64-fingerprint blocks covering the rest of its segment.
    """
    planes = _to_bit_planes(fingerprints)
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))
    query_indices = np.flatnonzero(np.arange(len(segment_ends)) + 1 < segment_ends)
    first_blocks = (query_indices + 1) // _BITS
    n_blocks = (segment_ends[query_indices] - 1) // _BITS - first_blocks + 1
    split_points = np.flatnonzero(np.diff(np.cumsum(n_blocks) // _BLOCKS_PER_PASS)) + 1
    for start, stop in pairwise([0, *split_points, len(query_indices)]):
        queries = np.repeat(query_indices[start:stop], n_blocks[start:stop])
        blocks = arrays.concat_ranges(first_blocks[start:stop], n_blocks[start:stop])
        excluded_lanes = _mask_lanes_below(queries + 1, blocks) | ~_mask_lanes_below(
            segment_ends[queries], blocks
        )
        match_indices, match_lanes = _filter_within_radius(
            planes, fingerprints[queries], blocks, excluded_lanes, radius
        )
        hit, lane = np.nonzero(_unpack_bits(match_lanes))
        yield queries[match_indices][hit], blocks[match_indices][hit] * _BITS + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that ``planes[bit, block]`` holds that bit of 64 fingerprints, one per lane."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _mask_lanes_below(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    n_lanes = np.clip(positions - blocks * _BITS, 0, _BITS).astype(np.uint64)
    return np.where(
        n_lanes == _BITS,
        _ALL_LANES_MASK,
        (np.uint64(1) << n_lanes % _BITS) - np.uint64(1),
    )


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (query, block) pairs with a match within ``radius``.

    Lanes set in ``excluded_lanes`` are ignored. ``counter[d]`` holds binary digit d of the
    distances of all 64 lanes. Counters are initialized to overflow exactly when the radius is
    exceeded. A carry-save adder processes two planes at a time, and a pair is pruned once all its
    lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    counter = [
        np.full_like(excluded_lanes, _ALL_LANES_MASK * (initial_count >> d & 1))
        for d in range(n_digits)
    ]
    active_indices = np.arange(len(blocks))
    for bit in range(0, _BITS, 2):
        diff_low, diff_high = (
            planes[i][blocks] ^ (queries >> i & 1) * _ALL_LANES_MASK
            for i in (bit, bit + 1)
        )
        partial_sum = diff_low ^ diff_high
        counter[0], carry = (
            counter[0] ^ partial_sum,
            diff_low & diff_high | counter[0] & partial_sum,
        )
        for digit in range(1, n_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        excluded_lanes = excluded_lanes | carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            is_active = excluded_lanes != _ALL_LANES_MASK
            active_indices, queries, blocks, excluded_lanes, *counter = (
                values[is_active]
                for values in (
                    active_indices,
                    queries,
                    blocks,
                    excluded_lanes,
                    *counter,
                )
            )
    return active_indices, ~excluded_lanes
