"""Group near-duplicate training examples so that their shared content can be counted once.

Each example gets a MinHash signature over its word trigrams. It is compared with the lowest-id
example in each of its LSH buckets, and linked to it if at least half of the signature values match.
This detects duplicates with one word in twenty changed, whose SimHash Hamming distance is too large
to search efficiently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, xxhash64

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import StepMaterializer
from tallyhouse.llm.union_find import union_find

_SHINGLE_WORDS = 3
_BANDS, _ROWS = 21, 3
_MIN_AGREEMENT = 0.5


def find_near_duplicate_groups(
    examples: DataFrame, label_col: str, materializer: StepMaterializer
) -> DataFrame:
    """Return the ``group`` of each ``example`` whose ``text`` has a same-label near duplicate.

    ``example`` must be a unique bigint. The group id is the smallest ``example`` in the group.
    """
    signatures = materializer.keep(
        examples.select(
            "example", xxhash64(label_col).alias("label"), "text"
        ).mapInArrow(
            _compute_minhash_signatures,
            "example long, label long, signature array<int>",
        )
    )
    bands = [F.slice("signature", band * _ROWS + 1, _ROWS) for band in range(_BANDS)]
    buckets = array(*[xxhash64("label", band) for band in bands])
    bucket_entries = signatures.select("example", explode(buckets).alias("bucket"))
    representatives = bucket_entries.groupBy("bucket").agg(
        F.min("example").alias("a"), count("*").alias("size")
    )
    candidate_pairs = (
        bucket_entries.join(representatives.filter("size > 1"), "bucket")
        .selectExpr("a", "example AS b")
        .filter("a <> b")
        .distinct()
    )
    for side in ("a", "b"):
        candidate_pairs = candidate_pairs.join(
            signatures.selectExpr(f"example AS {side}", f"signature AS of_{side}"), side
        )
    match_count = expr("size(filter(of_a, (value, at) -> value = of_b[at]))")
    edges = candidate_pairs.filter(
        match_count >= _MIN_AGREEMENT * _BANDS * _ROWS
    ).select("a", "b")
    roots = union_find(edges, materializer)
    return roots.union(roots.select("root", "root").distinct()).toDF("example", "group")


def _hash_shingles(words: arrays.EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. A text shorter than a shingle counts as one."""
    word_hashes = arrays.hash_strings(words.vocabulary)[words.ids]
    text_ids = arrays.segment_ids(words.bounds)
    position = np.arange(len(word_hashes)) - words.bounds[text_ids]
    shingle_hashes = word_hashes
    for lag in range(1, _SHINGLE_WORDS):
        shingle_hashes = arrays.mix64(shingle_hashes) + np.roll(word_hashes, lag) * (
            position >= lag
        )
    is_complete = (
        position + 1 >= np.minimum(np.diff(words.bounds), _SHINGLE_WORDS)[text_ids]
    )
    return shingle_hashes[is_complete], text_ids[is_complete]


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    multipliers = arrays.mix64(np.arange(_BANDS * _ROWS)) | np.uint64(1)
    for batch in arrays.slice_text_batches(batches):
        shingle_hashes, text_ids = _hash_shingles(arrays.encode_words(batch["text"]))
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        min_hashes = np.zeros((batch.num_rows, len(multipliers)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[text_ids[starts], i] = np.minimum.reduceat(
                shingle_hashes * multiplier, starts
            )
        offsets = np.arange(0, min_hashes.size + 1, len(multipliers), np.int32)
        signatures = pa.ListArray.from_arrays(
            offsets, min_hashes.ravel().astype(np.int32)
        )
        yield batch.drop_columns("text").append_column("signature", signatures)
