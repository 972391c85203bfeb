"""Pack token chunks (pieces) into as few training sequences as possible without splitting them.

Pieces are hash-partitioned into shards of bounded size, so every shard has the same length
distribution regardless of the sources. Each shard is packed using bin completion.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.batches import lengths_to_offsets, segment_ids
from tallyhouse.llm.bin_completion import bin_completion
from tallyhouse.llm.frames import StepMaterializer, unique_column_name

_PLACEMENT_COLUMNS = ["sequence_id", "offset"]
_MIN_STEPS = 45_000


def pack_pieces(
    pieces: DataFrame,
    *,
    max_tokens: int,
    shard_pieces: int = 30_000,
    steps_per_piece: int = 10,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have the ``doc_id``, ``piece`` and ``length`` columns produced by
    :func:`tallyhouse.llm.tokens.tokenize_into_chunks`. Other columns pass through, and existing
    placement columns are replaced. Offsets are contiguous from 0. Every row is placed, including
    duplicates, and pieces of equal length are placed in id order. A length that is null or outside
    1 to ``max_tokens`` raises ``ValueError``. Each shard has a search budget of ``steps_per_piece``
    steps per piece and never uses more sequences than best-fit decreasing would.
    """
    shard_col = unique_column_name(pieces, "shard")
    pieces, metrics = StepMaterializer(pieces.sparkSession).keep_measured(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            shard_col, monotonically_increasing_id()
        ),
        pieces="count(*)",
        fitting=f"count_if(length BETWEEN 1 AND {max_tokens})",
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece needs a length between 1 and {max_tokens}")
    n_shards = max(-(-metrics["pieces"] // shard_pieces), 1)
    sharded = pieces.withColumn(
        shard_col, _assign_shard(pieces, col(shard_col), n_shards, shard_pieces)
    )
    placement_fields = [StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]
    packed = sharded.groupBy(shard_col).applyInArrow(
        lambda table: _pack_shard(table, max_tokens, steps_per_piece),
        StructType(sharded.schema.fields + placement_fields),
    )
    global_sequence_id = col("sequence_id") * n_shards + col(shard_col)
    return packed.withColumn("sequence_id", global_sequence_id).drop(shard_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _assign_shard(
    pieces: DataFrame, row_id: Column, n_shards: int, shard_pieces: int
) -> Column:
    """Hash-partition pieces by id so that reruns are deterministic, unless this causes skew.

    Only a heavily duplicated or null id can push a shard past twice its target size. In that case,
    partition by the materialized ``row_id`` instead.
    """
    shard_by_id = pmod(xxhash64("doc_id", "piece", "length"), n_shards)
    skewed_shards = (
        pieces.groupBy(shard_by_id).count().filter(col("count") > 2 * shard_pieces)
    )
    return (
        shard_by_id
        if n_shards <= 2 or skewed_shards.isEmpty()
        else pmod(xxhash64(row_id), n_shards)
    )


def _pack_shard(pieces: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    length_counts = np.bincount(pieces["length"].to_numpy(), minlength=capacity + 1)
    n_full_pieces, length_counts[capacity] = int(length_counts[capacity]), 0
    max_steps = max(steps_per_piece * pieces.num_rows, _MIN_STEPS)
    bins = (
        bin_completion(length_counts, capacity, max_steps)
        + [(capacity,)] * n_full_pieces
    )

    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    sequence_ids = segment_ids(bin_offsets)
    global_offsets = lengths_to_offsets(slot_lengths)
    local_offsets = global_offsets[:-1] - global_offsets[bin_offsets[sequence_ids]]
    # Sorting the slots by length aligns them with the sorted pieces.
    sort_indices = np.argsort(slot_lengths, kind="stable")
    for name, values in zip(_PLACEMENT_COLUMNS, (sequence_ids, local_offsets)):
        pieces = pieces.append_column(name, pa.array(values[sort_indices]))
    return pieces
