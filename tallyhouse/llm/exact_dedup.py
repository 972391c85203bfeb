"""Exact document deduplication that keeps hot keys out of the shuffle to avoid skew.

A Misra-Gries summary identifies candidate heavy-hitter digests. Their exact counts and canonical
ids are then computed and broadcast, so their duplicates are resolved map-side. Every other digest
has fewer rows than an average shuffle partition and is grouped with a regular shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    text_or_empty,
    unique_column_name,
)

# Maximum number of rows in the summary, and therefore in the broadcast heavy-hitter table.
MAX_COUNTERS = 1 << 18
_MIN_COUNTERS = 1 << 10
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text`` with ASCII whitespace runs collapsed to a space."""
    return unhex(sha2(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``group_size`` and canonical ``keep_id``.

    Texts are compared after the whitespace normalization in :func:`text_digest`. They are not
    trimmed, and null is treated as empty. ``keep_id`` is the group's minimum id, and is null only
    if all its ids are null. Duplicate rows are all counted and returned. ``counters`` sets the
    summary size and defaults to twice the number of shuffle partitions. It affects only the query
    plan, not the result.
    """
    materializer = StepMaterializer(docs.sparkSession)
    digests = materializer.keep(_compute_digests(docs, id_col, text_col))
    heavy_hitters = broadcast(materializer.keep(find_heavy_hitters(digests, counters)))
    window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"keep_id": F.min("doc_id").over(window), "group_size": count("*").over(window)}
    )
    frequent = digests.join(heavy_hitters, "digest")
    return frequent.unionByName(infrequent).select(
        "doc_id", "digest", "group_size", "keep_id"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row with the minimum id from each :func:`find_exact_duplicates` group."""
    with StepMaterializer(docs.sparkSession) as materializer:
        digests = materializer.keep(_compute_digests(docs, id_col, text_col))
        heavy_hitters = StepMaterializer(docs.sparkSession).keep(
            find_heavy_hitters(digests, counters)
        )
    digest_col, canonical_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "rank")
    )
    is_duplicate = (col(digest_col) == col(canonical_col).digest) & ~quoted_col(
        id_col
    ).eqNullSafe(col(canonical_col).keep_id)
    candidates = docs.withColumn(digest_col, text_digest(text_or_empty(text_col))).join(
        broadcast(heavy_hitters.select(struct("*").alias(canonical_col))),
        is_duplicate,
        "left_anti",
    )
    window = Window.partitionBy(digest_col).orderBy(quoted_col(id_col).asc_nulls_last())
    ranked = candidates.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, rank_col)


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` for up to ``counters`` duplicated digests.

    The result includes every digest that accounts for more than 1 / (counters + 1) of all rows,
    because summaries stay valid when merged and truncated to their largest counters (Agarwal et
    al., "Mergeable summaries", 2012).
    """
    if counters is None:
        n_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counters = min(max(2 * n_partitions, _MIN_COUNTERS), MAX_COUNTERS)
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {MAX_COUNTERS}")
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(_sketch_partition, counters), "digest binary, at_least long"
        )
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(desc("at_least"), "digest")
        .limit(counters)
    )
    return (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )


def misra_gries(chunks: Iterable[Iterable[bytes]], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` items, undercounting by at most n / (counters + 1)."""
    summary = Counter()
    for chunk in chunks:
        summary.update(chunk)
        if len(summary) > counters:
            cutoff = nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - cutoff for item, n in summary.items() if n > cutoff}
            )
    return summary


def _sketch_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summary = misra_gries((batch["digest"].to_pylist() for batch in batches), counters)
    if summary:
        yield pa.record_batch(
            {"digest": list(summary), "at_least": list(summary.values())}
        )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digest = text_digest(text_or_empty(text_col))
    return docs.select(quoted_col(id_col).alias("doc_id"), digest.alias("digest"))
