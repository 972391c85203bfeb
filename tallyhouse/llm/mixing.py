"""Mix sources to target weights using balanced sampling.

Every document in a source has the same expected number of copies, ``target / source_size``. The
integer part is guaranteed, and the fractional part is an inclusion probability. The cube method
(Deville and Tillé, "Efficient balanced sampling", 2004) drives these probabilities to 0 or 1 with a
random walk in the null space of two constraints, preserving the source's word and document counts.
The flight phase runs on groups of bounded size. Each group leaves at most two documents undecided,
which are regrouped and processed again until at most two per source remain for the landing phase.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    text_or_empty,
    column_type,
    unique_column_name,
)
from tallyhouse.operators.joins import null_safe_join, union_all

_EPSILON = 1e-9
# Composite row key. Rows with the same key are interchangeable.
_ROW_KEYS = ["doc_id", "source", "text_hash"]


def compute_document_sizes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Materialize the ``doc_id``, ``source``, ``text_hash`` and ``size`` in words of each row.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0.
    """
    text = text_or_empty(text_col)
    texts = docs.select(
        quoted_col(id_col), quoted_col(source_col), xxhash64(text), text
    )
    texts = texts.toDF(*_ROW_KEYS, "text")
    schema = ", ".join(
        [*[f"{name} {column_type(texts, name)}" for name in _ROW_KEYS], "size long"]
    )
    return StepMaterializer(docs.sparkSession).keep(
        texts.mapInArrow(_count_words, schema)
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are sorted in code point order, nulls last.
    """
    source_order = asc_nulls_last("source")
    sources = StepMaterializer(sizes.sparkSession).keep(
        sizes.select("source")
        .distinct()
        .repartitionByRange(source_order)
        .withColumn("part", spark_partition_id())
    )
    # This global window sees only one row per partition, regardless of the number of sources.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(source_order))
        - 1
    )
    weight = lit([float(value) for value in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Return the ``source_size``, ``documents`` count and ``target`` word count per ``source``.

    A budget of ``share`` times the corpus word count is allocated by weight. Each target is capped
    at ``max_epochs`` times its source size, and the excess is redistributed among the uncapped
    sources. A source with no weight gets a target of 0.
    """
    source_totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources, metrics = StepMaterializer(sizes.sparkSession).keep_measured(
        null_safe_join(source_totals, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        ),
        words="coalesce(sum(source_size), 0)",
        weight="sum(weight)",
        invalid="count_if(NOT weight BETWEEN 0 AND 1e300D)",
    )
    if metrics["invalid"] or share < 0 or max_epochs < 0:
        raise ValueError(
            "weights, share and max_epochs must be finite and not negative"
        )
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    num_capped = 0
    capped_words = 0.0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        words_per_weight = (share * metrics["words"] - capped_words) / uncapped_weight
        is_capped = col("weight") * words_per_weight > max_words
        new_num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if new_num_capped <= num_capped:
            break
        num_capped = new_num_capped
    target = least(col("weight") * words_per_weight, max_words)
    return sources.select("source", "source_size", "documents", target.alias("target"))


def sample_balanced_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    flight_rows: int = 512,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows from :func:`compute_document_sizes`.

    A source's sampled word count differs from its target by at most half the size of one of its
    documents, usually a small one. A null source is treated like any other, and duplicate rows are
    sampled separately. The result is deterministic for the given rows and ``seed``, regardless of
    row order or partitioning.
    """
    if flight_rows < 8:
        raise ValueError("a flight needs at least 8 rows to make progress")
    targets = compute_source_targets(sizes, weights, share, max_epochs)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    undecided = null_safe_join(sizes, targets, ["source"]).withColumn(
        "copies", expected_copies
    )
    scratch = StepMaterializer(sizes.sparkSession)
    decided_dfs = []
    for level in count():
        num_groups = ceil(col("documents") * (2 / flight_rows) ** level / flight_rows)
        group_id = pmod(xxhash64(lit(seed), lit(level), *_ROW_KEYS), num_groups)
        grouped = undecided.withColumns(
            {
                "flight": xxhash64(lit(seed), lit(level), "source", group_id),
                "lands": num_groups == 1,
            }
        )
        ordered = grouped.repartition("flight").sortWithinPartitions(
            "flight", desc("size"), "doc_id", "text_hash", "copies"
        )
        sampled, metrics = scratch.keep_measured(
            ordered.mapInArrow(
                partial(_run_flight_batches, flight_rows), grouped.schema
            ),
            undecided="count_if(copies <> floor(copies))",
        )
        decided_dfs.append(sampled.filter("copies = floor(copies)"))
        undecided = sampled.filter("copies <> floor(copies)")
        if not metrics["undecided"]:
            return union_all(decided_dfs).selectExpr(
                *_ROW_KEYS, "size", "source_size", "target", "bigint(copies) AS copies"
            )


def repeat_documents(
    docs: DataFrame,
    mix: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each row of ``docs`` by its count from :func:`sample_balanced_mix`, keeping its id."""
    key_col, rank_col, copies_col = (
        unique_column_name(docs, name) for name in ("row", "rank", "copies")
    )
    copy_counts = mix.groupBy(struct(*_ROW_KEYS).alias(key_col)).agg(
        F.sum("copies").alias(copies_col)
    )
    key_exprs = [
        quoted_col(id_col),
        quoted_col(source_col),
        xxhash64(text_or_empty(text_col)),
    ]
    # Deduplicate before the shuffle. The remaining row gets the total copy count for its key.
    deduped = (
        docs.withColumn(
            key_col,
            struct(*[column.alias(name) for column, name in zip(key_exprs, _ROW_KEYS)]),
        )
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(col(rank_col) == 1)
    )
    repeated = deduped.join(
        copy_counts.filter(col(copies_col) > 0), key_col
    ).withColumn(rank_col, explode(sequence(lit(1), copies_col)))
    return repeated.drop(key_col, rank_col, copies_col)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        _, offsets = arrays.split_words(batch["text"])
        yield batch.drop_columns(["text"]).append_column(
            "size", pa.array(np.diff(offsets))
        )


def _run_flight_batches(
    flight_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in arrays.rebatch_by_group(batches, ["flight"]):
        sizes = pc.cast(table["size"], pa.float64()).to_numpy()
        probs, base_copies = np.modf(table["copies"].to_numpy())
        for start, stop in pairwise(arrays.group_offsets(table, ["flight"]).tolist()):
            rng = np.random.default_rng(table["flight"][start].as_py() % 2**64)
            group_probs = run_flight_phase(
                probs[start:stop], sizes[start:stop], rng, 2 * flight_rows
            )
            is_final_round = table["lands"][start].as_py()
            probs[start:stop] = (
                run_landing_phase(group_probs, sizes[start:stop])
                if is_final_round
                else group_probs
            )
        copies_index = table.schema.get_field_index("copies")
        yield from table.set_column(
            copies_index, table.field(copies_index), pa.array(base_copies + probs)
        ).to_batches()


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, window: int
) -> np.ndarray:
    """Round all but at most two inclusion probabilities to 0 or 1, preserving their expectations.

    Each step preserves ``sum(probs)`` and ``probs @ sizes`` and decides at least one of the first
    ``window`` undecided units. The earliest unit moves the most, so sort by descending size.
    """
    probs = np.where(np.minimum(probs, 1 - probs) < _EPSILON, np.round(probs), probs)
    pending = np.flatnonzero(probs % 1)
    active = pending[:0]
    while True:
        free_slots = window - len(active)
        active = np.concatenate([active, pending[:free_slots]])
        pending = pending[free_slots:]
        active_probs = probs[active]
        direction = _null_space_direction(
            active_probs * (1 - active_probs), sizes[active]
        )
        if direction is None:
            return probs
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = direction / active_probs
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        back_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        active_probs += direction * (
            forward_step
            if rng.random() * (forward_step + back_step) < back_step
            else -back_step
        )
        is_undecided = np.minimum(active_probs, 1 - active_probs) >= _EPSILON
        probs[active] = np.where(is_undecided, active_probs, active_probs > 0.5)
        active = active[is_undecided]


def _null_space_direction(
    variances: np.ndarray, sizes: np.ndarray
) -> np.ndarray | None:
    """Project the first movable unit's basis vector onto the null space of both constraints.

    Return None if no direction preserves both totals. With only two constraints, at least one of
    any three units can move.
    """
    if len(sizes) < 2:
        return None
    total_variance = variances.sum()
    centred = sizes - sizes[0]
    centred -= variances @ centred / total_variance
    sum_squares = variances @ centred**2
    if sum_squares and len(sizes) == 2:
        return None
    for pivot in range(len(sizes)):
        direction = -variances * (
            1 / total_variance
            + centred * (centred[pivot] / sum_squares if sum_squares else 0)
        )
        direction[pivot] += 1
        if direction[pivot] > 1e-4:
            return direction
    return None


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimize word count error, then document count error."""
    undecided = np.flatnonzero(probs % 1)

    def rounding_error(candidate: tuple[float, ...]) -> tuple[float, float]:
        delta = candidate - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=rounding_error
    )
    return rounded
