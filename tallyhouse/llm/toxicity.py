"""Toxicity scoring on deobfuscated text.

One abusive word makes a document toxic regardless of its length, so the scorer is a noisy-OR model:
each cue (a word or stem feature) has its own probability of making a text toxic, and the cues in a
text combine as independent causes. Cues and their probabilities are learnt from labelled documents
in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    split,
    try_divide,
    xxhash64,
)

from tallyhouse.llm import batches as arrays
from tallyhouse.llm.deobfuscation import (
    SLICE_BYTES,
    Decoder,
    fit_character_model,
    deobfuscate_text,
)
from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    repartition_small_input,
    broadcast_helper,
    text_or_empty,
    column_type,
)
from tallyhouse.llm.near_copies import find_near_duplicate_groups

# Minimum and maximum byte length of a stem, which is a prefix of a longer word.
_STEM_BYTES = 3, 12
# Log-likelihood ratio thresholds against the base rate. At the first, a cue becomes a candidate.
# From roughly the second, it is retained even if other cues explain the same documents.
_TRIED, _TRUSTED = 6.0, 14.0
_EM_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, sorted cue hashes, cue probabilities and the leak (no-cue) probability."""

    characters: np.ndarray
    cues: np.ndarray
    chances: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and learn cues from those that have a 0/1 label.

    At most ``max_examples`` labelled ids are sampled by hash, and every cue with enough evidence
    is fitted. Null labels and ids are ignored, and an id with several labels is toxic if any is
    positive. A cue counts once per group of exact or near duplicates with the same label, however
    many of them contain it. With no training examples, no text scores as toxic.
    """
    char_model = fit_character_model(docs, text_col)
    sampled_labels = (
        labels.select(
            quoted_col(id_col).alias("doc_id"),
            quoted_col(label_col).cast("int").alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    with StepMaterializer(docs.sparkSession) as materializer:
        labelled = texts.join(broadcast(sampled_labels), "doc_id").select(
            "toxic", "text"
        )
        deobfuscated = deobfuscate_text(labelled, char_model).distinct()
        with_ids = materializer.keep(
            deobfuscated.withColumn("example", xxhash64("toxic", "text"))
        )
        groups = materializer.keep(
            find_near_duplicate_groups(with_ids, "toxic", materializer)
        )
        examples = with_ids.join(groups, "example", "left")
        representatives = examples.filter("group IS NULL OR group = example")
        n_groups, base_rate = representatives.selectExpr(
            "count(*)", "avg(int(toxic))"
        ).first()
        candidates = _select_candidate_cues(
            _merge_near_duplicates(examples), base_rate or 0.0
        )
        cues = candidates["cue"].to_numpy()
        toxic = examples.filter("toxic").withColumn(
            "group", coalesce("group", "example")
        )
        cue_lists = toxic.mapInArrow(
            partial(_extract_cue_batches, cues), "group long, cues array<int>"
        )
        patterns = cue_lists.groupBy("group", "cues").count().orderBy("group", "cues")
        cue_probs, leak = _fit_noisy_or(patterns.toArrow(), candidates, n_groups)
    is_predictive = cue_probs > 0.01
    return ToxicityModel(
        char_model, cues[is_predictive], cue_probs[is_predictive], leak
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Texts are not truncated. Null and empty texts score the same as any text without a cue, and
    duplicate rows are preserved.
    """
    score_fn = partial(
        _score_batches,
        broadcast_helper(docs.sparkSession, Decoder(model.characters)),
        model.cues,
        np.log1p(-model.chances),
        model.leak,
    )
    texts = repartition_small_input(docs).select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.mapInArrow(
        score_fn, f"doc_id {column_type(texts, 'doc_id')}, score double"
    )


def _merge_near_duplicates(examples: DataFrame) -> DataFrame:
    """Collapse each near-duplicate group into one example containing the union of its words."""
    words = examples.filter("group IS NOT NULL").select(
        "group", "toxic", explode(split("text", " ")).alias("word")
    )
    merged = words.groupBy("group", "toxic").agg(
        array_join(collect_set("word"), " ").alias("text")
    )
    return (
        examples.filter("group IS NULL")
        .select("toxic", "text")
        .union(merged.drop("group"))
    )


def _select_candidate_cues(examples: DataFrame, base_rate: float) -> pa.Table:
    """Select words and stems found in toxic examples far more often than ``base_rate`` implies."""
    counts = (
        examples.mapInArrow(_count_features, "cue long, toxic long, total long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic, total = col("toxic"), col("total")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(try_divide(observed, total * expected_rate)), lit(0)
        )

    log_likelihood_ratio = llr_term(toxic, base_rate) + llr_term(
        total - toxic, 1 - base_rate
    )
    return (
        counts.withColumns(
            {"share": toxic / (total + 1), "evidence": log_likelihood_ratio}
        )
        .filter(
            (col("evidence") >= _TRIED)
            & (col("share") > min(2 * base_rate, (1 + base_rate) / 2))
        )
        .toArrow()
        .sort_by("cue")
    )


def _fit_noisy_or(
    patterns: pa.Table, candidates: pa.Table, n_groups: int
) -> tuple[np.ndarray, float]:
    """Fit the cue and leak probabilities by expectation-maximisation.

    Responsibility for each toxic text is divided among its cues. ``patterns`` holds the cue lists
    of the toxic texts. Non-toxic texts have no responsibility to assign, so they contribute only
    through each candidate's ``total`` and through ``n_groups``.
    """
    groups = np.unique(patterns["group"].to_numpy(), return_inverse=True)[1]
    counts = patterns["count"].to_numpy()
    cues = pc.list_flatten(patterns["cues"]).to_numpy()
    row_idx = arrays.segment_ids(
        arrays.lengths_to_offsets(pc.list_value_length(patterns["cues"]).to_numpy())
    )
    weights = _normalize_counts_by_key(counts, groups)
    cue_weights = _normalize_counts_by_key(
        counts[row_idx], groups[row_idx] << 32 | cues
    )
    cue_probs = candidates["share"].to_numpy()
    leak = 0.01
    shrinkage = 1 - np.tanh((candidates["evidence"].to_numpy() - _TRUSTED) / 2)
    smoothed_totals = candidates["total"].to_numpy() + shrinkage
    for _ in range(_EM_ITERATIONS):
        nontoxic_prob = (1 - leak) * np.exp(
            np.bincount(row_idx, np.log1p(-cue_probs)[cues], len(counts))
        )
        inv_toxic_prob = 1 / (1 - nontoxic_prob)
        cue_probs = (
            cue_probs
            * np.bincount(cues, cue_weights * inv_toxic_prob[row_idx], len(cue_probs))
            / smoothed_totals
        )
        cue_probs = np.minimum(cue_probs, 0.999)
        leak = (leak * (weights * inv_toxic_prob).sum() + 0.01) / (n_groups + 1)
    return cue_probs, float(leak)


def _normalize_counts_by_key(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Divide each count by the total for its key."""
    key_idx = np.unique(keys, return_inverse=True)[1]
    return counts / np.bincount(key_idx, counts)[key_idx]


def _hash_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, in word order, and the word index of each hash."""
    data, offsets = arrays.to_utf8_buffer(vocabulary)
    word_idx = arrays.segment_ids(offsets)
    prefix_len = np.arange(1, len(data) + 1) - offsets[word_idx]
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(arrays.mix64(prefix_len << 8 | data))]
    )
    is_full_word = prefix_len == np.diff(offsets)[word_idx]
    ends = np.flatnonzero(
        is_full_word | (prefix_len >= _STEM_BYTES[0]) & (prefix_len <= _STEM_BYTES[1])
    )
    hashes = (
        prefix_sums[ends + 1]
        - prefix_sums[offsets[word_idx[ends]]]
        + is_full_word[ends]
    )
    return hashes.view(np.int64), word_idx[ends]


def _find_text_features(
    words: arrays.EncodedWords, features: np.ndarray, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, feature) index pairs. ``word_idx`` maps each feature to its word."""
    counts = np.bincount(word_idx, minlength=len(words.vocabulary))
    text_idx = np.repeat(arrays.segment_ids(words.bounds), counts[words.ids])
    feature_idx = features[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[words.ids], counts[words.ids]
        )
    ]
    pairs = np.sort(text_idx << 32 | feature_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_text_cues(
    words: arrays.EncodedWords, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_idx = _hash_features(words.vocabulary)
    cue_idx = pc.index_in(pa.array(hashes), pa.array(cues)).fill_null(-1).to_numpy()
    return _find_text_features(words, cue_idx[cue_idx >= 0], word_idx[cue_idx >= 0])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = arrays.encode_words(batch["text"])
        hashes, word_idx = _hash_features(words.vocabulary)
        encoded = pa.array(hashes).dictionary_encode()
        text_idx, feature_idx = _find_text_features(
            words, encoded.indices.to_numpy(), word_idx
        )
        total = np.bincount(feature_idx)
        toxic = np.bincount(
            feature_idx[np.asarray(batch["toxic"])[text_idx]], minlength=len(total)
        )
        yield pa.record_batch(
            {"cue": encoded.dictionary, "toxic": toxic, "total": total}
        )


def _extract_cue_batches(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, size=SLICE_BYTES):
        text_idx, cue_idx = _find_text_cues(arrays.encode_words(batch["text"]), cues)
        offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
        cue_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), cue_idx.astype(np.int32)
        )
        yield pa.record_batch({"group": batch["group"], "cues": cue_lists})


def _score_batches(
    decoder: Broadcast,
    cues: np.ndarray,
    nontoxic_log_probs: np.ndarray,
    leak: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, size=SLICE_BYTES):
        text_idx, cue_idx = _find_text_cues(decoder.value.restore(batch["text"]), cues)
        nontoxic_prob = (1 - leak) * np.exp(
            np.bincount(text_idx, nontoxic_log_probs[cue_idx], batch.num_rows)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": 1 - nontoxic_prob})
