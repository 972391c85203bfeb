"""Approximate similarity self-join of names on character trigrams, without a cross join.

Names are first deduplicated by trigram set. MinHash LSH (Broder 1997) then hashes similar sets
into the same bucket, and candidate pairs are verified by exact Jaccard similarity. Common words,
such as legal suffixes, skew bucket sizes. Large buckets are never truncated: they are split by
prefix filtering on each set's rarest trigrams (Chaudhuri et al., ICDE 2006), which preserves recall.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, pandas_udf, regexp_replace, trim
from pyspark.sql.types import ArrayType, LongType, StringType

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.merge import key_counts
from tallyhouse.scratch import ScratchDir

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES_PER_BAND = 10
LARGE_BUCKET_THRESHOLD = 256

_JACCARD_SQL = (
    "size(array_intersect(grams_a, grams_b)) / size(array_union(grams_a, grams_b))"
)


def find_similar_names(
    names: DataFrame,
    threshold: float = 0.8,
    false_negative_rate: float = 0.002,
    crowded_above: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs of distinct ``name`` values as ``name_a``, ``name_b`` and Jaccard ``similarity``.

    Pairs below the threshold are never returned, and pairs with similarity 1 are always found.
    A pair exactly at the threshold is missed with probability ``false_negative_rate``; more
    similar pairs are missed far less often.
    """
    scratch = ScratchDir(names.sparkSession)
    name_ngrams = scratch.keep(_with_ngrams(names.select("name").dropna().distinct()))
    ngram_sets = name_ngrams.select("set_id", "grams").dropDuplicates(["set_id"])

    num_bands = math.ceil(
        math.log(false_negative_rate)
        / math.log1p(-min(threshold, 0.99) ** HASHES_PER_BAND)
    )
    band_keys_udf = pandas_udf(
        lambda hashes: _compute_band_keys(hashes, num_bands), ArrayType(LongType())
    )
    hashes = expr("transform(grams, gram -> xxhash64(gram))")
    bucketed = scratch.keep(
        ngram_sets.select("set_id", explode(band_keys_udf(hashes)).alias("bucket"))
    )
    members, metrics = scratch.keep_measured(
        _drop_singleton_buckets(bucketed), largest="max(bucket_size)"
    )
    if (metrics["largest"] or 0) > crowded_above:
        is_large = col("bucket_size") > crowded_above
        rebucketed = scratch.keep(
            _rebucket_by_rare_ngrams(members.where(is_large), ngram_sets, threshold)
        )
        members = members.where(~is_large).unionByName(
            _drop_singleton_buckets(rebucketed)
        )

    scored = _join_pair_attributes(
        _generate_candidate_pairs(members, crowded_above), ngram_sets, "grams"
    ).selectExpr("a", "b", f"{_JACCARD_SQL} AS similarity")
    duplicate_sets = key_counts(name_ngrams, ["set_id"], "spellings").where(
        "spellings > 1"
    )
    pairs = scored.where(col("similarity") >= threshold).unionByName(
        duplicate_sets.selectExpr("set_id AS a", "set_id AS b", "1D AS similarity")
    )
    return (
        _join_pair_attributes(pairs, name_ngrams, "name")
        .where("a <> b OR name_a < name_b")
        .selectExpr(
            "least(name_a, name_b) AS name_a",
            "greatest(name_a, name_b) AS name_b",
            "similarity",
        )
    )


def _with_ngrams(names: DataFrame) -> DataFrame:
    """Add each normalized name's sorted distinct trigrams (``grams``) and their hash (``set_id``)."""
    normalized = pandas_udf(_normalize_names, StringType())("name")
    trigrams_sql = "transform(sequence(1, length(text) - 2), at -> substr(text, at, 3))"
    return (
        names.withColumn("text", trim(regexp_replace(normalized, " +", " ")))
        .where("length(text) >= 3")
        .selectExpr("name", f"sort_array(array_distinct({trigrams_sql})) AS grams")
        .withColumn("set_id", expr("unhex(md5(array_join(grams, '')))"))
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower()


def _compute_band_keys(ngram_hashes: pd.Series, num_bands: int) -> pd.Series:
    """Compute one LSH bucket key per MinHash band for each set of n-gram hashes."""
    hashes = np.concatenate(ngram_hashes.to_list()).astype(np.uint64)
    offsets = np.cumsum([0, *ngram_hashes.map(len)[:-1]])
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, HASHES_PER_BAND), np.uint64
    )
    keys = np.zeros((num_bands, len(offsets)), np.uint64)
    for key, band in zip(keys, multipliers | np.uint64(1)):
        for multiplier in band:
            key += np.minimum.reduceat(hashes * multiplier, offsets)
    return pd.Series(list(keys.T.astype(np.int64, order="C")))


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets with only one member and add ``bucket_size``."""
    bucket_sizes = key_counts(members, ["bucket"], "bucket_size").where(
        "bucket_size > 1"
    )
    return null_safe_join(members, bucket_sizes, ["bucket"])


def _rebucket_by_rare_ngrams(
    members: DataFrame, ngram_sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each member to one sub-bucket per rare n-gram; similar sets must share at least one."""
    member_sets = null_safe_join(
        ngram_sets, members.select("set_id").distinct(), ["set_id"], "left_semi"
    )
    ngrams = member_sets.selectExpr("set_id", "explode(grams) AS gram")
    prefix_length = f"int(count(*) - ceil(count(*) * {threshold}BD) + 1)"
    prefixes = (
        null_safe_join(ngrams, key_counts(ngrams, ["gram"], "uses"), ["gram"])
        .groupBy("set_id")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(uses, gram))), 1, {prefix_length}) AS rare"
            )
        )
    )
    return (
        null_safe_join(members, prefixes, ["set_id"])
        .selectExpr("set_id", "bucket", "explode(rare.gram) AS gram")
        .selectExpr("set_id", "xxhash64(bucket, gram) AS bucket")
    )


def _generate_candidate_pairs(members: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return pairs of sets ``a`` and ``b`` that share a bucket, salting large buckets to limit skew."""
    num_salts = f"ceil(bucket_size / {rows_per_salt})"
    left = members.selectExpr(
        "set_id AS a", "bucket", f"pmod(xxhash64(set_id), {num_salts}) AS tile"
    )
    all_salts = f"explode(sequence(0, {num_salts} - 1))"
    right = members.selectExpr("set_id AS b", "bucket", f"{all_salts} AS tile")
    return (
        left.join(right, ["bucket", "tile"]).where("a < b").select("a", "b").distinct()
    )


def _join_pair_attributes(
    pairs: DataFrame, ngram_sets: DataFrame, column: str
) -> DataFrame:
    for side in ("a", "b"):
        attributes = ngram_sets.selectExpr(
            f"set_id AS {side}", f"{column} AS {column}_{side}"
        )
        pairs = null_safe_join(pairs, attributes, [side])
    return pairs
