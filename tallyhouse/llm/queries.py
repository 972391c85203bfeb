"""Predefined jobs that apply each operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm.embedding_dedup import find_embedding_components
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.licenses import COMMON_NOTICES, find_notices
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import (
    sample_balanced_mix,
    assign_cyclic_weights,
    compute_document_sizes,
)
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality import fit_quality_model, with_quality_score
from tallyhouse.llm.simhash import find_simhash_components
from tallyhouse.llm.style_tree import extract_main_text
from tallyhouse.llm.tokens import tokenize_into_chunks
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.sources.tables import table_path

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIN_COSINE = 0.98
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# DuckDB reference SQL that the tests use to cross-check job results.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and count the lines removed from each document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs, removed_col="n_removed")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_chunks(docs, max_tokens=SEQUENCE_LENGTH, end_id=EOS_TOKEN_ID)
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, max_tokens=SEQUENCE_LENGTH)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license notices found in each document.

    The base columns cover exact matches of the four common licenses. ``labels`` and ``spans``
    cover all notices, including fuzzy matches, and ``score`` is the similarity of the best match.
    """
    phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(phrases)
    )
    similarities = transform(
        "matches", lambda match: 1 - match.edits / length(match.phrase)
    )
    spans = transform(
        "matches", lambda m: format_string("%s:%d-%d", m.label, m.start, m.end)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return find_notices(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, without using manual labels."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scored = with_quality_score(docs, fit_quality_model(docs))
    return scored.select("doc_id", "score", (col("score") >= MIN_QUALITY).alias("kept"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links, component and ``kept`` flag."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    components = find_embedding_components(embeddings, MIN_COSINE, group_col="label")
    return components.withColumn("kept", expr("vec_id <=> component_id"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, near-duplicate component and ``kept`` flag."""
    return find_simhash_components(
        read_corpus_table(spark, data_dir), **SIMHASH_PARAMS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "is_first AS kept",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words each document contributes to the weighted mix."""
    return build_mixing_plan(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def build_mixing_plan(docs: DataFrame) -> DataFrame:
    """Sample a mix the same size as ``docs``, assigning weights to sources round-robin."""
    sizes = compute_document_sizes(docs)
    return sample_balanced_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
