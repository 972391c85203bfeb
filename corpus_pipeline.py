"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import queries
from tallyhouse.llm.frames import StepMaterializer
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import repeat_documents
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model
from tallyhouse.llm.simhash import drop_simhash_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a weakly supervised classifier, also dropping those with no words."""
    return drop_low_quality(docs, fit_quality_model(docs), queries.MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``.

    No rows are dropped. A document with only duplicate lines is left empty for the next stage
    to remove.
    """
    return dedup_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per SimHash component. Texts with no words form one component."""
    return drop_simhash_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, preserving its id."""
    return repeat_documents(docs, queries.build_mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy, returning one row per token chunk with its sequence position."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``spark.checkpoint.dir`` as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir)
    with StepMaterializer(spark) as materializer:
        for _, stage in upstream_stages:
            docs = materializer.keep(stage(spark, docs, sf_dir))
        return StepMaterializer(spark).keep(final_stage(spark, docs, sf_dir))
