"""Test the pipeline end to end, and every job on empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_prose,
)
from tests.support.rows import collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(19)
    footer = generate_prose(rng, 1)
    texts = [f"{generate_prose(rng)}\n{footer}" for _ in range(60)]
    # Add two exact duplicates, a third with different line breaks, and synthetic low-quality text.
    texts += [texts[0], texts[2], texts[1].partition("\n")[0].replace(". ", ".\n")]
    texts += [generate_prose(rng).upper().replace(" ", "!!! ") for _ in range(7)]
    docs_df = create_documents_df(
        spark, texts, range(100, 170), source=["s0", "s1"] * 35
    )
    docs_df = docs_df.unionByName(
        create_edge_case_documents_df(spark), allowMissingColumns=True
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, results = docs_df.dtypes, []

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(collect_rows(docs_df))

    filtered, line_deduped, doc_deduped, mixed, _ = (
        Counter(r["doc_id"] for r in rows) for rows in results
    )
    assert set(filtered) - {7} == {None, 5, 6, *range(100, 163)}
    assert line_deduped == filtered
    assert sorted(row["doc_id"] for row in results[1] if not row["text"]) == [160, 161]
    assert [row["doc_id"] for row in results[1] if footer in row["text"]] == [100]
    assert all(row["n_chars"] == len(row["text"]) for row in results[1])
    assert line_deduped - doc_deduped == {161: 1, 162: 1, 5: 1}
    assert set(mixed) < set(doc_deduped) and max(mixed.values()) > 1
    assert Counter(row["doc_id"] for row in results[4] if row["piece"] == 0) == mixed


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        queries.line_dedup,
        queries.html_extraction,
        queries.exact_dedup,
        queries.best_fit_packing,
        queries.license_scan,
        queries.toxicity,
        queries.quality_classifier,
        queries.embedding_near_dedup,
        queries.simhash_near_dedup,
        queries.source_mixing,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
