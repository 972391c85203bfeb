"""Test exact deduplication for both heavy-hitter and regular digests."""

import random
from collections import Counter

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpus import create_documents_df, create_edge_case_documents_df
from tests.support.rows import assert_same_rows, collect_rows, collect_column, create_df


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).df().to_dict("records")
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("counters", [1, 1000])
def test_result_is_independent_of_sketch_size(spark, counters):
    variants = dict(
        hot=["a b", "a\t\r\n b"], padded=[" a b"], case=["A b"], none=[None, ""]
    )
    groups = ["hot"] * 200 + ["padded", "case", "none", "none", "none"]
    texts = [
        variants[group][i % len(variants[group])] for i, group in enumerate(groups)
    ]
    expected = [
        {"doc_id": i, "group_size": groups.count(group), "keep_id": groups.index(group)}
        for i, group in enumerate(groups)
    ]
    docs_df = create_documents_df(spark, texts)
    assert_same_rows(
        find_exact_duplicates(docs_df, counters=counters).drop("digest"), expected
    )
    deduped_df = drop_exact_duplicates(docs_df, counters=counters)
    assert sorted(collect_column(deduped_df, "doc_id")) == [0, 200, 201, 202]


def test_misra_gries_sketch_is_bounded_and_retains_frequent_items():
    rng = random.Random(4)
    items = [int(rng.paretovariate(0.4)) for _ in range(20_000)]
    sketch = misra_gries((items[i : i + 700] for i in range(0, len(items), 700)), 30)
    assert len(sketch) <= 30
    assert all(
        0 <= n - sketch[item] <= len(items) / 31 for item, n in Counter(items).items()
    )


def test_heavy_hitters_are_verified_against_all_rows(spark):
    digests = [b"hot" if n % 3 == 1 else b"%d" % n for n in range(600)]
    digests_df = create_df(spark, doc_id=range(600), digest=digests).repartition(4)
    assert collect_rows(find_heavy_hitters(digests_df, 3)) == [
        dict(digest=b"hot", keep_id=1, group_size=200)
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_column(deduped_df, "digest")
    ) == {"own"}
    assert Counter(collect_column(deduped_df, "doc_id")) == Counter(
        [1, 3, None, 5, 5, 6, 7]
    )
    assert Counter(collect_column(find_exact_duplicates(docs_df), "group_size")) == {
        2: 4,
        1: 5,
    }
