"""Check that approximate jobs stay within their error bounds, compared with exact results."""

import math
import random
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyhouse.jobs.audits import sketches
from tallyhouse.jobs.reports.parties import near_duplicate_customer_names
from tallyhouse.operators.similarity import find_similar_names
from tests.support.rows import collect_rows, create_df, table_rows


@pytest.fixture(params=["job tables", "large sample"])
def folder(request, data_dir, large_sample_dir):
    return data_dir if request.param == "job tables" else large_sample_dir


def test_column_profile(spark, folder):
    profile = collect_rows(sketches.approx_column_profile(spark, folder))
    assert (
        len({(row["table_name"], row["column_name"]) for row in profile})
        == len(profile)
        == 127
    )
    for row in profile:
        values = [
            record[row["column_name"]]
            for record in table_rows(folder, row["table_name"])
        ]
        distinct_count = len(set(values) - {None})
        assert row["row_count"] == len(values)
        assert row["null_count"] == sum(value is None for value in values)
        allowed_error = max(2, 0.05 * distinct_count) if distinct_count else 0
        assert abs(row["approx_distinct"] - distinct_count) <= allowed_error


def test_hot_keys(spark, folder):
    hot_keys = defaultdict(dict)
    for row in collect_rows(sketches.approx_hot_keys(spark, folder)):
        hot_keys[row["table_name"], row["column_name"]][row["value"]] = row[
            "approx_rows"
        ]
    for spec, columns in sketches.JOIN_COLUMNS:
        rows = table_rows(folder, spec.report)
        for column in columns:
            counts = Counter(row[column] for row in rows if row[column] is not None)
            estimates = hot_keys[spec.report, column]
            assert {
                value for value, n in counts.items() if n >= 0.01 * len(rows)
            } <= set(estimates)
            for value, estimate in estimates.items():
                assert (
                    counts[value] >= 0.005 * len(rows) >= abs(estimate - counts[value])
                )


def test_value_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in table_rows(folder, "stock_in"):
        month = row["order_date"] and row["order_date"].date().replace(day=1)
        for column in sketches.PURCHASE_AMOUNT_COLUMNS:
            if row[column] is not None:
                groups[month, column].append(row[column])
    quantiles = collect_rows(sketches.approx_value_quantiles(spark, folder))
    assert len(quantiles) == len(groups) * len(sketches.PERCENTILES)
    for row in quantiles:
        values = sorted(groups[row["month"], row["column_name"]])
        min_rank = bisect_left(values, row["value"]) + 1
        max_rank = bisect_right(values, row["value"])
        tolerance = 0.001 * len(values) + 1
        assert row["n"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percent"] / 100
            <= max_rank + tolerance
        )


def assert_finds_similar_pairs(result_df, names):
    trigrams = {}
    for name in set(names) - {None}:
        normalized = re.sub(
            " +", " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" ")
        if len(normalized) >= 3:
            trigrams[name] = {normalized[i : i + 3] for i in range(len(normalized) - 2)}
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    expected = {pair: score for pair, score in jaccard_scores.items() if score >= 0.8}

    rows = collect_rows(result_df)
    actual = {(row["name_a"], row["name_b"]): row["similarity"] for row in rows}
    missed_scores = [score for pair, score in expected.items() if pair not in actual]
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert (
        len(missed_scores) <= math.ceil(0.05 * len(expected)) and 1 not in missed_scores
    )
    return actual


def test_near_duplicate_customer_names(spark, data_dir):
    names = [row["customer_name"] for row in table_rows(data_dir, "dim_customer")]
    assert_finds_similar_pairs(near_duplicate_customer_names(spark, data_dir), names)


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    rng = random.Random(5)
    suffixes = ["".join(rng.choices("abcdef", k=5)) for _ in range(300)]
    names = [f"Công ty trách nhiệm hữu hạn {suffix}" for suffix in suffixes]
    names += [
        unicodedata.normalize("NFD", names[0]),
        f"  {names[0].upper()} ",
        "ab",
        "AB",
        None,
    ]
    names_df = create_df(spark, name=names)

    unsplit_pairs, split_pairs = (
        assert_finds_similar_pairs(
            find_similar_names(names_df, crowded_above=size), names
        )
        for size in (1000, 8)
    )

    assert len(unsplit_pairs) > 100
    assert split_pairs == unsplit_pairs
