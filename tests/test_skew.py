"""Tests for data skew, with one hot key in a third of all rows and automatic broadcast disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.catalog import INTEGER, TEXT
from tallyhouse.operators import merge, sheets
from tallyhouse.operators.ordered import as_of_join, with_running_aggregate, with_rank
from tallyhouse.spec import LoadSpec
from tests.support.plans import configured, get_executed_plan
from tests.support.rows import assert_same_rows, collect_rows

ROW_COUNT = 30_000
SPEC = LoadSpec("t", "t.xlsx", {"k": INTEGER, "v": TEXT}, footer_rows=1, keys=["k"])


@pytest.fixture
def skewed(spark):
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(spark, scaled_down_conf):
        yield spark.range(0, ROW_COUNT, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS k",
            "md5(string(id)) AS v",
            "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS run_at",
            "1L AS sheet_id",
            "id AS row_no",
        )


def test_overwrite_uses_skew_join_for_hot_stored_key(skewed):
    updates_df = merge.get_latest_per_key(skewed, ["k"]).select("k", "v")
    assert "skew=true" in get_executed_plan(
        merge.overwrite_matched_rows(skewed, updates_df, ["k"])
    )


def test_upsert_lookup_uses_skew_join_for_hot_batch_key(skewed):
    changes_df = merge.upsert_changes(skewed, skewed.filter("k % 2 = 0"), SPEC, "NULL")
    assert get_executed_plan(changes_df).count("skew=true") == 2


def test_upsert_scans_large_batch_and_table_once_each(skewed):
    changes_df = merge.upsert_changes(skewed, skewed.filter("k % 2 = 0"), SPEC, "NULL")
    assert get_executed_plan(changes_df).count("Range (") == 2


def test_small_batch_is_broadcast_to_filter_table_before_shuffle(spark):
    batch_df, stored_df = (
        spark.range(size).selectExpr("id % 9999 AS k") for size in (3, ROW_COUNT)
    )
    matches_df = merge.count_stored_matches(batch_df, stored_df, ["k"])
    assert "BroadcastHashJoin" in get_executed_plan(matches_df)
    assert matches_df.count() == 3


def test_dry_run_uses_skew_join_for_hot_batch_key(skewed):
    assert "skew=true" in get_executed_plan(
        merge.with_upsert_actions(skewed, skewed, ["k"])
    )


def test_footer_removal_uses_skew_join_for_large_sheet(skewed):
    grid_df = skewed.selectExpr(
        "k AS sheet_id",
        "date(run_at) AS run_at",
        "'t' AS report",
        "row_no + 1 AS row_no",
        "array('1', v) AS cells",
    )
    data_df = sheets.data_rows(grid_df, sheets.validate_sheets(grid_df, [SPEC]), [SPEC])
    assert "skew=true" in get_executed_plan(data_df)
    assert data_df.count() == ROW_COUNT // 3 - 1


def test_running_sum_distributes_hot_key_across_partitions(skewed):
    running_sum_df = with_running_aggregate(
        skewed, ["k"], "row_no", "row_no div 500", "sum", "1"
    )
    rows = collect_rows(running_sum_df.withColumn("task", spark_partition_id()))
    hot_key_rows = [row for row in rows if row["k"] == 0]
    assert all(row["running"] == row["row_no"] // 3 + 1 for row in hot_key_rows)
    assert (
        max(Counter(row["task"] for row in hot_key_rows).values())
        < len(hot_key_rows) / 4
    )


def test_as_of_join_forward_fills_across_empty_buckets(skewed):
    history_df = skewed.filter("row_no % 9000 = 300")
    joined_df = as_of_join(
        skewed, history_df, ["k"], "run_at", "row_no", span="1 MINUTE"
    )
    expected = [
        {
            "row_no": n,
            "found": n - (n - 300) % 9000 if n % 3 == 0 and n >= 300 else None,
        }
        for n in range(ROW_COUNT)
    ]
    assert_same_rows(joined_df.selectExpr("row_no", "latest.row_no AS found"), expected)


def test_with_rank_matches_rank_window_function(skewed):
    amounts_df = skewed.selectExpr(
        "nullif(k % 3, 1) AS k",
        "CAST(hash(v) % 300 * pow(10, row_no % 9 - 3) AS DECIMAL(30, 4)) AS x",
    )
    expected_df = amounts_df.selectExpr(
        "*", "rank() OVER (PARTITION BY k ORDER BY x DESC) AS place"
    )
    assert_same_rows(
        with_rank(amounts_df, ["k"], "x", "place"), collect_rows(expected_df)
    )
