"""Test the ML models for held-out accuracy, label leakage and handling of edge-case tables."""

import hashlib
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import learning
from tests.support.rows import collect_rows, collect_column, table_rows


def compute_roc_auc(rows):
    scores = pd.DataFrame(rows)
    positives = scores.is_short.sum()
    rank_sum = scores.score.rank()[scores.is_short].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def write_modified_copy(source_dir, table_name, output_dir, get_overrides):
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    rows = [row | get_overrides(row) for row in table.to_pylist()]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), output_dir / f"{table_name}.parquet"
    )
    return str(output_dir)


def test_short_delivery_model_meets_auc_threshold(spark, large_sample_dir, caplog):
    with caplog.at_level("INFO", "tallyhouse"):
        rows = collect_rows(learning.predict_short_delivery(spark, large_sample_dir))
    assert len(rows) >= 1000 and compute_roc_auc(rows) >= 0.7
    assert "area under the ROC curve" in caplog.text


def test_product_group_model_meets_accuracy_threshold(spark, large_sample_dir):
    rows = collect_rows(
        learning.predict_product_group(spark, large_sample_dir).where("split = 'test'")
    )
    assert len(rows) >= 300
    assert sum(
        row["predicted_group"] == row["known_group"] for row in rows
    ) >= 0.8 * len(rows)


def test_report_type_model_meets_accuracy_threshold(spark, large_sample_dir):
    rows = collect_rows(learning.predict_report_type(spark, large_sample_dir))
    assert len(rows) >= 100
    assert sum(row["predicted_report"] == row["report"] for row in rows) >= 0.9 * len(
        rows
    )


def test_short_delivery_model_has_no_label_leakage(spark, sample_dir, tmp_path):
    def mark_undelivered(row):
        is_scored = row["order_date"] and row["order_date"] >= datetime(2023, 10, 1)
        has_outcome = row["delivered_quantity"] is not None
        outcome = {"delivered_quantity": Decimal(0), "order_status": "?"}
        return outcome if is_scored and has_outcome else {}

    before, after = (
        sorted(
            collect_column(learning.predict_short_delivery(spark, input_dir), "score")
        )
        for input_dir in (
            sample_dir,
            write_modified_copy(sample_dir, "stock_in", tmp_path, mark_undelivered),
        )
    )
    assert after == pytest.approx(before)


def test_product_group_model_has_no_label_leakage(spark, sample_dir, tmp_path):
    def relabel_held_out(row):
        digest = hashlib.md5((row["product_code"] or "").encode()).hexdigest()
        return {"product_group": "other"} if digest[0] in "012" else {}

    before, after = (
        dict(
            learning.predict_product_group(spark, input_dir)
            .drop("split", "known_group")
            .collect()
        )
        for input_dir in (
            sample_dir,
            write_modified_copy(sample_dir, "dim_product", tmp_path, relabel_held_out),
        )
    )
    assert after == before


def test_every_eligible_order_line_gets_a_probability(spark, data_dir):
    eligible_rows = [
        row
        for row in table_rows(data_dir, "stock_in")
        if (row["ordered_quantity"] or 0) > 0
        and row["delivered_quantity"] is not None
        and (row["order_date"] or datetime.min) >= datetime(2023, 10, 1)
        and (row["expected_deliver_date"] or datetime.max) < datetime(2024, 1, 1)
    ]
    scores = collect_column(learning.predict_short_delivery(spark, data_dir), "score")
    assert len(scores) == len(eligible_rows) and all(
        0 <= score <= 1 for score in scores
    )


def test_predictions_use_only_known_labels(spark, data_dir):
    groups = {row["product_group"] for row in table_rows(data_dir, "dim_product")} - {
        None
    }
    reports = {row["report"] for row in table_rows(data_dir, "sheet_rows")}
    assert (
        set(
            collect_column(
                learning.predict_product_group(spark, data_dir), "predicted_group"
            )
        )
        <= groups
    )
    assert (
        set(
            collect_column(
                learning.predict_report_type(spark, data_dir), "predicted_report"
            )
        )
        <= reports
    )
