"""Tests for late-arriving data, idempotent reruns and injected failures between writes."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import STOCK_IN
from tallyhouse.jobs.loads import merges, replay
from tallyhouse.operators.merge import find_duplicate_keys
from tallyhouse.plans import staging
from tallyhouse.plans.capture import CaptureFolder
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.sinks.summary import SummaryTable
from tallyhouse.sinks.warehouse import TableTransaction
from tallyhouse.sources.tables import read_stored_table, read_table
from tests.support import model
from tests.support.plans import configured
from tests.support.rows import assert_same_rows, collect_rows, collect_column, create_df


def crash(*_):
    raise ZeroDivisionError


@pytest.fixture
def without_a_run(sample_dir, tmp_path):
    """Copy the sample purchases and backlog, omitting the second purchases run.

    Return the directory and the omitted run's timestamp.
    """
    omitted_run_at = sorted(model.read_backlog_runs(sample_dir, STOCK_IN))[1]
    partial_dir = tmp_path / "early"
    partial_dir.mkdir()
    grid = pq.read_table(f"{sample_dir}/sheet_rows.parquet")
    pq.write_table(
        grid.filter(pc.field("run_at") != omitted_run_at),
        partial_dir / "sheet_rows.parquet",
    )
    (partial_dir / "stock_in.parquet").write_bytes(
        Path(sample_dir, "stock_in.parquet").read_bytes()
    )
    return str(partial_dir), omitted_run_at


def test_late_arriving_run_is_applied_in_chronological_order(
    spark, sample_dir, without_a_run, warehouse
):
    expected_table = model.Table.stored(sample_dir, STOCK_IN)
    for run_at, sheets in model.read_backlog_runs(sample_dir, STOCK_IN).items():
        expected_table.load(sheets, STOCK_IN, run_at)

    replay.replay_backlog_upserts(spark, without_a_run[0], warehouse.path)
    for _ in range(2):
        purchases_df = replay.replay_backlog_upserts(spark, sample_dir, warehouse.path)
        assert_same_rows(purchases_df, expected_table.rows)
        assert warehouse.table("stock_in").latest().number == 3


def test_replay_log_is_written_exactly_once(spark, data_dir, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadJournal, "log_rows", crash)
        replay.replay_backlog_log(spark, data_dir, warehouse.path)

    expected_tables, expected_log = model.simulate_backlog_replay(data_dir)
    for _ in range(2):
        assert_same_rows(
            replay.replay_backlog_log(spark, data_dir, warehouse.path), expected_log
        )
    assert LoadJournal(warehouse).read().count() == len(expected_log)
    assert_same_rows(
        warehouse.table("stock_in").read(), expected_tables["stock_in"].rows
    )


def test_conflict_merge_is_atomic(spark, sample_dir, warehouse, monkeypatch):
    stored_df = read_stored_table(spark, sample_dir, STOCK_IN)
    for step in ("merge", "commit"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(TableTransaction, step, crash)
            merges.merge_on_unique_keys(spark, sample_dir, warehouse.path)
        assert warehouse.table("stock_in").latest().number == 1

    merges.merge_on_unique_keys(spark, sample_dir, warehouse.path)

    assert warehouse.table("stock_in").latest().number == 2
    duplicates_df = stored_df.join(
        find_duplicate_keys(stored_df, STOCK_IN.keys), list(STOCK_IN.keys)
    )
    assert warehouse.table("stock_in_set_aside").count() == duplicates_df.count() > 0


def test_restarted_capture_does_not_duplicate_log_lines(
    spark, sample_dir, tmp_path, monkeypatch
):
    capture_folder = CaptureFolder(spark, str(tmp_path))
    events_df = read_table(spark, sample_dir, "http_events")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SummaryTable, "add", crash)
        capture_folder.capture(events_df, "night")
    log_lines = collect_rows(capture_folder.read_logs())

    capture_folder.capture(events_df, "night")

    assert_same_rows(capture_folder.read_logs(), log_lines)
    assert log_lines and capture_folder.bodies.read().count()


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_most_recently_staged_or_replaced_file_is_loaded(spark, warehouse, threshold):
    def create_files_df(raw_day):
        return create_df(
            spark,
            path=["raw/t.xlsx", "raw/u.xlsx", "first", "second"],
            area=["raw", "raw", "download", "download"],
            book_id=[1] * 4,
            file_name=["t.xlsx", "u.xlsx", "first", "second"],
            modified_at=[datetime(2024, 1, day) for day in (raw_day, 1, 5, 2)],
            content=[b"raw", b"other", b"first", b"second"],
        )

    def stage(workbooks_df, *source_paths):
        entries_df = create_df(
            spark, seq=range(len(source_paths)), src_path=pa.array(source_paths)
        )
        entries_df = entries_df.selectExpr(
            "*", "1L AS book_id", "1L AS run_id", "'t.xlsx' AS rename_to"
        )
        staging.stage_workbooks(entries_df, workbooks_df, warehouse)
        return warehouse.table(staging.STAGED_TABLE).latest().number

    def get_contents_to_load(workbooks_df):
        return sorted(
            collect_column(
                staging.get_files_to_load(workbooks_df, warehouse), "content"
            )
        )

    original_df = create_files_df(raw_day=9)
    restored_df = create_files_df(raw_day=3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (stage(original_df, "first"), get_contents_to_load(original_df)) == (
            1,
            [b"first", b"other"],
        )
        assert get_contents_to_load(restored_df) == [b"other", b"raw"]
        assert (stage(restored_df, "first"), get_contents_to_load(restored_df)) == (
            1,
            [b"other", b"raw"],
        )
        assert (
            stage(restored_df, "first", "second"),
            get_contents_to_load(restored_df),
        ) == (2, [b"other", b"second"])
