"""Tests for streaming guarantees beyond the final output, using synthetic events and emails."""

import time
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import STOCK_IN, STOCK_OUT, TEXT
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.spec import LoadSpec
from tallyhouse.streaming import feeds
from tallyhouse.streaming.backfill import Backfill
from tallyhouse.streaming.loads import ingest_landing, reload_snapshots
from tests.support.rows import assert_same_rows, collect_rows, collect_column, create_df
from tests.support.xlsx_files import workbook_of


class StreamSourceDir:
    """The source directory and checkpoint location of a file stream."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.path = base_dir / "inbox"
        self.checkpoint = base_dir / "checkpoint"
        self.path.mkdir()

    def stream(self, table_name):
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(str(self.path))

    def deliver(self, *rows):
        pq.write_table(pa.Table.from_pylist(rows), self.path / ".draft")
        (self.path / ".draft").rename(self.path / f"{time.time_ns()}.parquet")

    def catch_up(self, job):
        job(checkpoint=str(self.checkpoint), every=None).awaitTermination()

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit files to simulate a crash just before it commits."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path)


def response(event_id, day=1):
    return {
        "event_id": event_id,
        "kind": "response",
        "ts": datetime(2024, 1, day),
        "url": "/api/a",
    }


def test_status_counts_ignore_duplicate_events_and_replayed_batches(inbox, warehouse):
    table = warehouse.table("counts")
    job = partial(feeds.count_statuses, inbox.stream("http_events"), table)
    for batch_id, event_ids in enumerate([(1, 1), (1, 2), (2, 3)]):
        inbox.deliver(*map(response, event_ids))
        inbox.catch_up(job)
        if batch_id == 1:
            inbox.forget_commit(batch_id)
            inbox.catch_up(job)
        assert collect_column(
            feeds.open_status_counts_table(table).read(), "responses"
        ) == [batch_id + 1]


def test_status_counts_drop_events_older_than_watermark(inbox, warehouse):
    table = warehouse.table("counts")
    job = partial(
        feeds.count_statuses, inbox.stream("http_events"), table, lateness="2 days"
    )
    for events in ([response(1, day=20)], [response(2, day=1), response(3, day=19)]):
        inbox.deliver(*events)
        inbox.catch_up(job)
    window_starts = collect_column(
        feeds.open_status_counts_table(table).read(), "window_start"
    )
    assert sorted(start.day for start in window_starts) == [19, 20]


def test_replayed_workbook_batch_is_idempotent_and_logged_once(
    spark, inbox, warehouse, monkeypatch, caplog
):
    columns = {"k": TEXT, "v": TEXT}
    spec = LoadSpec("t", "t.xlsx", columns, mode="conflict", keys=["k"], stamped=True)
    journal = LoadJournal(warehouse)
    job = partial(ingest_landing, spark, str(inbox.path), [spec], warehouse, journal)
    content_by_dir = {
        "20240102T000000/a b": workbook_of([["A", "second"]]),
        "20240101T000000": workbook_of([["A", "first"], [None, "keyless"]]),
        "undated": b"",
        "_unseen": b"",
    }
    for subdir, content in content_by_dir.items():
        (inbox.path / subdir).mkdir(parents=True)
        (inbox.path / subdir / "t.xlsx").write_bytes(content)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(LoadJournal, "log_rows", lambda *_: 1 / 0)
        inbox.catch_up(job)
    inbox.catch_up(job)
    inbox.forget_commit(0)
    inbox.catch_up(job)

    expected = [
        {"k": "A", "v": "second", "updated_at": datetime(2024, 1, 2)},
        {"k": None, "v": "keyless", "updated_at": None},
    ]
    assert_same_rows(warehouse.table("t").read(), expected)
    assert collect_column(journal.rejected_sheets.read(), "sheet") == ["undated/t.xlsx"]
    log_df = (
        journal.read()
        .orderBy("run_at")
        .select("reason", "inserted", "updated", "rows_after")
    )
    assert log_df.collect() == [
        ("unreadable", 0, 0, 0),
        (None, 2, 0, 2),
        (None, 0, 1, 2),
    ]
    assert "_unseen/t.xlsx is not loaded" in caplog.text


def test_backfill_stages_arbitrary_paths_inside_source_dir(spark, warehouse):
    paths = [
        "../../t.xlsx",
        "_hidden/.a b+%41*:[1]/t.xlsx",
        "../_sổ/" * 20 + "t.xlsx",
        "no name",
    ]
    workbooks_df = create_df(spark, path=paths).selectExpr(
        "path",
        "'t.xlsx' AS file_name",
        "TIMESTAMP_NTZ '2024-01-01' AS modified_at",
        "X'00' AS content",
    )
    backfill = Backfill(spark)
    journal = LoadJournal(warehouse)
    specs = [LoadSpec("t", "t.xlsx", {"k": TEXT}, keys=["k"])]

    backfill.of_workbooks(workbooks_df)
    backfill.run(ingest_landing, spark, backfill.inbox, specs, warehouse, journal)

    rejected_paths = collect_column(journal.rejected_sheets.read(), "sheet")
    assert sorted(rejected_paths) == sorted([*paths[:-1], "no name/t.xlsx"])


@pytest.mark.parametrize("specs", [[STOCK_OUT], [STOCK_IN, STOCK_IN]])
def test_landing_stream_rejects_unkeyed_or_duplicate_specs(
    spark, inbox, warehouse, specs
):
    with pytest.raises(ValueError, match=specs[0].report):
        ingest_landing(
            spark, str(inbox.path), specs, warehouse, LoadJournal(warehouse), "unused"
        )


def test_snapshot_ignores_late_and_invalid_runs(inbox, warehouse):
    spec = LoadSpec("t", "t.xlsx", {"k": TEXT, "v": TEXT}, mode="truncate")
    journal = LoadJournal(warehouse)
    job = partial(
        reload_snapshots, inbox.stream("sheet_rows"), spec, warehouse, journal
    )
    for day, cells in ((5, ["k", "good"]), (4, ["k", "late"]), (6, ["narrow"])):
        sheet_metadata = {
            "sheet_id": day,
            "run_at": datetime(2024, 1, day),
            "report": "t",
        }
        inbox.deliver(sheet_metadata | {"row_no": 1, "cells": cells})
        inbox.catch_up(job)
        assert collect_column(warehouse.table("t").read(), "v") == ["good"]
    assert collect_column(journal.rejected_sheets.read(), "run_at") == [
        datetime(2024, 1, 6)
    ]
    log_df = journal.read().orderBy("run_at").select("status", "inserted", "rows_after")
    assert log_df.collect() == [("failed", 0, 1), ("loaded", 1, 1), ("failed", 0, 1)]


def test_active_mail_stream_processes_new_messages(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "codes")
    query = feeds.extract_codes(
        inbox.stream("mail_messages"), output_dir, str(inbox.checkpoint)
    )
    try:
        inbox.deliver(
            {"mailbox": "a", "seq": 1, "seen": False, "raw": b"\r\ncode 012345"}
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [row["code"] for row in collect_rows(spark.read.parquet(output_dir))] == [
        "012345"
    ]
