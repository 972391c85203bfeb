"""Compare workbook and mail jobs, which have no SQL equivalent, with row-by-row reference models."""

import email
import json
import re
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse.catalog import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    KEYED_REPORTS,
    REPORTS,
    STOCK_IN,
)
from tallyhouse.functions.values import CellType
from tallyhouse.jobs import mail
from tallyhouse.jobs.audits.books import audit_cross_book_overwrites
from tallyhouse.jobs.common import LOAD_TIME
from tallyhouse.jobs.downloads.outcomes import run_summary
from tallyhouse.jobs.loads import merges, replay, tables
from tallyhouse.jobs.reports.trade import load_then_supplier_spend
from tallyhouse.jobs.sheets import workbooks
from tallyhouse.jobs.streams import loads as streams
from tallyhouse.jobs.streams.feeds import stream_unseen_messages
from tests.support import model
from tests.support.rows import assert_same_rows, table_rows
from tests.support.xlsx_files import read_cells

SPECS_BY_FILE_NAME = {spec.file_name: spec for spec in REPORTS}


def simulate_load(data_dir, spec, files=None, load_time=LOAD_TIME):
    """Simulate loading a report's workbooks and return the table and its run report entry."""
    table_exists = spec.report in {known_spec.report for known_spec in REPORTS}
    table = (
        model.Table.stored(data_dir, spec)
        if table_exists
        else model.Table(spec.names, [])
    )
    sheets = model.read_report_sheets(
        model.read_raw_files(data_dir) if files is None else files, spec
    )
    log = {"report": spec.report, "mode": spec.mode} | table.load(
        sheets, spec, load_time
    )
    return table, {
        name.replace("sheets", "workbooks"): value for name, value in log.items()
    }


def test_xlsx_scan(spark, data_dir, warehouse):
    files = {
        row["path"]: read_cells(row["content"])
        for row in table_rows(data_dir, "workbooks")
    }
    expected = [
        {"path": path, "row_no": row_no, "col_no": col_no, "kind": kind, "value": text}
        for path, cells in files.items()
        for (row_no, col_no), (kind, text) in (cells or {}).items()
    ]
    assert_same_rows(workbooks.xlsx_scan(spark, data_dir, warehouse.path), expected)
    if unreadable := [{"path": path} for path, cells in files.items() if cells is None]:
        assert_same_rows(warehouse.table("unreadable_files").read(), unreadable)


def test_validate_workbooks(spark, data_dir):
    expected = []
    for file in table_rows(data_dir, "workbooks"):
        spec = SPECS_BY_FILE_NAME.get(file["file_name"])
        sheet = model.read_workbook(file["content"], spec)
        expected.append(
            {
                "path": file["path"],
                "report": spec and spec.report,
                "status": sheet.status,
                "last_row": sheet.last_row,
                "width": sheet.width,
                "data_rows": (
                    len(sheet.rows) if sheet.status in ("accepted", "misfit") else None
                ),
            }
        )
    assert_same_rows(workbooks.validate_workbooks(spark, data_dir), expected)


@pytest.mark.parametrize("spec", REPORTS, ids=lambda spec: spec.report)
def test_load_single_report(spark, data_dir, warehouse, spec):
    job = getattr(tables, f"load_{spec.report}")
    table, _ = simulate_load(data_dir, spec)
    assert_same_rows(job(spark, data_dir, output_dir=warehouse.path), table.rows)

    rejected = [
        {"sheet": file["path"], "reason": status}
        for file in model.get_report_files(model.read_raw_files(data_dir), spec)
        if (status := model.read_workbook(file["content"], spec).status) != "accepted"
    ]
    if rejected:
        assert_same_rows(
            warehouse.table("rejected_sheets").read()["sheet", "reason"], rejected
        )


def test_load_with_custom_spec(spark, data_dir):
    spec = tables.SUPPLIERS_BY_CODE
    sheets = model.read_report_sheets(model.read_raw_files(data_dir), spec)
    for sheet in sheets:
        codes = [(row["supplier_code"] or "").strip(" ").upper() for row in sheet.rows]
        sheet.rows = [
            row | {"supplier_code": code}
            for row, code in zip(sheet.rows, codes)
            if code
        ]
    table = model.Table.stored(data_dir, DIM_SUPPLIER)
    table.load(sheets, spec, LOAD_TIME)
    assert_same_rows(tables.load_with_custom_spec(spark, data_dir), table.rows)


def test_load_with_custom_formats(spark, data_dir):
    table, _ = simulate_load(data_dir, tables.PURCHASES_WITH_CUSTOM_FORMATS)
    assert_same_rows(tables.load_with_own_formats(spark, data_dir), table.rows)


def test_infers_column_types_for_sample_customers(spark, sample_dir):
    types = dict(tables.load_with_inferred_types(spark, sample_dir).dtypes)
    assert (types["index"], types["customer_code"], types["phone_number"]) == (
        "bigint",
        "string",
        "string",
    )


def test_load_with_inferred_types(spark, data_dir):
    result_df = tables.load_with_inferred_types(spark, data_dir)

    types = {field.name: CellType.holding(field.dataType) for field in result_df.schema}
    spec = replace(DIM_CUSTOMER, columns=types, stamped=False)
    sheets = model.read_report_sheets(model.read_raw_files(data_dir), spec)
    assert "misfit" not in {sheet.status for sheet in sheets}
    table = model.Table(spec.names, [])
    table.load(sheets, spec, LOAD_TIME)
    assert_same_rows(result_df, table.rows)


def test_cross_book_overwrite_audit(spark, data_dir):
    expected = []
    for spec in KEYED_REPORTS:
        versions, latest_books = defaultdict(dict), {}
        for file in model.get_report_files(model.read_raw_files(data_dir), spec):
            sheet = model.read_workbook(file["content"], spec)
            for row in sheet.rows if sheet.status == "accepted" else ():
                key = tuple(row[name] for name in spec.keys)
                versions[key][file["book_id"]], latest_books[key] = (
                    tuple(row.values()),
                    file["book_id"],
                )
        expected += [
            {
                "report": spec.report,
                "key": json.dumps(
                    list(map(str, key)), ensure_ascii=False, separators=",:"
                ),
                "books": len(by_book),
                "winning_book": latest_books[key],
            }
            for key, by_book in versions.items()
            if None not in key and len(set(by_book.values())) > 1
        ]
    assert_same_rows(audit_cross_book_overwrites(spark, data_dir), expected)


def test_load_same_exports_twice(spark, data_dir):
    table, first_log = simulate_load(data_dir, STOCK_IN)
    sheets = model.read_report_sheets(model.read_raw_files(data_dir), STOCK_IN)
    second_log = table.load(sheets, STOCK_IN, LOAD_TIME + timedelta(days=1))
    assert second_log["rows_after"] == first_log["rows_after"]
    assert_same_rows(tables.load_same_exports_twice(spark, data_dir), table.rows)


def test_stream_landing_ingest_and_load_log(spark, data_dir, warehouse, monkeypatch):
    result_df = streams.stream_landing_ingest(spark, data_dir, warehouse.path)

    rejected, expected = [], []
    for spec in KEYED_REPORTS:
        table = model.Table.stored(data_dir, spec)
        for file in model.get_report_files(model.read_raw_files(data_dir), spec):
            sheet = model.read_workbook(file["content"], spec)
            log = table.load([sheet], spec, file["modified_at"])
            reason = "duplicate_key" if log["status"] == "failed" else None
            if log.pop("sheets") == log.pop("rejected"):
                reason = sheet.status
                rejected.append({"sheet": file["path"], "reason": reason})
            load = {
                "path": file["path"],
                "report": spec.report,
                "load_time": file["modified_at"],
            }
            expected.append(load | {"status": log["status"], "reason": reason} | log)
        written_df = (
            result_df if spec is STOCK_IN else warehouse.table(spec.report).read()
        )
        assert_same_rows(written_df, table.rows)
    if rejected:
        assert_same_rows(
            warehouse.table("rejected_sheets").read()["sheet", "reason"], rejected
        )
    monkeypatch.setattr(streams, "_load_as_landed", lambda *_: warehouse)
    assert_same_rows(streams.stream_load_log(spark, data_dir), expected)


def test_replay_backlog_log(spark, data_dir, warehouse):
    replayed_tables, expected = model.simulate_backlog_replay(data_dir)
    assert_same_rows(
        replay.replay_backlog_log(spark, data_dir, warehouse.path), expected
    )
    for name, table in replayed_tables.items():
        assert_same_rows(warehouse.table(name).read(), table.rows)


def read_backlog_sheets(data_dir, spec):
    return [
        sheet
        for run in model.read_backlog_runs(data_dir, spec).values()
        for sheet in run
    ]


def test_upsert_sets_updated_at(spark, data_dir):
    table = model.Table.stored(data_dir, DIM_SUPPLIER)
    table.load(read_backlog_sheets(data_dir, DIM_SUPPLIER), DIM_SUPPLIER, LOAD_TIME)
    expected = [row for row in table.rows if row["updated_at"] == LOAD_TIME]
    assert_same_rows(merges.upsert_and_get_updated_rows(spark, data_dir), expected)


def test_load_and_report_supplier_spend(spark, data_dir):
    supplier_names = defaultdict(list)
    monthly_purchases = defaultdict(list)
    for row in simulate_load(data_dir, DIM_SUPPLIER)[0].rows:
        if row["supplier_code"] is not None and row["supplier_name"] is not None:
            supplier_names[row["supplier_code"]].append(row["supplier_name"])
    for row in simulate_load(data_dir, STOCK_IN)[0].rows:
        month = row["order_date"] and row["order_date"].date().replace(day=1)
        monthly_purchases[row["supplier_code"], month].append(row)
    expected = [
        {
            "supplier_code": code,
            "month": month,
            "supplier_name": min(supplier_names[code], default=None),
            "lines": len(rows),
            "orders": len({row["order_id"] for row in rows} - {None}),
            "stamped": sum(row["updated_at"] == LOAD_TIME for row in rows),
            "purchase_value": sum(row["purchase_value"] or Decimal() for row in rows),
        }
        for (code, month), rows in monthly_purchases.items()
    ]
    assert_same_rows(load_then_supplier_spend(spark, data_dir), expected)


def test_run_summary(spark, data_dir):
    contents = {
        file["path"]: file["content"] for file in table_rows(data_dir, "workbooks")
    }
    entries_by_run = defaultdict(list)
    for entry in sorted(
        table_rows(data_dir, "downloads"), key=lambda entry: entry["seq"]
    ):
        entries_by_run[entry["run_id"]].append(entry)
    expected = []
    for run_id, entries in entries_by_run.items():
        landed = {
            (e["book_id"], model.get_staged_file_name(e)): e["src_path"]
            for e in entries
            if e["src_path"]
        }
        staged = [
            (name, path) for (_, name), path in landed.items() if path in contents
        ]
        statuses = [
            f"{spec.report}:{model.read_workbook(contents[path], spec).status}"
            for name, path in staged
            if (spec := SPECS_BY_FILE_NAME.get(name))
        ]
        failures = sorted(
            status for status in statuses if not status.endswith(":accepted")
        )
        expected.append(
            {
                "run_id": run_id,
                "entries": len(entries),
                "files_landed": len(landed),
                "files_staged": len(staged),
                "failures": len(failures),
                "failed_reports": ",".join(failures),
            }
        )
    assert_same_rows(run_summary(spark, data_dir), expected)


def read_decoded_mail(data_dir, *columns, unseen_only=False):
    messages = []
    for row in sorted(
        table_rows(data_dir, "mail_messages"), key=lambda row: row["seq"]
    ):
        message = email.message_from_bytes(row["raw"])
        text = "".join(
            part.get_payload(decode=True).decode(errors="ignore")
            for part in message.walk()
            if not message.is_multipart() or part.get_content_type() == "text/plain"
        )
        codes = [
            word
            for word in re.findall(r"\w+", text)
            if len(word) == 6 and word.isdecimal()
        ]
        decoded = row | {"text": text, "code": codes[0] if codes else None}
        if not (unseen_only and row["seen"]):
            messages.append(
                {name: decoded[name] for name in ("mailbox", "seq", *columns)}
            )
    return messages


def test_mime_plain_text(spark, data_dir):
    assert_same_rows(
        mail.mime_plain_text(spark, data_dir),
        read_decoded_mail(data_dir, "text", "code"),
    )


def test_extract_six_digit_code(spark, data_dir):
    expected = read_decoded_mail(data_dir, "received_at", "seen", "code")
    assert_same_rows(mail.extract_six_digit_code(spark, data_dir), expected)


def test_stream_unseen_messages(spark, data_dir):
    expected = read_decoded_mail(data_dir, "received_at", "code", unseen_only=True)
    assert_same_rows(stream_unseen_messages(spark, data_dir), expected)


def test_first_matching_message(spark, data_dir):
    mailbox_states = {}
    for message in read_decoded_mail(data_dir, "seen", "code"):
        mailbox = message["mailbox"]
        initial_state = {
            "mailbox": mailbox,
            "seq": None,
            "code": None,
            "messages_read": 0,
        }
        state = mailbox_states.setdefault(mailbox, initial_state)
        if not message["seen"] and state["code"] is None:
            state["messages_read"] += 1
            if message["code"]:
                state.update(seq=message["seq"], code=message["code"])
    assert_same_rows(
        mail.first_matching_message(spark, data_dir), list(mailbox_states.values())
    )
