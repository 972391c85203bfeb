"""Tests for workbook scanning, using inline XML and synthetic corrupt files."""

import os
from datetime import datetime, timezone

import pytest

from tallyhouse.catalog import STOCK_IN
from tallyhouse.plans.exports import read_workbook_grid
from tallyhouse.sources import xlsx
from tallyhouse.sources.workbooks import (
    MAX_TASK_BYTES,
    read_workbook_folder,
    scan_workbooks,
)
from tests.support.plans import configured, get_executed_plan
from tests.support.rows import assert_same_rows, collect_rows, create_df
from tests.support.xlsx_files import SPREADSHEET_NS, build_workbook, workbook_of


def read_single_cell(cell_xml, **workbook_kwargs):
    rows = list(
        xlsx.read_first_sheet_rows(
            build_workbook(f"<row>{cell_xml}</row>", **workbook_kwargs)
        )
    )
    return (rows[0][2][0], rows[0][1][0]) if rows else None


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (
            '<c t="inlineStr"><is><t xml:space="preserve"> a &amp; b </t></is></c>',
            ("s", " a & b "),
        ),
        (
            '<c t="inlineStr"><is><r><t>Kho </t></r><r><t>Đầu</t></r></is></c>',
            ("s", "Kho Đầu"),
        ),
        (
            '<c t="inlineStr"><is><t>a_x000D__x005F_x000D_</t></is></c>',
            ("s", "a\r_x000D_"),
        ),
        ('<c t="inlineStr"><is><t></t></is></c>', None),
        ('<c t="str"><f>A2</f><v>N/A</v></c>', ("s", "N/A")),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ("<c><f>A2</f></c>", None),
        ('<c t="b"><v>0</v></c>', ("b", "FALSE")),
        ('<c t="d"><v>2024-01-02T03:04:05.6Z</v></c>', ("d", "2024-01-02 03:04:06")),
        ("<c><f>6*2</f><v>12.0</v></c>", ("n", "12")),
        ("<c><v>0.10000000000000001</v></c>", ("n", "0.1")),
        ("<c><v>-1.5E-7</v></c>", ("n", "-0.00000015")),
        ("<c><v>1E+22</v></c>", ("n", "10000000000000000000000")),
        ("<c><v>9007199254740993</v></c>", ("n", "9007199254740992")),
        ("<c><v>007</v></c>", ("n", "7")),
        ('<c s="1"><v>45292.9999999</v></c>', ("d", "2024-01-02 00:00:00")),
        ('<c s="1"><v>59</v></c>', ("d", "1900-02-28 00:00:00")),
        ('<c s="1"><v>61</v></c>', ("d", "1900-03-01 00:00:00")),
        ('<c s="1"><v>1E+9</v></c>', None),
    ],
)
def test_cell_encodings(cell, expected):
    assert read_single_cell(cell) == expected


def test_shared_strings_exclude_phonetic_hints():
    strings = ["<t>unused</t>", "<t>漢字</t><rPh><t>カンジ</t></rPh>"]
    assert read_single_cell('<c t="s"><v>1</v></c>', strings=strings) == ("s", "漢字")


def test_serial_dates_use_workbook_epoch():
    assert read_single_cell('<c s="1"><v>0.5</v></c>', from_1904=True) == (
        "d",
        "1904-01-01 12:00:00",
    )


@pytest.mark.parametrize(
    ("number_format", "kind"),
    [
        *((code, "d") for code in (14, 22, "YYYY", "[$-409]h:mm", r"dd\.mm")),
        *(
            (code, "n")
            for code in (4, "General", '0" days"', "[Red]0", r"0\d", "0.0E+00", "0_m")
        ),
    ],
)
def test_only_date_formatted_numbers_are_parsed_as_dates(number_format, kind):
    assert (
        read_single_cell('<c s="1"><v>100</v></c>', formats=[number_format])[0] == kind
    )


def test_rows_and_cells_without_reference_default_to_next_position():
    content = build_workbook(
        '<row r="3"><c r="B3"><v>1</v></c><c/><c><v>2</v></c><c r="AA3" s="1"/></row>'
        '<row/><row><c r="AA5"><v>3</v></c></row><row><c r="A9"><v>4</v></c></row>'
    )
    rows = [(row_no, cells) for row_no, cells, _ in xlsx.read_first_sheet_rows(content)]
    assert rows == [(3, [None, "1", None, "2"]), (5, [None] * 26 + ["3"]), (9, ["4"])]


def test_parses_namespace_prefixes_and_utf16_encoding():
    sheet_xml = (
        f'<?xml version="1.0" encoding="UTF-16"?><x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>\n'
        "<x:row r='2'> <x:c><x:v>5</x:v></x:c> </x:row></x:sheetData></x:worksheet>"
    )
    content = build_workbook("", sheet=sheet_xml.encode("utf-16"))
    assert list(xlsx.read_first_sheet_rows(content)) == [(2, ["5"], ["n"])]


@pytest.mark.parametrize(
    "row_tag", ['<row r="{}">', "<row>", '<!-- <row r="1"> --><row r="{}">']
)
def test_large_sheet_splits_contain_each_row_exactly_once(row_tag):
    cells = "<c><v>{}</v></c>" + "<c/>" * 30
    row_numbers = range(1, 4 * xlsx.STRIPE_ROWS)
    content = build_workbook(
        "".join(f"{row_tag.format(n)}{cells.format(n)}</row>" for n in row_numbers)
    )

    splits = [list(xlsx.read_first_sheet_rows(content, split, 3)) for split in range(3)]

    assert all(splits)
    rows = sorted(row for split in splits for row in split)
    assert rows == [(n, [str(n)], ["n"]) for n in row_numbers]


def test_large_workbook_is_decoded_by_multiple_tasks(spark):
    row_count = 4 * xlsx.STRIPE_ROWS
    files_df = create_df(
        spark, path=["large"], content=[workbook_of([[n] for n in range(row_count)])]
    )
    grid_df = scan_workbooks(files_df, task_bytes=1).filter("row_no > 0")
    rows = collect_rows(grid_df.selectExpr("row_no", "spark_partition_id() AS task"))
    assert sorted(row["row_no"] for row in rows) == list(range(1, row_count + 1))
    assert len({row["task"] for row in rows}) > 1


@pytest.mark.parametrize(
    "task_bytes", [None, MAX_TASK_BYTES], ids=["small input", "large input"]
)
def test_every_file_is_marked_readable_or_unreadable(spark, task_bytes):
    contents = {
        "good": workbook_of([["a"]]),
        "empty": build_workbook(""),
        "zero bytes": b"",
        "cut off": workbook_of([["a"]])[:-30],
        "broken late": build_workbook("<row><c><v>1</v></c></row>" * 20_000 + "<row>"),
        "missing string": build_workbook('<row><c t="s"><v>4</v></c></row>'),
    }
    files_df = create_df(spark, path=list(contents), content=list(contents.values()))
    grid_df = scan_workbooks(files_df, task_bytes)
    readable_paths = ("good", "empty")
    expected = [
        {"path": path, "cells": [] if path in readable_paths else None}
        for path in contents
    ]
    marker_rows = collect_rows(grid_df.filter("row_no = 0").select("path", "cells"))
    assert sorted(marker_rows, key=str) == sorted(expected, key=str)


def test_large_input_shuffles_only_oversized_files(spark, sample_dir):
    files_df = spark.read.parquet(f"{sample_dir}/workbooks.parquet").select(
        "path", "content"
    )
    plan = get_executed_plan(scan_workbooks(files_df, MAX_TASK_BYTES))
    assert "Exchange" not in plan and "Sort" not in plan


def test_files_of_other_reports_are_never_opened(spark, tmp_path):
    for name in ("stock_in.xlsx", "stock_out.xlsx", "stray.iso"):
        (tmp_path / name).write_bytes(b"x" if name == "stock_in.xlsx" else b"too long")
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        grid_df = read_workbook_grid(
            read_workbook_folder(spark, str(tmp_path)), [STOCK_IN]
        )
        assert [row["sheet_id"]["path"] for row in collect_rows(grid_df)] == [
            "stock_in.xlsx"
        ]


def test_read_workbook_folder_matches_workbooks_table_format(spark, tmp_path):
    root = tmp_path / "my exports"
    modified_at = datetime(2024, 3, 10, 2, 30)
    files = [
        ("stock_in.xlsx", "raw", 0, b"a"),
        ("raw/book_12/stock in+%.xlsx", "raw", 12, b"b"),
        ("download/book_3/no bytes+%.xlsx", "download", 3, b""),
        ("_export.xlsx", "raw", 0, b"c"),
        ("raw/_branch/book_4/deep/.er/stock_in.xlsx", "raw", 4, b"d"),
        ("_day=1/stock_in.xlsx", "raw", 0, b"e"),
    ]
    for path, _, _, content in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))
    expected = [
        {
            "path": path,
            "area": area,
            "book_id": book_id,
            "file_name": path.split("/")[-1],
            "modified_at": modified_at,
            "content": content,
        }
        for path, area, book_id, content in files
    ]
    assert_same_rows(read_workbook_folder(spark, str(root)), expected)
