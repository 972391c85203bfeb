"""Tests for load modes and their guarantees, using synthetic workbooks and both sink types."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from tallyhouse.catalog import DECIMAL, INTEGER, TEXT, TIMESTAMP
from tallyhouse.plans.books import ingest_books
from tallyhouse.plans.ingest import ingest, load_workbooks
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.plans.load import LoadRun
from tallyhouse.sinks.database import ConnectionSettings, Database
from tallyhouse.sinks.store import ChangeRejectedError
from tallyhouse.spec import CleanupRules, LoadSpec
from tests.support.rows import collect_rows, create_df
from tests.support.xlsx_files import workbook_of

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 2, 1)
SPEC = LoadSpec("t", "t.xlsx", {"k": TEXT, "v": TEXT}, keys=["k"], stamped=True)
STORED_ROWS = [("A", "a0", T0), ("B", "b0", T0), ("C", "c0", T0), (None, "n0", T0)]
BATCH_RECORDS = [
    ["A", "a1"],
    ["A", None],
    ["B", "b0"],
    ["D", "d1"],
    ["D", "d2"],
    ["C ", "e"],
    [None, "n1"],
]
UPDATED_ROWS = [("A", None, T1), ("B", "b0", T1), *STORED_ROWS[2:], ("C ", "e", None)]


def create_workbooks_df(spark, **sheets):
    """Build one raw workbook row per argument, named after it. Bytes are used as the file content."""
    names = [f"{name}.xlsx" for name in sheets]
    contents = [
        rows if isinstance(rows, bytes) else workbook_of(rows)
        for rows in sheets.values()
    ]
    files_df = create_df(spark, path=names, file_name=names, content=contents)
    return files_df.selectExpr(
        "*",
        "'raw' AS area",
        "0L AS book_id",
        "TIMESTAMP_NTZ '2024-01-31' AS modified_at",
    )


def rows_of(table):
    return sorted((tuple(row.values()) for row in collect_rows(table.read())), key=repr)


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, warehouse):
    if request.param == "parquet":
        return warehouse
    return Database(spark, ConnectionSettings.embedded(spark))


def seed_table(spark, store, rows=STORED_ROWS, name="t"):
    table = store.table(name)
    table.create(SPEC.table_schema)
    table.replace(
        create_df(
            spark, **dict(zip(SPEC.table_schema.names, map(pa.array, zip(*rows))))
        )
    )
    return table


@pytest.mark.parametrize(
    ("mode", "counts", "expected"),
    [
        ("upsert", (3, 4, 1), [*UPDATED_ROWS, ("D", "d1", None), ("D", "d2", None)]),
        ("conflict", (3, 4, 0), [*UPDATED_ROWS, ("D", "d2", T1), (None, "n1", None)]),
        ("truncate", (7, 0, 0), [(*row, None) for row in BATCH_RECORDS]),
    ],
)
def test_load_modes(spark, store, warehouse, mode, counts, expected):
    table = seed_table(spark, store)
    spec = replace(SPEC, mode=mode, profiled=True)

    (result,) = load_workbooks(
        create_workbooks_df(spark, t=BATCH_RECORDS),
        [spec],
        store,
        LoadJournal(warehouse),
        LoadRun(T1),
    )

    assert rows_of(table) == sorted(expected, key=repr)
    assert (result.rows_read, result.inserted, result.updated, result.lost) == (
        7,
        *counts,
    )
    assert result.longest_values == {"k": 2, "v": 2}


def test_failed_and_skipped_loads_leave_tables_unchanged_and_do_not_abort_run(
    spark, warehouse
):
    def failing_hook(df):
        return df.withColumn("v", raise_error("refused by the hook").cast("string"))

    sheets = dict(
        broken=b"<html>",
        narrow=[["A"]],
        repeats=BATCH_RECORDS,
        hook=BATCH_RECORDS,
        good=BATCH_RECORDS,
    )
    overrides = {"repeats": {"mode": "conflict"}, "hook": {"preprocess": failing_hook}}
    names = ["absent", *sheets]
    specs = [
        replace(SPEC, report=n, file_name=f"{n}.xlsx", **overrides.get(n, {}))
        for n in names
    ]
    tables = {
        name: seed_table(spark, warehouse, STORED_ROWS * 2, name) for name in names
    }

    log = ingest(
        create_workbooks_df(spark, **sheets), specs, warehouse, LoadJournal(warehouse)
    )

    log = {row["report"]: row for row in collect_rows(log)}
    assert [log[name]["status"] for name in names] == [
        "skipped",
        *["failed"] * 4,
        "loaded",
    ]
    assert "not unique" in log["repeats"]["error"]
    assert "refused by the hook" in log["hook"]["error"]
    assert all(
        rows_of(tables[name]) == sorted(STORED_ROWS * 2, key=repr)
        for name in names[:-1]
    )
    reasons = dict(
        LoadJournal(warehouse)
        .rejected_sheets.read()
        .select("sheet", "reason")
        .collect()
    )
    assert reasons == {"broken.xlsx": "unreadable", "narrow.xlsx": "narrow"}


def test_single_load_propagates_unexpected_errors(spark, warehouse):
    spec = replace(SPEC, preprocess=lambda df: df.drop("v"))
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        load_workbooks(
            create_workbooks_df(spark, t=BATCH_RECORDS),
            [spec],
            warehouse,
            LoadJournal(warehouse),
            LoadRun(),
        )


def test_run_interrupted_before_logging_resumes_without_reloading(
    spark, store, warehouse, monkeypatch
):
    table = seed_table(spark, store)
    ingest_args = (
        create_workbooks_df(spark, t=BATCH_RECORDS),
        [replace(SPEC, mode="conflict")],
        store,
        LoadJournal(warehouse),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadJournal, "log_results", lambda *_: 1 / 0)
        ingest(*ingest_args, LoadRun(T1, "nightly"))
    rows_before_retry = rows_of(table)

    (log_entry,) = collect_rows(
        ingest(*ingest_args, LoadRun(datetime(2030, 1, 1), "nightly"))
    )

    assert rows_of(table) == rows_before_retry
    assert (log_entry["run_at"], log_entry["status"]) == (T1, "loaded")
    assert (log_entry["inserted"], log_entry["rows_after"]) == (3, 7)


def test_snapshot_with_only_total_rows_empties_table(spark, store, warehouse):
    table = seed_table(spark, store)
    spec = replace(SPEC, mode="truncate", preprocess=CleanupRules(total_column="v"))
    load_workbooks(
        create_workbooks_df(spark, t=[["x", "Tổng cộng"]]),
        [spec],
        store,
        LoadJournal(warehouse),
        LoadRun(),
    )
    assert rows_of(table) == []


def test_untyped_columns_infer_types_on_first_load_then_use_table_schema(
    spark, warehouse
):
    spec = LoadSpec(
        "t", "t.xlsx", ["n o", "price", "phone", "a.t", "ok", "none"], 1, keys=["n o"]
    )
    header = ["title"] * 6
    first_sheet = [header, [1, 2, "0901", T0, True], [2, 2.5, "0902", "N/A", False]]
    second_sheet = [header, ["2", 3, 903, "2024-02-01", None, 7]]

    for sheet in (first_sheet, second_sheet):
        ingest(
            create_workbooks_df(spark, t=sheet),
            [spec],
            warehouse,
            LoadJournal(warehouse),
        )

    table = warehouse.table("t")
    expected_types = [
        "bigint",
        "double",
        "string",
        "timestamp_ntz",
        "boolean",
        "string",
    ]
    assert table.read().dtypes == list(zip(spec.names, expected_types))
    assert rows_of(table) == [
        (1, 2.0, "0901", T0, True, None),
        (2, 3.0, "903", T1, None, "7"),
    ]


def test_reports_can_share_a_file_and_parse_dates_differently(spark, warehouse):
    month_first_spec = LoadSpec("us", "t.xlsx", {"at": TIMESTAMP}, mode="truncate")
    specs = [month_first_spec, replace(month_first_spec, report="vn", day_first=True)]
    ingest(
        create_workbooks_df(spark, t=[["1/2/2024"]]),
        specs,
        warehouse,
        LoadJournal(warehouse),
    )
    assert rows_of(warehouse.table("us")) == [(datetime(2024, 1, 2),)]
    assert rows_of(warehouse.table("vn")) == [(T1,)]


def test_custom_null_tokens_and_date_formats_do_not_affect_other_specs(
    spark, warehouse
):
    default_spec = LoadSpec("usual", "t.xlsx", {"v": TEXT}, mode="truncate")
    columns = {"v": DECIMAL, "at": TIMESTAMP}
    overrides = {"missing_tokens": ["-"], "date_spellings": ["dd.MM.yy"]}
    specs = [
        default_spec,
        replace(default_spec, report="own", columns=columns, **overrides),
    ]
    ingest(
        create_workbooks_df(spark, t=[["-", "01.02.24"], ["-", "-"]]),
        specs,
        warehouse,
        LoadJournal(warehouse),
    )
    assert rows_of(warehouse.table("usual")) == [("-",), ("-",)]
    assert rows_of(warehouse.table("own")) == [(None, T1)]


def test_database_merge_rejects_key_too_long_to_compare(spark):
    database = Database(spark, ConnectionSettings.embedded(spark))
    table = seed_table(spark, database)
    changes_df = create_df(spark, k=["k" * 32_673], v=["v"], _action=["insert"])
    with pytest.raises(ChangeRejectedError, match="32673 characters"):
        table.merge(changes_df, ["k"])
    database.drop_created()
    assert not table.exists()


def test_interrupted_per_book_run_resumes_without_reloading(
    spark, warehouse, monkeypatch
):
    books_df = create_df(spark, book_id=[0, 1])
    ingest_args = (
        create_workbooks_df(spark, t=BATCH_RECORDS),
        books_df,
        [SPEC],
        warehouse,
        LoadRun(T1, "nightly"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadJournal, "log_rows", lambda *_: 1 / 0)
        ingest_books(*ingest_args)

    log_df = ingest_books(*ingest_args).select(
        "book_id", "status", "inserted", "rows_after"
    )

    assert sorted(map(tuple, log_df.collect())) == [
        (0, "loaded", 7, 7),
        (1, "skipped", 0, 0),
    ]


def test_load_time_is_normalized_to_utc():
    assert LoadRun(datetime.fromisoformat("2024-02-01T07:00+07:00")).load_time == T1


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"mode": "merge"}, "unknown mode"),
        ({"preprocess": "stock"}, "unknown preprocess"),
        ({"keys": ()}, "needs key columns"),
        ({"keys": ["id"]}, "not among the columns"),
        ({"preprocess": "stock_out"}, "not among the columns"),
        ({"footer_rows": -1}, "cannot be negative"),
        ({"columns": ["k", "K"]}, "each name once"),
        ({"columns": {"k": DECIMAL, "row_no": INTEGER}}, "reserved"),
        ({"columns": ["k", "_action"]}, "reserved"),
        ({"columns": {"k": "text"}}, "CellType"),
        ({"date_spellings": ["MMM d yyyy"]}, "cannot have 'MMM'"),
        ({"date_spellings": ["HH:mm"]}, "needs a year"),
        ({"missing_tokens": "na"}, "lists of texts"),
    ],
)
def test_invalid_specs_are_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(SPEC, **change)
