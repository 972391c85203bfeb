"""The command line, from a folder of workbook files to tables."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.jobs.downloads.staging import stage_files
from tallyhouse.jobs.loads.tables import load_dim_storage_group
from tallyhouse.spec import LoadSpec
from tests.support.rows import collect_column
from tests.support.xlsx_files import workbook_of

OWN_REPORTS = [
    LoadSpec("storages", "storage_group.xlsx", ["name"], header_rows=1, keys=["name"])
]


@pytest.fixture
def exports(spark, tmp_path):
    """A data folder with one raw workbook, a newer download of it, and one API request."""
    folder = tmp_path / "data"
    for path, group in (
        ("raw/book_1/storage_group.xlsx", "old"),
        ("download/x.xlsx", "new"),
    ):
        file = folder / "workbooks" / path
        file.parent.mkdir(parents=True)
        file.write_bytes(workbook_of([["Storage", "Group"], ["Kho 1", group]]))
    entry = {
        "seq": 1,
        "book_id": 1,
        "rename_to": "storage_group.xlsx",
        "src_path": path,
    }
    event = {
        "event_id": 1,
        "kind": "request",
        "ts": datetime(2024, 1, 1),
        "url": "/api/a",
    }
    for name, row in (("downloads", entry), ("http_events", event)):
        pq.write_table(pa.Table.from_pylist([row]), folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("mode", "groups", "logged"),
    [
        ("everything", ["new"], 1),
        ("ingest-only", ["old"], 0),
        ("capture-only", None, 1),
    ],
)
def test_modes(exports, warehouse, tmp_path, mode, groups, logged):
    for _ in range(2):
        assert (
            cli.main([str(exports), warehouse.path, "--mode", mode, "--run-id", "once"])
            == 0
        )

    table = warehouse.table("dim_storage_group")
    assert (
        table.schema() and collect_column(table.read(), "storage_group_name")
    ) == groups
    logs = tmp_path.glob("warehouse/capture/logs/*/log=requests/part-*")
    assert sum(len(log.read_text().splitlines()) for log in logs) == logged


def test_own_reports_are_named_on_the_command_line(exports, warehouse):
    assert (
        cli.main([str(exports), warehouse.path, "--reports", f"{__name__}:OWN_REPORTS"])
        == 0
    )
    assert collect_column(warehouse.table("storages").read(), "name") == ["Kho 1"]
    assert warehouse.table("dim_storage_group").schema() is None


def test_a_later_load_reads_the_staged_files(spark, exports, warehouse):
    stage_files(spark, str(exports), warehouse.path)
    groups = load_dim_storage_group(spark, str(exports), output_dir=warehouse.path)
    assert collect_column(groups, "storage_group_name") == ["new"]


def test_a_failed_load_shows_in_the_exit_status(exports, warehouse):
    (exports / "workbooks" / "stock_out.xlsx").write_bytes(b"")
    assert (
        cli.main([str(exports), warehouse.path, "--mode", "ingest-only"])
        == cli.EXIT_LOAD_FAILED
    )
    assert warehouse.table("dim_storage_group").count() == 1


def test_an_unreachable_database_ends_the_run(exports, warehouse, tmp_path):
    arguments = [
        str(exports),
        warehouse.path,
        "--database-url",
        f"jdbc:derby:{tmp_path}/absent",
    ]
    assert cli.main(arguments) == cli.EXIT_RUN_ERROR
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("folder", ["mistyped", "."])
def test_a_wrong_data_folder_leaves_no_empty_tables_behind(warehouse, tmp_path, folder):
    assert cli.main([str(tmp_path / folder), warehouse.path]) == cli.EXIT_RUN_ERROR
    assert not (tmp_path / "warehouse").exists()


def test_a_password_in_the_url_is_not_logged(exports, warehouse, caplog):
    # The password is made up for the test.
    url = "jdbc:postgresql://localhost:1/db?password=made-up"
    assert (
        cli.main([str(exports), warehouse.path, "--database-url", url])
        == cli.EXIT_RUN_ERROR
    )
    assert "cannot reach" in caplog.text and "made-up" not in caplog.text
