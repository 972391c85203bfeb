"""Tests that a new process resumes a run after the original process is killed."""

import signal
import subprocess
import sys

from tests.support import killed_run
from tests.support.xlsx_files import workbook_of


def test_killed_run_recovers_without_partial_writes_or_duplicate_loads(
    spark, warehouse, tmp_path, pytestconfig
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "t.xlsx").write_bytes(workbook_of([[None, "keyless"]]))
    command = [
        sys.executable,
        "-m",
        killed_run.__name__,
        str(exports_dir),
        warehouse.path,
    ]
    process = subprocess.run(
        command, cwd=pytestconfig.rootpath, start_new_session=True, timeout=300
    )
    uncommitted_table = warehouse.table("second")
    assert process.returncode == -signal.SIGKILL
    assert uncommitted_table.schema() is None and uncommitted_table.obsolete_folders()

    log_df = killed_run.run(spark, str(exports_dir), warehouse)

    results = log_df.select("report", "status", "rows_after").collect()
    assert sorted(results) == [("first", "loaded", 1), ("second", "loaded", 1)]
