"""Simulate a crash (SIGKILL) between two table commits: ``python -m ... EXPORTS WAREHOUSE``."""

import os
import signal
import sys
import time
from dataclasses import replace

from tallyhouse.catalog import TEXT
from tallyhouse.plans.ingest import ingest
from tallyhouse.plans.journal import LoadJournal
from tallyhouse.plans.load import LoadRun
from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import ParquetTable, Warehouse
from tallyhouse.sources.workbooks import read_workbook_folder
from tallyhouse.spec import LoadSpec

# In "conflict" mode, every load inserts rows with a null key, so duplicate loads are detectable.
FIRST_SPEC = LoadSpec(
    "first", "t.xlsx", {"k": TEXT, "v": TEXT}, mode="conflict", keys=["k"]
)
SECOND_SPEC = replace(FIRST_SPEC, report="second")


def run(spark, exports_dir, warehouse):
    workbooks = read_workbook_folder(spark, exports_dir)
    return ingest(
        workbooks,
        [FIRST_SPEC, SECOND_SPEC],
        warehouse,
        LoadJournal(warehouse),
        LoadRun(run_id="nightly"),
    )


def main(exports_dir, warehouse_dir):
    spark = build_session(
        "local[2]", {"spark.checkpoint.dir": f"{warehouse_dir}-scratch"}
    )
    warehouse = Warehouse(spark, warehouse_dir)
    original_publish = ParquetTable.publish

    def publish_or_crash(table, version):
        if table.path.endswith(SECOND_SPEC.report):
            while warehouse.table(FIRST_SPEC.report).schema() is None:
                time.sleep(0.1)
            os.killpg(os.getpid(), signal.SIGKILL)
        original_publish(table, version)

    ParquetTable.publish = publish_or_crash
    run(spark, exports_dir, warehouse)


if __name__ == "__main__":
    main(*sys.argv[1:])
