"""Parse workbooks in parallel into one record per sheet row, with cell values as strings."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyhouse.operators.sizing import get_default_parallelism, estimate_input_bytes
from tallyhouse.sources import xlsx
from tallyhouse.sources.folders import read_files

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compressed bytes decoded per task: input size divided by parallelism, clamped to these bounds.
MIN_TASK_BYTES = 512 << 10
MAX_TASK_BYTES = 16 << 20
# Larger workbooks are split across tasks. Each task receives the whole file, so the number of
# splits is capped. A sheet has at most 2**20 rows, or 2**16 per task at this cap.
MAX_SPLITS = 16

_ROWS_PER_BATCH = 4096
_ROW_FIELDS = [
    StructField("row_no", LongType()),
    StructField("cells", ArrayType(StringType())),
    StructField("kinds", ArrayType(StringType())),
]


def scan_workbooks(workbooks_df: DataFrame, task_bytes: int | None = None) -> DataFrame:
    """Decode the first sheet of every workbook in the binary ``content`` column.

    Returns the remaining input columns plus ``row_no``, ``cells`` (string values starting at column
    A, null if empty) and ``kinds`` (``s`` text, ``n`` number, ``d`` date, ``b`` boolean).
    Empty rows are skipped. Each file also emits sentinel rows with ``row_no`` 0, so that it always
    appears in the output. Their ``cells`` is an empty array if the read completed, otherwise null.
    """
    input_bytes = estimate_input_bytes(workbooks_df)
    task_bytes = task_bytes or min(
        max(input_bytes // get_default_parallelism(workbooks_df), MIN_TASK_BYTES),
        MAX_TASK_BYTES,
    )
    files_df = workbooks_df.selectExpr(
        "*",
        f"int(least(nvl(length(content), 0) div {task_bytes} + 1, {MAX_SPLITS})) AS shares",
    )
    split_expr = "explode(sequence(0, shares - 1)) AS share"
    passthrough_fields = [
        field for field in workbooks_df.schema if field.name != "content"
    ]
    if task_bytes < MAX_TASK_BYTES:
        # Repartition small inputs across cores, since decoding costs far more than the shuffle.
        # Sorting clusters files by their leading columns, which lets readers skip Parquet pages.
        num_partitions = min(
            input_bytes // task_bytes + 1, get_default_parallelism(files_df)
        )
        repartitioned_df = files_df.selectExpr("*", split_expr).repartition(
            num_partitions
        )
        splits_df = repartitioned_df.sortWithinPartitions(
            *[field.name for field in passthrough_fields]
        )
    else:
        # For large inputs, decode files in the task that reads them; shuffle only oversized files.
        oversized_df = (
            files_df.filter("shares > 1").selectExpr("*", split_expr).hint("rebalance")
        )
        splits_df = (
            files_df.filter("shares = 1")
            .selectExpr("*", "0 AS share")
            .union(oversized_df)
        )
    return splits_df.mapInArrow(
        _decode_batches, StructType(passthrough_fields + _ROW_FIELDS)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for batch in batches:
        passthrough_batch = batch.drop_columns(["content", "share", "shares"])
        rows = _decode_files(batch)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_indices, row_numbers, cells, kinds = zip(*chunk)
            yield (
                passthrough_batch.take(pa.array(file_indices))
                .append_column("row_no", pa.array(row_numbers, pa.int64()))
                .append_column("cells", pa.array(cells, string_list_type))
                .append_column("kinds", pa.array(kinds, string_list_type))
            )


def _decode_files(batch: pa.RecordBatch) -> Iterator[tuple]:
    for file_index, file_split in enumerate(
        zip(batch["content"], batch["share"], batch["shares"])
    ):
        try:
            for row in xlsx.read_first_sheet_rows(
                *(value.as_py() for value in file_split)
            ):
                yield file_index, *row
        except MemoryError:
            raise
        except Exception:
            # Corrupt files can raise almost any exception from the ZIP, XML or number parsers.
            yield file_index, 0, None, None
        else:
            yield file_index, 0, [], []


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` using the ``workbooks`` table schema.

    ``path`` is relative to ``folder``. Files under ``download/`` have landed but are not yet
    staged; all others are raw. ``book_id`` comes from a ``book_<n>`` directory in the path and
    defaults to 0.
    """
    return read_files(spark, folder).selectExpr(
        "path",
        "if(startswith(path, 'download/'), 'download', 'raw') AS area",
        "nvl(try_cast(regexp_extract(path, '(?:^|/)book_([0-9]+)/') AS BIGINT), 0) AS book_id",
        "substring_index(path, '/', -1) AS file_name",
        "modified_at",
        "content",
    )
