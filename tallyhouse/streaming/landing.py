"""Stream workbooks from a landing directory, and populate a landing directory from a table.

Spark processes each path only once, but exports reuse file names. Each export should therefore land
in a timestamped directory, such as ``20240131T183000.000000/book_7/stock_in.xlsx``. Files outside
such a directory fall back to their modification time. Paths are percent-decoded on read.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    substring_index,
    translate,
    url_encode,
    when,
)

from tallyhouse.files import Folder
from tallyhouse.functions.text import format_iso_timestamp
from tallyhouse.sources.folders import (
    HIDDEN_PATH_PATTERN,
    to_arrow_uri,
    has_hidden_files,
    read_empty_and_hidden_files,
    to_relative_path,
    url_decode_path,
    to_utc_timestamp_ntz,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_DATED_PATH_PATTERN = (
    r"(?s)^(?:.*?/)??(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{6})?)/(.+)"
)
# Characters that form encoding does not percent-encode: spaces, wildcards and hidden-file prefixes.
_EXTRA_ESCAPES = {r"\+": "%20", r"\*": "%2A", r"%2F\.": "%2F%2E", "%2F_": "%2F%5F"}
_MAX_NAME_BYTES = 240
# By default Spark launches one listing task per file in a batch, and one read task per 32 files.
_SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.sql.files.openCostInBytes": "64k",
}


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files under ``folder``. Each micro-batch reads all new files to preserve ordering."""
    reader = (
        _create_small_file_session(spark)
        .readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    # By default Spark silently ignores files more than a week older than the newest one.
    files_df = reader.options(recursiveFileLookup="true", maxFileAge="36500d").load(
        folder
    )
    # A global temp view lets the source keep its config while the query uses the caller's session.
    view_name = f"landed_{uuid.uuid4().hex}"
    files_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, tuned to process many small files per task."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | _SMALL_FILE_SETTINGS).items():
        # Static configs cannot be modified, but are already shared by all sessions.
        with suppress(AnalysisException):
            if session.conf.get(name, None) != value:
                session.conf.set(name, value)
    return session


def read_landed_workbooks(
    batch_df: DataFrame, folder: str, checkpoint: str, batch_id: int
) -> DataFrame:
    """Convert a micro-batch from :func:`read_file_stream` to workbook rows.

    The ``place`` column holds each file's path relative to ``folder``.
    """
    spark = batch_df.sparkSession
    root = Folder(spark, folder).absolute_path()
    files_df = batch_df.select(
        to_relative_path(col("path"), root).alias("place"),
        to_utc_timestamp_ntz(col("modificationTime")).alias("written_at"),
        "content",
    )
    # Spark skips zero-byte files, but the checkpoint lists every file in the batch.
    source_log_df = (
        spark.read.schema("path string, batchId bigint")
        .json(f"{checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}")
        .filter(col("batchId") == batch_id)
        .select(to_relative_path(url_decode_path(col("path")), root).alias("place"))
    )
    zero_byte_files_df = source_log_df.join(files_df, "place", "left_anti").withColumn(
        "content", lit(b"")
    )

    decoded_path = url_decode_path(col("place"))
    has_timestamp = decoded_path.rlike(_DATED_PATH_PATTERN)
    path_timestamp = when(
        has_timestamp,
        regexp_replace(decoded_path, _DATED_PATH_PATTERN, "$1-$2-$3 $4:$5:$6"),
    )
    path = regexp_replace(decoded_path, _DATED_PATH_PATTERN, "$7")
    return files_df.unionByName(zero_byte_files_df, allowMissingColumns=True).select(
        "place",
        path.alias("path"),
        substring_index(path, "/", -1).alias("file_name"),
        coalesce(path_timestamp.try_cast("timestamp_ntz"), "written_at").alias(
            "modified_at"
        ),
        "content",
    )


def find_hidden_workbook(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> str | None:
    """Return the relative path of a file in ``file_names`` that streams skip as hidden, if any."""
    if not has_hidden_files(spark, folder):
        return None
    path = col("path")
    is_hidden_workbook = path.rlike(HIDDEN_PATH_PATTERN) & substring_index(
        path, "/", -1
    ).isin(*file_names)
    return (
        read_empty_and_hidden_files(spark, folder)
        .filter(is_hidden_workbook)
        .agg(F.min(path))
        .first()[0]
    )


def landing_path_column() -> Column:
    """Build a workbook's landing path from its timestamp, path and file name (if not in the path).

    Names are percent-encoded to prevent path traversal and to keep Spark from treating them as
    hidden. Slashes are also encoded unless the name would be too long, because Spark launches a
    task for each directory it lists.
    """
    timestamp = translate(format_iso_timestamp(col("modified_at")), "-:", "")
    file_path_expr = "if(substring_index(path, '/', -1) = file_name, path, concat(path, '/', file_name))"
    encoded_path = url_encode(concat_ws("/", timestamp, expr(file_path_expr)))
    for pattern, replacement in _EXTRA_ESCAPES.items():
        encoded_path = regexp_replace(encoded_path, pattern, replacement)
    nested_path = regexp_replace(encoded_path, "%2F", "/")
    return when(length(encoded_path) <= _MAX_NAME_BYTES, encoded_path).otherwise(
        nested_path
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``place`` path under a new directory, on executors."""
    uri = to_arrow_uri(Folder(files_df.sparkSession, folder))
    written_df = files_df.select("place", "content").mapInArrow(
        partial(_write, uri), "place string"
    )
    written_df.write.format("noop").mode("append").save()


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for relative_path, content in zip(batch["place"].to_pylist(), batch["content"]):
            file_system.create_dir(posixpath.dirname(f"{root}/{relative_path}"))
            with file_system.open_output_stream(
                f"{root}/{relative_path}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["place"])
