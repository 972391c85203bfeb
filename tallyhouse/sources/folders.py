"""Recursively read all files in a directory, including those that Spark's file reader skips."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_micros,
    try_url_decode,
    unix_micros,
)

from tallyhouse.files import Folder
from tallyhouse.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark ignores a path if any component starts with a dot, starts with an underscore (except
# partition directories), or marks an in-progress copy. Hadoop checksum files are not user data.
HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^=/]*(?:/|\z))|\._COPYING_(?:/|\z)"
_CHECKSUM_PATH_PATTERN = r"(?:^|/)\.[^/]*\.crc\z"

_LISTING_SCHEMA = "path string, is_file boolean, size long, micros long"
# Directories down to this depth are distributed across tasks, which then list them recursively.
_PARALLEL_LISTING_DEPTH = 2


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path``, ``modified_at`` and ``content`` of every file under ``folder``.

    Filters on ``path`` are pushed down to the listing, so non-matching files are never opened.
    """
    root = Folder(spark, folder)
    scan_df = _scan(spark, folder)
    files_df = scan_df.select(
        to_relative_path(
            url_decode_path(col("_metadata.file_path")), root.absolute_path()
        ).alias("path"),
        to_utc_timestamp_ntz(col("modificationTime")).alias("modified_at"),
        "content",
    )
    if scan_df.count() == root.file_count():
        return files_df
    return files_df.union(read_empty_and_hidden_files(spark, folder))


def has_hidden_files(spark: SparkSession, folder: str) -> bool:
    return (
        len(_scan(spark, folder)._jdf.inputFiles()) < Folder(spark, folder).file_count()
    )


def read_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """List and read empty and hidden files on executors, using the :func:`read_files` schema."""
    uri = to_arrow_uri(Folder(spark, folder))
    listing_df = spark.sql(
        "SELECT '' AS path, false AS is_file, 0L AS size, 0L AS micros"
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        expanded_df = listing_df.mapInArrow(
            partial(_list_folder_batches, uri, False), _LISTING_SCHEMA
        )
        listing_df = expanded_df.repartition(spark.sparkContext.defaultParallelism)
    path = col("path")
    is_empty_or_hidden = (
        (col("size") == 0) | path.rlike(HIDDEN_PATH_PATTERN)
    ) & ~path.rlike(_CHECKSUM_PATH_PATTERN)
    listing_df = listing_df.mapInArrow(
        partial(_list_folder_batches, uri, True), _LISTING_SCHEMA
    )

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        file_system, root = FileSystem.from_uri(uri)
        contents = []
        for relative_path in paths.to_pylist():
            with file_system.open_input_file(f"{root}/{relative_path}") as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    return materialize(listing_df.filter(col("is_file") & is_empty_or_hidden)).select(
        path,
        to_utc_timestamp_ntz(timestamp_micros("micros")).alias("modified_at"),
        read_content(path).alias("content"),
    )


def _list_folder_batches(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    root = root.rstrip("/")
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for entry in batch.to_pylist():
            if not entry["is_file"]:
                selector = FileSelector(
                    f"{root}/{entry['path']}".rstrip("/"), recursive=recursive
                )
                rows = [
                    {
                        "path": file_info.path[len(root) + 1 :],
                        "is_file": file_info.is_file,
                        "size": file_info.size,
                        # Truncate to milliseconds to match the precision of Spark's file reader.
                        "micros": (file_info.mtime_ns or 0) // 10**6 * 1000,
                    }
                    for file_info in file_system.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def to_arrow_uri(folder: Folder) -> str:
    """Return the folder's URI for ``pyarrow.fs``, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return folder.uri().replace("s3a://", "s3://", 1)


def url_decode_path(path: Column) -> Column:
    """Percent-decode a path, returning it unchanged if the encoding is malformed."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def to_relative_path(uri: Column, root: str) -> Column:
    """Convert a file URI to a path relative to the absolute directory path ``root``."""
    path = regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    return substr(path, lit(len(root) + 2))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
