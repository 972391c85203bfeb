"""Staging: assign landed downloads the file names that the loads expect.

Staged files are stored as rows of one table with the columns of ``workbooks``, not as copies in a
directory. This makes staging atomic and avoids reading millions of small files during loads.
"""

from __future__ import annotations

import logging
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.text import staged_file_name
from tallyhouse.operators.joins import (
    lookup_join,
    null_safe_join,
    prefilter_by_keys,
    anti_join,
)
from tallyhouse.operators.merge import ACTION, get_latest_per_key
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.sinks.warehouse import ParquetTable, Warehouse
from tallyhouse.threads import run_in_parallel

logger = logging.getLogger(__name__)

STAGED_TABLE = "staged_workbooks"

# These keys identify a location in the load directories, which holds at most one file.
TARGET_KEYS = ("book_id", "staged_name")
LOCATION_KEYS = ("book_id", "file_name")


def get_landed_entries(downloads: DataFrame) -> DataFrame:
    """Return the download entries that produced a file, each with its ``staged_name``."""
    staged_name = staged_file_name(col("rename_to"), col("src_path")).alias(
        "staged_name"
    )
    return downloads.filter("src_path <> ''").select(
        "book_id", staged_name, "seq", "run_id", "src_path"
    )


def with_file_exists(entries: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Add a ``file_exists`` flag for whether ``src_path`` still exists, without reading content."""
    file_listing = workbooks.selectExpr("path AS src_path", "true AS file_exists")
    joined_df = lookup_join(entries, file_listing, ["src_path"])
    return joined_df.withColumn("file_exists", expr("file_exists IS NOT NULL"))


def get_usable_entries(downloads: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the entries from :func:`get_landed_entries` whose file still exists."""
    file_listing = workbooks.selectExpr("path AS src_path")
    return null_safe_join(
        get_landed_entries(downloads), file_listing, ["src_path"], "left_semi"
    )


def get_latest_per_target(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest ``seq`` for each book and staged name."""
    return get_latest_per_key(entries, TARGET_KEYS, ["seq"])


def stage_workbooks(
    downloads: DataFrame, workbooks: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the latest existing file for each target to ``staged_workbooks`` and return that table.

    A staged file keeps the ``path`` and ``modified_at`` of its source and the ``seq`` of its entry.
    It also records which raw files it ``replaced``. Targets whose entry and source are unchanged
    since the last staging are skipped. Entries with no file are written to ``missing_downloads``.
    """
    staged = warehouse.table(STAGED_TABLE)
    missing_table = warehouse.table("missing_downloads")
    with ScratchDir(warehouse.spark) as scratch:
        file_listing = workbooks.selectExpr(
            "path AS src_path", "modified_at", "true AS file_exists"
        )
        entries, metrics = scratch.keep_measured(
            lookup_join(get_landed_entries(downloads), file_listing, ["src_path"]),
            gone="count_if(file_exists IS NULL)",
        )
        candidates = get_latest_per_target(entries.filter("file_exists")).selectExpr(
            "src_path AS path",
            "book_id",
            "staged_name AS file_name",
            "modified_at",
            "seq",
        )
        missing_df = entries.filter("file_exists IS NULL").drop(
            "file_exists", "modified_at"
        )
        tasks = [
            partial(_stage_new_files, candidates, workbooks, staged, scratch),
            partial(missing_table.replace, missing_df),
        ]
        run_in_parallel(warehouse.spark, call, tasks)
    if metrics["gone"]:
        logger.warning(
            "%d downloads have no file, listed in %s",
            metrics["gone"],
            missing_table.path,
        )
    return staged.read()


def _stage_new_files(
    candidates: DataFrame,
    workbooks: DataFrame,
    staged: ParquetTable,
    scratch: ScratchDir,
) -> None:
    """Upsert the ``candidates`` that are not staged yet. File content is joined last."""
    is_initial_load = staged.schema() is None
    if not is_initial_load:
        existing_df = staged.read().select(*candidates.columns)
        candidates = null_safe_join(
            candidates, existing_df, candidates.columns, "left_anti"
        )
        candidates = lookup_join(
            candidates,
            existing_df.selectExpr(*LOCATION_KEYS, f"'update' AS {ACTION}"),
            LOCATION_KEYS,
        )
        candidates = candidates.fillna("insert", ACTION)
    raw_file_hashes = _hash_raw_files_by_location(workbooks).withColumnRenamed(
        "occupants", "replaced"
    )
    pending_df, metrics = scratch.keep_measured(
        lookup_join(candidates, raw_file_hashes, LOCATION_KEYS), files="count(*)"
    )
    files = with_content(pending_df, workbooks).withColumn("area", lit("raw"))
    if is_initial_load:
        staged.replace(files)
    elif metrics["files"]:
        staged.merge(scratch.keep(files), LOCATION_KEYS)
    logger.info("%d files staged", metrics["files"])


def with_content(files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Add the ``content`` for each ``path`` without shuffling the content of other workbooks."""
    return null_safe_join(
        files,
        prefilter_by_keys(workbooks.select("path", "content"), files, ["path"]),
        ["path"],
    )


def _hash_raw_files_by_location(workbooks: DataFrame) -> DataFrame:
    """Hash the paths and modification times of the raw files at each location."""
    hash_expr = expr("bit_xor(xxhash64(path, modified_at)) AS occupants")
    return workbooks.filter("area = 'raw'").groupBy(*LOCATION_KEYS).agg(hash_expr)


def get_files_to_load(workbooks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the most recently added file at each load location. Staged files have a ``seq``.

    A staged file takes precedence over the raw files it replaced. If any other raw file appears
    at its location, such as a manual upload, the staged file is no longer loaded.
    """
    raw_df = workbooks.filter("area = 'raw'").withColumn("seq", expr("bigint(NULL)"))
    table = warehouse.table(STAGED_TABLE)
    if table.schema() is None:
        return raw_df
    staged_df = table.read()
    locations = materialize(
        lookup_join(
            staged_df.select(*LOCATION_KEYS, "replaced"),
            _hash_raw_files_by_location(workbooks),
            LOCATION_KEYS,
        )
    )
    is_superseded = expr("occupants IS NOT NULL AND NOT occupants <=> replaced")
    active_staged_df = anti_join(
        staged_df, locations.filter(is_superseded).select(*LOCATION_KEYS), LOCATION_KEYS
    )
    active_staged_keys = locations.filter(~is_superseded).select(*LOCATION_KEYS)
    return anti_join(raw_df, active_staged_keys, LOCATION_KEYS).unionByName(
        active_staged_df.drop("replaced")
    )
