"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new directory under ``<table>/data``. A small numbered manifest in
``<table>/versions`` then lists the Parquet paths that make up the table, and readers use the
highest version. A failed write leaves orphan files that no manifest lists; nothing is overwritten
or deleted. Each table is meant to have one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, count, islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.joins import null_safe_join, prefilter_by_keys, union_all
from tallyhouse.operators.merge import (
    apply_changes,
    apply_updates,
    get_inserts,
    get_updates,
)
from tallyhouse.operators.ranges import range_partition_by_keys
from tallyhouse.operators.sizing import (
    TASK_CELLS,
    estimate_input_bytes,
    estimate_sort_partitions,
    repartition_small_input,
)
from tallyhouse.sinks.store import CommitMetadata

# A merge compacts files below this size, even if none of their rows change.
SMALL_FILE_BYTES = 32 << 20
# A file with this many values does not count as small, regardless of its compressed size.
_SMALL_FILE_CELLS = TASK_CELLS // 8

_REWRITE_TASK_BYTES = 512 << 10
_MIN_FILE_BYTES = 16 << 10

# Distinguishes duplicate stored rows, and is deterministic across task retries.
_ROW_LOCATION_HASH = "hash(_metadata.file_path, _metadata.row_index)"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 means the table does not exist yet."""

    number: int = 0
    paths: Sequence[str] = ()
    schema: StructType | None = None
    note: CommitMetadata = field(default_factory=dict)


class ParquetTable:
    """A versioned table stored at ``path``. The first write defines its schema."""

    def __init__(
        self, spark: SparkSession, path: str, small_file_bytes: int = SMALL_FILE_BYTES
    ) -> None:
        self.spark = spark
        self.path = path
        self.small_file_bytes = small_file_bytes
        self._versions = Folder(spark, f"{path}/versions")

    def history(self) -> Iterator[TableVersion]:
        """Yield the table's versions, newest first."""
        for number in range(self._latest_number(), 0, -1):
            manifest = json.loads(self._versions.read_text(_version_file_name(number)))
            schema = StructType.fromJson(manifest["schema"])
            yield TableVersion(number, manifest["paths"], schema, manifest["note"])

    def latest(self) -> TableVersion:
        return next(self.history(), TableVersion())

    def schema(self) -> StructType | None:
        return self.latest().schema

    def notes(self) -> Iterator[CommitMetadata]:
        return (version.note for version in self.history())

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        version = version or self.latest()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table in {self.path}")
        return self._scan(version.paths, version.schema)

    def count(self) -> int:
        return self.read().count()

    def create(self, schema: StructType, paths: Sequence[str] = ()) -> None:
        """Create the table, either empty or from existing Parquet data, which is read in place."""
        self.publish(
            TableVersion(
                1, [Folder(self.spark, path).qualified() for path in paths], schema
            )
        )

    def replace(self, rows: DataFrame, note: CommitMetadata | None = None) -> None:
        self._write(self.latest(), rows, kept=(), note=note)

    def reload(
        self, rows: DataFrame, build_metadata: Callable[[int], CommitMetadata]
    ) -> int:
        transaction = TableTransaction(self, replace(self.latest(), paths=()))
        row_count = transaction.append(rows)
        transaction.commit(build_metadata(row_count))
        return row_count

    def add_columns(self, schema: StructType) -> None:
        """Add any missing columns from ``schema`` to an existing table. Existing rows get nulls."""
        base = self.latest()
        if base.schema and (
            new_columns := [
                column for column in schema if column.name not in base.schema.names
            ]
        ):
            self.publish(
                TableVersion(
                    base.number + 1,
                    base.paths,
                    StructType(base.schema.fields + new_columns),
                )
            )

    def recreate(self, rows: DataFrame) -> None:
        """Overwrite both the table's schema and its data."""
        self._write(TableVersion(self.latest().number), rows, kept=(), note=None)

    def append(self, rows: DataFrame, note: CommitMetadata | None = None) -> int:
        """Append rows without rewriting existing files, and return the number of rows added."""
        base, observation = self.latest(), Observation()
        self._write(
            base, rows.observe(observation, expr("count(*) AS added")), base.paths, note
        )
        return observation.get["added"]

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata | None = None,
    ) -> None:
        """Upsert a change set. Large files with no updated keys are neither copied nor moved.

        The output is clustered by key unless it is small, so after any merge a batch of adjacent
        keys still touches few files.
        """
        base = self.latest()
        rewrite_paths, retained_paths = self._split_paths(base, changes, keys)
        existing_df = self._scan(
            rewrite_paths, base.schema or get_inserts(changes).schema
        )
        input_bytes = estimate_input_bytes(existing_df) + estimate_input_bytes(changes)
        num_partitions = estimate_sort_partitions(
            union_all([existing_df, get_inserts(changes)])
        )
        if input_bytes < self.small_file_bytes and num_partitions == 1:
            existing_df = repartition_small_input(
                existing_df, _REWRITE_TASK_BYTES, *map(quoted, keys)
            )
            merged_df = apply_changes(existing_df, changes, keys)
        else:
            file_bytes = max(8 * self.small_file_bytes, _MIN_FILE_BYTES)
            num_files = max(
                num_partitions,
                input_bytes // file_bytes + 1,
                min(len(rewrite_paths), 4 * input_bytes // file_bytes),
            )
            merged_df = _merge_and_range_partition(
                existing_df, changes, keys, num_files
            )
        self._write(base, merged_df, retained_paths, note)

    def compact(self, most_parts: int = 64) -> None:
        """Compact the small parts left by appends once there are more than ``most_parts``."""
        base = self.latest()
        if len(base.paths) <= most_parts:
            return
        size_by_path = {path: Folder(self.spark, path).size() for path in base.paths}
        small_paths = [
            path for path, size in size_by_path.items() if size < self.small_file_bytes
        ]
        if len(small_paths) > most_parts:
            compacted_df = self._scan(small_paths, base.schema).hint("rebalance")
            self._write(
                base, compacted_df, sorted(size_by_path.keys() - small_paths), note=None
            )

    def cluster(
        self, keys: Sequence[str], file_bytes: int = 8 * SMALL_FILE_BYTES
    ) -> None:
        """Rewrite the whole table in key order, e.g. after creating it from unsorted files."""
        base = self.latest()
        df = self.read(base)
        clustered_df = _range_partition_with_salt(
            df, keys, estimate_input_bytes(df) // file_bytes + 1, _ROW_LOCATION_HASH
        )
        self._write(base, clustered_df, kept=(), note=None)

    def publish(self, version: TableVersion) -> None:
        """Make a version current. Fails if another writer already committed that version number."""
        manifest = {
            "paths": version.paths,
            "schema": version.schema.jsonValue(),
            "note": version.note,
        }
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(manifest)
        )

    def obsolete_folders(self, kept_versions: int = 1) -> list[str]:
        """List the data directories not referenced by the latest ``kept_versions`` versions.

        These are left by rewrites and failed writes, and can be deleted while no writer is active.
        """
        versions = islice(self.history(), kept_versions)
        referenced_names = {
            segment
            for version in versions
            for path in version.paths
            for segment in path.split("/")
        }
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced_names
        ]

    def _split_paths(
        self, base: TableVersion, changes: DataFrame, keys: Sequence[str]
    ) -> tuple[Sequence[str], Sequence[str]]:
        """Return the paths that a merge must rewrite and the paths that it can retain."""
        cumulative_sizes = accumulate(
            Folder(self.spark, path).size() for path in base.paths
        )
        if all(total < self.small_file_bytes for total in cumulative_sizes):
            return base.paths, ()
        key_columns = [quoted(key) for key in keys]
        existing_df = self.read(base)
        updated_keys = get_updates(changes).selectExpr(*key_columns)
        file_expr = "_metadata.file_path AS _file"
        candidate_keys = prefilter_by_keys(
            existing_df.selectExpr(*key_columns, file_expr), updated_keys, keys
        )
        flag_dfs = [
            null_safe_join(candidate_keys, updated_keys, keys, "left_semi").selectExpr(
                "_file", "true AS _updated"
            ),
            existing_df.selectExpr(
                file_expr, f"_metadata.file_size < {self.small_file_bytes} AS _small"
            ),
        ]
        row_threshold = _SMALL_FILE_CELLS // len(existing_df.columns)
        rewrite_condition = f"count(_updated) > 0 OR bool_or(_small) AND count(_small) < {row_threshold}"
        # Collects one row per data file: the same listing Spark holds to plan any scan of the table.
        files = (
            union_all(flag_dfs).groupBy("_file").agg(expr(rewrite_condition)).collect()
        )
        return (
            [unquote(uri) for uri, needs_rewrite in files if needs_rewrite],
            [unquote(uri) for uri, needs_rewrite in files if not needs_rewrite],
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        base: TableVersion,
        rows: DataFrame,
        kept: Sequence[str],
        note: CommitMetadata | None,
    ) -> None:
        if base.schema is not None:
            rows = _conform_to_schema(rows, base.schema)
        output_path = Folder(
            self.spark, f"{self.path}/data/{uuid.uuid4().hex}"
        ).qualified()
        rows.write.parquet(output_path)
        schema = base.schema or rows.schema
        self.publish(
            TableVersion(base.number + 1, [*kept, output_path], schema, note or {})
        )

    def _latest_number(self) -> int:
        """Find the latest version number by binary search, which relies on gapless numbering."""

        def is_unused(number: int) -> bool:
            return not self._versions.exists(_version_file_name(number))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return (
            bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_unused)
            - 1
        )


class TableTransaction(ParquetTable):
    """A group of changes, based on the latest or an earlier version, committed as one new version.

    The changes are not visible to other readers until :meth:`commit`.
    """

    def __init__(self, table: ParquetTable, start: TableVersion | None = None) -> None:
        super().__init__(table.spark, table.path, table.small_file_bytes)
        self._table, self._last = table, table.latest()
        self._current = start or self._last

    def history(self) -> Iterator[TableVersion]:
        yield self._current

    def publish(self, version: TableVersion) -> None:
        self._current = version

    def commit(self, note: CommitMetadata | None = None) -> None:
        """Commit the transaction. ``note`` defaults to the metadata of its last change."""
        note = self._current.note if note is None else note
        self._table.publish(
            replace(self._current, number=self._last.number + 1, note=note)
        )


class Warehouse:
    """A directory of Parquet tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{name}")


def _merge_and_range_partition(
    existing_df: DataFrame, changes: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Apply a change set and range-partition the result by key.

    An update makes all rows for its key identical, so hot keys are salted by source row location.
    """
    inserts = get_inserts(changes.selectExpr("*", "hash(*) AS _salt"))
    salted_df = union_all(
        [existing_df.selectExpr("*", f"{_ROW_LOCATION_HASH} AS _salt"), inserts]
    )
    # Updates change neither the row count nor the keys.
    merged_df = apply_updates(salted_df, get_updates(changes), keys)
    return range_partition_by_keys(merged_df, salted_df, keys, num_partitions).drop(
        "_salt"
    )


def _range_partition_with_salt(
    rows: DataFrame, keys: Sequence[str], num_partitions: int, salt_expr: str
) -> DataFrame:
    """Range-partition and sort ``rows`` by key; ``salt_expr`` lets a hot key span partitions."""
    key_columns = [quoted(key) for key in keys]
    partitioned_df = rows.selectExpr("*", f"{salt_expr} AS _salt").repartitionByRange(
        num_partitions, *key_columns, "_salt"
    )
    return partitioned_df.drop("_salt").sortWithinPartitions(*key_columns)


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to the columns and types of ``schema``, filling missing columns with nulls."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    if unknown_columns := sorted(set(rows.columns) - set(schema.names)):
        raise ValueError(f"the table has no columns {unknown_columns}")
    select_exprs = []
    for column in schema:
        value_expr = quoted(column.name) if column.name in rows.columns else "NULL"
        data_type = column.dataType.simpleString()
        select_exprs.append(
            f"CAST({value_expr} AS {data_type}) AS {quoted(column.name)}"
        )
    return rows.selectExpr(*select_exprs)
