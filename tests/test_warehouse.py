"""Tests that Parquet table writes are atomic and rewrite only the files they need to."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.files import Folder
from tallyhouse.operators.merge import ACTION, BATCH_ROWS
from tallyhouse.scratch import ScratchDir
from tallyhouse.sinks.summary import SummaryTable
from tallyhouse.sinks.warehouse import ParquetTable, TableVersion
from tests.support.plans import configured
from tests.support.rows import assert_same_rows, collect_column, create_df


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('disk'), id) AS id"
    )

    with pytest.raises(Exception, match="disk"):
        table.replace(failing_df)

    assert sorted(collect_column(table.read(), "id")) == [0, 1, 2]
    assert len(table.obsolete_folders()) == 1


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.count()) == (3, 5)
    assert table.obsolete_folders(kept_versions=2) == []


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df(spark, id=[1], name=["a"]))
    assert table.append(spark.sql("SELECT 2 AS id")) == 1
    assert_same_rows(table.read(), [{"id": 1, "name": "a"}, {"id": 2, "name": None}])
    with pytest.raises(ValueError, match="colour"):
        table.append(create_df(spark, colour=["red"]))
    table.recreate(create_df(spark, colour=["red"]))
    assert_same_rows(table.read(), [{"colour": "red"}])


def test_latest_version_is_found_and_cannot_be_republished(spark, warehouse):
    table = warehouse.table("t")
    schema = spark.range(1).schema
    for version in range(1, 20):
        assert table.latest().number == version - 1
        table.publish(TableVersion(version, [], schema))
    with pytest.raises(FileExistsError):
        table.publish(TableVersion(19, [], schema))


def test_merge_does_not_rewrite_unaffected_large_files(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "a table"), small_file_bytes=1)
    table.replace(spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS v"))
    files_before = set(table.read().inputFiles())
    merge_metadata = {ACTION: ["update", "insert"], BATCH_ROWS: [1, 1]}

    table.merge(
        create_df(spark, id=[15, 40], v=["new", "new"], **merge_metadata), ["id"]
    )

    assert len(files_before & set(table.read().inputFiles())) == 3
    expected = [{"id": n, "v": "new" if n in (15, 40) else "old"} for n in range(41)]
    assert_same_rows(table.read(), expected)
    assert table.obsolete_folders() == []


def test_merges_across_many_files_cluster_table_by_key(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "t"), small_file_bytes=1)
    columns = "id AS file_path", "sha2(string(id), 256) AS file_size"
    table.replace(spark.range(4000).selectExpr(*columns).repartition(8))

    def merge_updates(keys_df):
        changes_df = keys_df.selectExpr(
            *columns, f"'update' AS {ACTION}", f"1 AS {BATCH_ROWS}"
        )
        table.merge(ScratchDir(spark).keep(changes_df), ["file_path"])
        return set(table.read().inputFiles())

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_updates(spark.range(0, 4000, 7))
        files_before = merge_updates(spark.range(0, 4000, 11))
        files_after = merge_updates(spark.range(3950, 4000))

    assert (
        len(files_before) >= 8
        and len(files_before - files_after) == 1
        and table.count() == 4000
    )


def test_clustering_colocates_adjacent_keys_and_splits_hot_key(spark, warehouse):
    table = warehouse.table("t")
    table.replace(
        spark.range(9000).selectExpr("if(id < 3000, 0, id) AS id").repartition(6)
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )

    table.cluster(["id"], file_bytes=stored_bytes // 8)

    def count_matching_files(condition):
        return (
            table.read()
            .filter(condition)
            .select("_metadata.file_path")
            .distinct()
            .count()
        )

    assert table.count() == 9000
    assert count_matching_files("id > 8900") == 1
    assert count_matching_files("id = 0") >= 3


def test_small_appends_are_compacted(spark, warehouse):
    table = warehouse.table("t")
    for row_id in range(4):
        table.append(spark.range(row_id, row_id + 1))
        table.compact(most_parts=2)
    assert len(table.latest().paths) == 2 and sorted(
        collect_column(table.read(), "id")
    ) == [0, 1, 2, 3]


def test_summary_stays_up_to_date_and_compacted_across_batches(spark, warehouse):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    summary = SummaryTable(warehouse.table("t"), sum_by_key, max_parts=2)
    for batch_count in range(1, 5):
        summary.add(create_df(spark, key=["a", "a"], n=[1, 1]))
        assert_same_rows(summary.read(), [{"key": "a", "n": 2 * batch_count}])
        assert len(summary.table.latest().paths) <= 2


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = ScratchDir(spark).keep(spark.range(2))
    with ScratchDir(spark) as scratch:
        _, metrics = scratch.keep_measured(spark.range(4), total="sum(id)")
        folder = Folder(spark, scratch.path(""))
        assert folder.exists() and folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert metrics == {"total": 6}
    assert not folder.exists()
    assert other_df.count() == 2
