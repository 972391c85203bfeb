"""Check that data per task stays bounded as tables grow and rows are shuffled only when needed."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.catalog import INTEGER, STOCK_IN, TEXT
from tallyhouse.jobs.loads.history import build_version_history
from tallyhouse.jobs.loads.merges import merge_on_unique_keys
from tallyhouse.operators import merge
from tallyhouse.operators.ranges import range_partition_by_keys
from tallyhouse.operators.sizing import TASK_CELLS
from tallyhouse.plans.exports import TypedExports
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.spec import LoadSpec
from tallyhouse.streaming.landing import read_file_stream
from tallyhouse.streaming.queries import start
from tests.support.awkward_tables import write_tables
from tests.support.plans import configured, recorded_stages
from tests.support.rows import assert_same_rows, collect_rows

SPEC = LoadSpec("t", "t.xlsx", {"k": INTEGER, "v": TEXT}, keys=["k"])
ROW_COUNT = 20_000
# These rows are small on disk, but their cell count exceeds the sort budget of two tasks.
WIDE_ROW_COUNT = 450_000
FILLER_COLUMNS = [f"c{i}" for i in range(38)]


def create_wide_df(ids_df):
    filler_exprs = [f"1L AS {name}" for name in FILLER_COLUMNS]
    return ids_df.selectExpr("id AS k", "md5(string(id)) AS v", *filler_exprs)


def mark_as_updates(df):
    return df.selectExpr(
        "*", f"'update' AS {merge.ACTION}", f"1L AS {merge.BATCH_ROWS}"
    )


def add_export_metadata(df, day):
    run_at = f"TIMESTAMP_NTZ '2024-01-{day:02}' AS run_at"
    return df.selectExpr(run_at, f"{day}L AS sheet_id", "k AS row_no", "*")


def max_shuffle_rows_per_task(stages):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.fixture
def no_broadcast(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_highly_compressed_table_is_sorted_into_files_that_later_merges_reuse(
    spark, warehouse
):
    table = warehouse.table("t")
    table.replace(create_wide_df(spark.range(WIDE_ROW_COUNT)))
    table.small_file_bytes = 12 << 20

    with recorded_stages(spark) as stages:
        table.merge(
            materialize(
                mark_as_updates(create_wide_df(spark.range(0, WIDE_ROW_COUNT, 999)))
            ),
            ["k"],
        )
    files_before = set(table.read().inputFiles())
    table.merge(materialize(mark_as_updates(create_wide_df(spark.range(5)))), ["k"])

    assert 0 < max_shuffle_rows_per_task(stages) < TASK_CELLS / len(table.schema())
    assert (
        len(files_before) > 2
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert table.count() == WIDE_ROW_COUNT


def test_rows_without_updates_are_not_shuffled(spark, no_broadcast):
    target_df = spark.range(ROW_COUNT).selectExpr("nullif(id, 1) AS k", "'old' AS v")
    changes_df = mark_as_updates(
        spark.range(0, ROW_COUNT, 100).selectExpr("id AS k", "'new' AS v")
    )
    expected = [
        {"k": None if n == 1 else n, "v": "old" if n % 100 else "new"}
        for n in range(ROW_COUNT)
    ]

    with recorded_stages(spark) as stages:
        assert_same_rows(merge.apply_changes(target_df, changes_df, ["k"]), expected)

    assert 0 < count_shuffled_rows(stages) < ROW_COUNT / 10


def test_batch_too_large_to_broadcast_still_prefilters_target_keys(spark, no_broadcast):
    target_df = spark.range(ROW_COUNT).selectExpr("nullif(id, 1) AS k")
    batch_df = spark.range(-2, 200).selectExpr("nullif(id, 1) AS k")

    with recorded_stages(spark) as stages:
        assert_same_rows(
            merge.filter_new_rows(batch_df, target_df, ["k"]), [{"k": -2}, {"k": -1}]
        )

    assert 0 < count_shuffled_rows(stages) < ROW_COUNT / 10


def test_file_stream_lists_and_reads_multiple_files_per_task(spark, tmp_path):
    inbox = tmp_path / "inbox"
    file_count = 600
    batches = []
    inbox.mkdir()
    for i in range(file_count):
        (inbox / f"{i}.xlsx").write_bytes(b"made up for the test")
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    def record_batch(batch_df, _):
        batches.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    with configured(spark, {parallelism_key: "10000"}), recorded_stages(
        spark
    ) as stages:
        writer = read_file_stream(spark, str(inbox)).writeStream.foreachBatch(
            record_batch
        )
        query = start(writer, str(tmp_path / "checkpoint"), every="1 second")
        try:
            query.processAllAvailable()
            assert query.id in [active.id for active in spark.streams.active]
            assert spark.conf.get(parallelism_key) == "10000"
        finally:
            query.stop()

    assert batches == [(file_count, spark.sparkContext.defaultParallelism)]
    assert max(stage.numTasks() for stage in stages) < file_count / 4


def test_large_version_history_is_sorted_in_bounded_partitions(spark):
    spec = LoadSpec(
        "t",
        "t.xlsx",
        {**SPEC.types, **dict.fromkeys(FILLER_COLUMNS, INTEGER)},
        keys=["k"],
    )
    initial_df = add_export_metadata(create_wide_df(spark.range(WIDE_ROW_COUNT)), 1)
    hot_key_df = add_export_metadata(create_wide_df(spark.range(1000)), 2).selectExpr(
        "* EXCEPT (k)", "0L AS k"
    )
    batch_df = materialize(initial_df.unionByName(hot_key_df))

    with configured(spark, {"spark.sql.shuffle.partitions": "1"}), recorded_stages(
        spark
    ) as stages:
        changed_df = build_version_history(batch_df, spec).filter("version > 1")
        actual = changed_df.select(
            "k", "version", "row_no", "changed_columns"
        ).collect()

    assert actual == [(0, 2, 999, "v")]
    assert 0 < max_shuffle_rows_per_task(stages) < TASK_CELLS / len(batch_df.columns)


def test_duplicate_keys_are_quarantined_without_shuffling_other_rows(
    spark, warehouse, tmp_path, no_broadcast
):
    write_tables(tmp_path, empty=True)
    table = warehouse.table(STOCK_IN.table_name)
    table.create(STOCK_IN.table_schema)
    key_exprs = [f"string(greatest(id, 1)) AS {key}" for key in STOCK_IN.keys]
    table.replace(spark.range(ROW_COUNT).selectExpr(*key_exprs))

    with recorded_stages(spark) as stages:
        merged_df = merge_on_unique_keys(spark, str(tmp_path), warehouse.path)

    assert (merged_df.count(), warehouse.table("stock_in_set_aside").count()) == (
        ROW_COUNT - 2,
        2,
    )
    # Detecting duplicates shuffles each key once.
    assert 0 < count_shuffled_rows(stages) < 1.1 * ROW_COUNT


def test_sequential_upserts_shuffle_matched_rows_once(spark, no_broadcast):
    target_df = spark.range(100).selectExpr("id AS k")
    export_df = add_export_metadata(
        spark.range(-2, ROW_COUNT).selectExpr("id AS k", "'new' AS v"), 1
    )
    batch_df = export_df.selectExpr("* EXCEPT (k)", "k % 100 AS k")

    with ScratchDir(spark) as scratch, recorded_stages(spark) as stages:
        changes_df = merge.build_sequential_upsert_changes(
            batch_df, target_df, SPEC, ["run_at"], scratch
        )
        assert_same_rows(
            merge.get_inserts(changes_df), [{"k": k, "v": "new"} for k in (-2, -1)]
        )

    assert 0 < count_shuffled_rows(stages) < ROW_COUNT / 10


def test_sorted_merge_joins_target_to_updates_once(spark, warehouse, no_broadcast):
    table = warehouse.table("t")
    table.replace(spark.range(ROW_COUNT).selectExpr("id AS k", "md5(string(id)) AS v"))
    table.small_file_bytes = 32 << 10
    changes_df = materialize(
        mark_as_updates(spark.range(ROW_COUNT).selectExpr("id AS k", "'new' AS v"))
    )

    with recorded_stages(spark) as stages:
        table.merge(changes_df, ["k"])

    assert table.read().filter("v = 'new'").count() == table.count() == ROW_COUNT
    assert sum(stage.shuffleReadRecords() for stage in stages) == count_shuffled_rows(
        stages
    )


@pytest.mark.parametrize("is_stored", [True, False], ids=["overwritten", "inserted"])
def test_identical_hot_key_rows_are_sorted_across_tasks(spark, warehouse, is_stored):
    base_df = spark.range(1, ROW_COUNT + 1).selectExpr(
        "id AS k", "md5(string(id)) AS v"
    )
    table = warehouse.table("t")
    table.replace(
        base_df.union(base_df.selectExpr("0L AS k", "v")) if is_stored else base_df
    )
    table.small_file_bytes = 8 << 10
    hot_key_df = add_export_metadata(base_df, 2).selectExpr(
        "* EXCEPT (k, v)", "0L AS k", "'new' AS v"
    )
    batch_df = add_export_metadata(base_df, 1).unionByName(hot_key_df)

    table.merge(
        materialize(merge.upsert_changes(batch_df, table.read(), SPEC, "NULL")), ["k"]
    )

    assert_same_rows(
        table.read(), collect_rows(base_df) + [{"k": 0, "v": "new"}] * ROW_COUNT
    )
    rows_per_file_df = (
        table.read().filter("k = 0").groupBy("_metadata.file_path").count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < ROW_COUNT / 3


@pytest.mark.parametrize(
    "key",
    [
        "n",
        "concat('\"ổ', n)",
        "CAST(n / 7 AS DECIMAL(20, 4))",
        "TIMESTAMP_NTZ '2024-01-01' + n * INTERVAL 1 HOUR",
    ],
)
def test_range_partitions_are_sorted_and_balanced_with_null_and_hot_keys(spark, key):
    numbers_df = spark.range(2000).selectExpr(
        "if(id < 800, 900, nullif(id, 999)) AS n", "id"
    )
    df = numbers_df.selectExpr(f"{key} AS `the.key`", "id")

    partitioned_df = range_partition_by_keys(df, df, ["the.key"], 10)
    rows = collect_rows(partitioned_df.withColumn("task", spark_partition_id()))

    keys = [row["the.key"] for row in rows]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
    assert sorted(row["id"] for row in rows) == list(range(2000))
    assert max(Counter(row["task"] for row in rows).values()) < 400


def test_large_grid_is_partitioned_by_report_without_sorting(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.plans.exports._ONE_FOLDER_BYTES", 0)
    specs = [SPEC, LoadSpec("u", "u.xlsx", SPEC.types, keys=["k"])]
    export_df = add_export_metadata(spark.range(1, 101).selectExpr("id AS k"), 1)
    cells_expr = "array(string(k), 'a') AS cells"
    grid_df = export_df.selectExpr(
        "* EXCEPT (k)", "if(k % 4 = 0, 't', 'u') AS report", cells_expr
    )

    with recorded_stages(spark) as stages:
        exports = TypedExports(grid_df, specs, ScratchDir(spark))

    assert [exports.batch(spec).count() for spec in specs] == [25, 75]
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == 100
    ] == [0]
