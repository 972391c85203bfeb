"""Tests for the JDBC sink against an embedded database. The password is a dummy value."""

import re
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tallyhouse.catalog import INTEGER, TEXT
from tallyhouse.operators.merge import ACTION, BATCH_ROWS, key_counts
from tallyhouse.sinks.database import SETTINGS_PREFIX, ConnectionSettings, Database
from tallyhouse.sinks.store import ChangeRejectedError
from tallyhouse.threads import run_in_parallel
from tests.support.plans import get_executed_plan
from tests.support.rows import assert_same_rows, collect_rows, create_df

LIST_TABLES_SQL = "SELECT tablename FROM sys.systables"


@pytest.fixture
def database(spark):
    return Database(spark, ConnectionSettings.embedded(spark))


def create_changes_df(spark, actions, **columns):
    return create_df(
        spark, **columns, **{ACTION: actions, BATCH_ROWS: [1] * len(actions)}
    )


def manually_created_table(database):
    """Create a table as a DBA would, with custom column types, a default and a check constraint."""
    database.transaction(
        """CREATE TABLE goods (
            code VARCHAR(10), name VARCHAR(20), price INT CHECK (price > 0), shelf INT DEFAULT 7
        )""",
        "INSERT INTO goods VALUES ('A', 'a', 1, 1), ('A ', 'padded', 1, 2), ('a', 'lower', 1, 3)",
    )
    return database.table("GOODS")


def test_round_trip_preserves_values(spark, database):
    df = create_df(
        spark,
        text=["Đầu 📦 e\u0301 " * 20_000, "", None],
        amount=pa.array(
            [Decimal("-9999999999999999.9999"), 0, None], pa.decimal128(20, 4)
        ),
        time=[datetime(2024, 3, 10, 2, 30, 0, 123456), datetime(1, 1, 1), None],
        ratio=[0.1, -1e300, None],
        flag=[True, False, None],
    )
    table = database.table("t")
    table.create(df.schema)
    table.replace(df)
    assert_same_rows(table.read(), collect_rows(df))


def test_merge_into_existing_table_preserves_defaults_and_matches_keys_exactly(
    spark, database
):
    table = manually_created_table(database)
    null_names = pa.nulls(2, pa.string())
    table.merge(
        create_changes_df(
            spark, ["update", "insert"], code=["A", "B"], name=null_names
        ),
        ["code"],
    )
    assert sorted(tuple(row.values()) for row in collect_rows(table.read())) == [
        ("A", None, 1, 1),
        ("A ", "padded", 1, 2),
        ("B", None, None, 7),
        ("a", "lower", 1, 3),
    ]


@pytest.mark.parametrize("operation", ["merge", "replace"])
def test_rejected_change_rolls_back_and_drops_staging_table(spark, database, operation):
    table = manually_created_table(database)
    original_rows = collect_rows(table.read())
    invalid_df = create_changes_df(
        spark, ["insert", "update"], code=["B", "A"], price=[5, -1]
    )

    with pytest.raises(ChangeRejectedError, match="check constraint"):
        if operation == "merge":
            table.merge(invalid_df, ["code"], {"run_id": "r"})
        else:
            table.replace(invalid_df.select("code", "price"), {"run_id": "r"})

    assert_same_rows(table.read(), original_rows)
    assert list(table.notes()) == []
    assert not any("staged" in name for name in database.values(LIST_TABLES_SQL))


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    attempt_counts = iter([2])

    def write_with_one_retry(writer, *args):
        for _ in range(next(attempt_counts, 1)):
            original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_one_retry)
    table = database.table("t")
    table.create(spark.range(0).schema)
    table.replace(spark.range(2500))
    assert table.count() == table.read().distinct().count() == 2500


def test_loads_multiple_tables_concurrently(spark, database):
    def load_repeatedly(table_name):
        table = database.table(table_name)
        table.create(StructType().add("k", "long").add("v", "string"), unique=["k"])
        for n in range(3):
            batch_df = create_changes_df(
                spark, ["insert", "update"], k=[n, 0], v=["new", f"load {n}"]
            )
            table.merge(batch_df, ["k"], {"load": n})
        return dict(table.read().collect()), [
            metadata["load"] for metadata in table.notes()
        ]

    results = run_in_parallel(spark, load_repeatedly, "abcdefghij")

    assert results == [({0: "load 2", 1: "new", 2: "new"}, [2, 1, 0])] * 10


def test_key_scan_is_partitioned_and_prunes_non_key_columns(spark, database):
    df = spark.range(100).selectExpr("id % 10 AS key", "'text' AS note")
    table = database.table("t")
    table.create(df.schema)
    table.fill(df)
    plan = get_executed_plan(key_counts(table.read(), ["key"]))
    assert "numPartitions=4" in plan
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<key:bigint>"}


def test_unreachable_database_fails_fast(spark, tmp_path):
    with pytest.raises(ConnectionError):
        Database(spark, ConnectionSettings(f"jdbc:derby:{tmp_path}/absent"))


def test_settings_load_from_session_config_and_hide_password(spark):
    session = spark.newSession()
    assert ConnectionSettings.from_session(session) is None
    for name, value in {
        "url": "jdbc:postgresql:db",
        "user": "u",
        "password": "made-up",
    }.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    settings = ConnectionSettings.from_session(session)
    assert settings.credentials() == {"user": "u", "password": "made-up"}
    assert "made-up" not in repr(settings)
