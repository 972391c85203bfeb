"""Helpers for creating DataFrames, collecting rows and comparing them regardless of order."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema


@cache
def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_df(spark, **columns):
    table = pa.table(columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column_name):
    return df.toArrow()[column_name].to_pylist()


def assert_same_rows(actual_df, expected):
    """Assert that a DataFrame matches a list of dicts, checking column order but not row order."""
    if expected:
        assert actual_df.columns == list(
            expected[0]
        ), f"columns are {actual_df.columns}"
    assert_same_multisets(collect_rows(actual_df), expected)


def assert_same_multisets(actual, expected):
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def _to_multiset(rows):
    def round_if_float(value):
        return float(f"{value:.9e}") if isinstance(value, float) else value

    return Counter(tuple(map(round_if_float, row.values())) for row in rows)
