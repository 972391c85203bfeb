"""Many-to-one joins that tolerate heavily skewed join keys.

All of them use null-safe equality (``<=>``). Besides matching null keys, this gives the lookup side
its own shuffle. With ``=``, Spark would reuse the partitioning of the aggregation that deduplicated
the keys, and adaptive execution cannot split the skewed partition of such a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.functions.sql_text import quoted, quote_identifiers
from tallyhouse.operators.sizing import fits_broadcast

# The number of 64-bit words in the key bitmap, which caps its broadcast size.
_BITMAP_WORDS = 1 << 20


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and the SQL condition ``also``. Keys appear once."""
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    key_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(f"{key_condition} AND {also}"), how
    )
    return joined.drop(*aliases.values())


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``. Keys containing a null never match."""
    return null_safe_join(df, lookup_df.filter(keys_not_null_sql(keys)), keys, "left")


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``lookup_df``, to reduce the shuffle of a later join.

    If ``lookup_df`` is small enough to broadcast, the join needs no shuffle and all rows are kept.
    """
    return (
        _join_key_bitmap(df, lookup_df, keys, "left_semi")
        if _should_prefilter(df, lookup_df, keys)
        else df
    )


def get_prefilter_rejects(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`prefilter_by_keys` drops. None has a key in ``lookup_df``."""
    if not _should_prefilter(df, lookup_df, keys):
        return df.filter("false")
    return _join_key_bitmap(df, lookup_df, keys, "left_anti")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join wide rows, shuffling only those whose key may be in ``lookup_df``."""
    unmatched = null_safe_join(
        prefilter_by_keys(df, lookup_df, keys), lookup_df, keys, "left_anti"
    )
    if not _should_prefilter(df, lookup_df, keys):
        return unmatched
    return _join_key_bitmap(df, lookup_df, keys, "left_anti").union(unmatched)


def _should_prefilter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> bool:
    # Equal values of different types have different hashes.
    key_types_match = (
        df.select(*map(quoted, keys)).dtypes
        == lookup_df.select(*map(quoted, keys)).dtypes
    )
    return key_types_match and not fits_broadcast(lookup_df)


def _join_key_bitmap(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({quote_identifiers(keys)})"
    word_idx = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = lookup_df.groupBy(expr(f"{word_idx} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bitmap), expr(f"{word_idx} = _word AND {bit_mask} & _bits <> 0"), how
    )


def keys_not_null_sql(keys: Sequence[str]) -> str:
    """Build a SQL predicate requiring all key columns to be non-null."""
    return "(" + " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys) + ")"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
