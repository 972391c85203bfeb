"""Keyed load modes, implemented as joins between a batch and the target table's keys.

``upsert`` matches keys against the pre-load table using null-safe equality. All rows with a new key
are inserted, including duplicates. For an existing key, the latest batch row overwrites every
stored row. An existing key containing a null cannot be updated, so its batch rows are ``lost``.

``conflict`` behaves like row-by-row inserts against a unique index: each non-null key ends up with
one row, and rows whose key contains a null are all inserted.

Both modes run in two phases. The first reads only the table's keys and builds a *change set*: the
batch's columns plus ``ACTION``, ``BATCH_ROWS`` (the number of batch rows the change represents)
and, for timestamped tables, ``updated_at``. The second applies inserts and then updates, using
:func:`apply_changes` for files or a single transaction for a database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql_text import quoted, quote_identifiers
from tallyhouse.operators.joins import (
    keys_not_null_sql,
    lookup_join,
    null_safe_join,
    prefilter_by_keys,
    get_prefilter_rejects,
    union_all,
)
from tallyhouse.operators.sizing import fits_broadcast, estimate_input_bytes
from tallyhouse.scratch import ScratchDir
from tallyhouse.spec import LINEAGE_COLUMNS, UPDATED_AT_COLUMN, LoadSpec

ACTION = "_action"
BATCH_ROWS = "_batch_rows"
STORED_ROWS = "_stored_rows"

IS_INSERT = f"{ACTION} = 'insert'"
IS_UPDATE = f"{ACTION} = 'update'"

# SQL aggregates over a change set that count batch rows. Lost rows also count as updated.
ROW_COUNTS = {
    "rows_read": f"coalesce(sum({BATCH_ROWS}), 0)",
    "inserted": f"count_if({IS_INSERT})",
    "updated": f"coalesce(sum({BATCH_ROWS}), 0) - count_if({IS_INSERT})",
    "lost": f"coalesce(sum(if({ACTION} = 'lost', {BATCH_ROWS}, 0)), 0)",
}


def key_counts(
    rows: DataFrame, keys: Sequence[str], count_column: str = STORED_ROWS
) -> DataFrame:
    """Count the rows for each distinct key."""
    return rows.groupBy(*map(quoted, keys)).agg(expr(f"count(*) AS {count_column}"))


def find_duplicate_keys(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null keys, which would violate a unique index."""
    counts = key_counts(stored.filter(keys_not_null_sql(keys)), keys)
    return counts.filter(f"{STORED_ROWS} > 1").drop(STORED_ROWS)


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINEAGE_COLUMNS,
    **aggregates: str,
) -> DataFrame:
    """Return the latest row for each key, plus any SQL ``aggregates`` over all of the key's rows.

    Uses an aggregation instead of a window, so each task shuffles one row per key even under skew.
    """
    value_columns = quote_identifiers(name for name in rows.columns if name not in keys)
    latest_row = f"max_by(struct({value_columns}), struct({quote_identifiers(order)}))"
    agg_exprs = [
        expr(f"{sql} AS {name}")
        for name, sql in {"_last": latest_row, **aggregates}.items()
    ]
    keys = [quoted(key) for key in keys]
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*keys, "_last.*", *aggregates)


def prefilter_stored_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match a batch key, without shuffling the table.

    A table larger than the batch is filtered with a semi join if the batch's keys are small enough
    to broadcast, and with a bitmap of those keys otherwise.
    """
    batch_keys = batch.selectExpr(*map(quoted, keys))
    if estimate_input_bytes(stored) <= estimate_input_bytes(batch_keys):
        return stored
    if fits_broadcast(distinct_keys := batch_keys.distinct()):
        return null_safe_join(stored, distinct_keys, keys, "left_semi")
    return prefilter_by_keys(stored, batch_keys, keys)


def count_stored_matches(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return :func:`key_counts` for a superset of the stored keys that occur in the batch."""
    return key_counts(prefilter_stored_rows(batch, stored, keys), keys)


def with_stored_row_count(
    rows: DataFrame, match_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``STORED_ROWS`` from :func:`count_stored_matches` to each row, using 0 for new keys."""
    joined = null_safe_join(rows, match_counts, keys, "left")
    return joined.withColumn(STORED_ROWS, expr(f"coalesce({STORED_ROWS}, 0)"))


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table, including duplicates."""
    return null_safe_join(
        batch, count_stored_matches(batch, stored, keys), keys, "left_anti"
    )


def filter_existing_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is in the table, without fan-out on duplicate stored keys."""
    return null_safe_join(
        batch, count_stored_matches(batch, stored, keys), keys, "left_semi"
    )


def with_upsert_actions(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``STORED_ROWS`` and ``ACTION`` (insert, update, superseded or lost) to each row."""
    position = f"struct({quote_identifiers(LINEAGE_COLUMNS)})"
    key_positions = batch.selectExpr(*map(quoted, keys), f"{position} AS _place")
    # Compute both per-key values in one aggregation; after a join, skewed keys could not be split.
    key_stats = (
        union_all([key_positions, count_stored_matches(batch, stored, keys)])
        .groupBy(*map(quoted, keys))
        .agg(
            expr("max(_place) AS _last_place"),
            expr(f"coalesce(max({STORED_ROWS}), 0) AS {STORED_ROWS}"),
        )
    )
    action = f"""CASE
        WHEN {STORED_ROWS} = 0 THEN 'insert'
        WHEN NOT {keys_not_null_sql(keys)} THEN 'lost'
        WHEN {position} = _last_place THEN 'update'
        ELSE 'superseded'
    END"""
    return (
        null_safe_join(batch, key_stats, keys)
        .withColumn(ACTION, expr(action))
        .drop("_last_place")
    )


def build_update_changes(batch: DataFrame, spec: LoadSpec, stamp: str) -> DataFrame:
    """Build an update-only change set that overwrites each key with its latest batch row.

    Throughout this module, ``stamp`` is the SQL expression for the update timestamp.
    """
    latest = get_latest_per_key(batch, spec.keys, **{BATCH_ROWS: "count(*)"})
    return _build_change_set(
        latest, spec, f"if({keys_not_null_sql(spec.keys)}, 'update', 'lost')", stamp
    )


def upsert_changes(
    batch: DataFrame, stored: DataFrame, spec: LoadSpec, stamp: str
) -> DataFrame:
    """Build the change set for a single ``upsert`` load."""
    match_counts = count_stored_matches(batch, stored, spec.keys)
    inserts = _build_insert_changes(
        null_safe_join(batch, match_counts, spec.keys, "left_anti"), spec
    )
    updates = build_update_changes(
        null_safe_join(batch, match_counts, spec.keys, "left_semi"), spec, stamp
    )
    return inserts.unionByName(updates)


def conflict_changes(
    batch: DataFrame, stored: DataFrame, spec: LoadSpec, stamp: str
) -> DataFrame:
    """Build the change set for one ``conflict`` load or, equivalently, several consecutive ones."""
    keyed_rows = batch.filter(keys_not_null_sql(spec.keys))
    latest = get_latest_per_key(keyed_rows, spec.keys, **{BATCH_ROWS: "count(*)"})
    keyed_changes = _build_change_set(
        with_stored_row_count(
            latest, count_stored_matches(keyed_rows, stored, spec.keys), spec.keys
        ),
        spec,
        action=f"if({STORED_ROWS} > 0, 'update', 'insert')",
        # A duplicated new key counts as an insert followed by an update, so it gets a timestamp too.
        stamp=f"if({STORED_ROWS} > 0 OR {BATCH_ROWS} > 1, {stamp}, NULL)",
    )
    return keyed_changes.unionByName(
        _build_insert_changes(batch.filter(f"NOT {keys_not_null_sql(spec.keys)}"), spec)
    )


def build_sequential_upsert_changes(
    batch: DataFrame,
    stored: DataFrame,
    spec: LoadSpec,
    load_columns: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Build one change set equivalent to a series of ``upsert`` loads, each at its own ``run_at``.

    ``load_columns`` is the prefix of ``LINEAGE_COLUMNS`` that identifies a load. For each key, the
    first load containing it determines how many rows are inserted and the last determines their
    values, so the cost is independent of the number of loads. Lost rows are omitted.
    """
    batch = batch.withColumn(
        "_load", expr(f"struct({quote_identifiers(load_columns)})")
    )
    latest = get_latest_per_key(
        batch, spec.keys, _first_load="min(_load)", **{BATCH_ROWS: "count(*)"}
    )
    latest = scratch.keep(
        with_stored_row_count(
            latest, count_stored_matches(batch, stored, spec.keys), spec.keys
        )
    )

    new_keys = latest.filter(f"{STORED_ROWS} = 0")
    first_loads = new_keys.selectExpr(*map(quoted, spec.keys), "_first_load AS _load")
    join_keys = [*spec.keys, "_load"]
    inserts = null_safe_join(
        prefilter_by_keys(batch, first_loads, join_keys),
        first_loads,
        join_keys,
        "left_semi",
    )
    # Materialize the inserts because the merge reads them more than once.
    inserts = scratch.keep(inserts.drop("_load"))
    updates = latest.filter(keys_not_null_sql(spec.keys)).filter(
        f"{STORED_ROWS} > 0 OR _load > _first_load"
    )
    return _build_insert_changes(inserts, spec).unionByName(
        _build_change_set(updates, spec, "'update'", "run_at")
    )


def get_inserts(changes: DataFrame) -> DataFrame:
    return changes.filter(IS_INSERT).drop(*LINEAGE_COLUMNS, ACTION, BATCH_ROWS)


def get_updates(changes: DataFrame) -> DataFrame:
    """Return the updates in a change set. Their keys are unique and contain no nulls."""
    return changes.filter(IS_UPDATE).drop(*LINEAGE_COLUMNS, ACTION, BATCH_ROWS)


def overwrite_matched_rows(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite each stored row with the values of its matching update, including nulls.

    Columns missing from ``updates`` keep their stored values.
    """
    update_columns = [name for name in updates.columns if name not in keys]
    update_structs = updates.selectExpr(
        *map(quoted, keys), f"struct({quote_identifiers(update_columns)}) AS _new"
    )

    def merged_column_sql(name: str) -> str:
        column = quoted(name)
        if name not in update_columns:
            return column
        return f"if(_new IS NULL, {column}, _new.{column}) AS {column}"

    return lookup_join(stored, update_structs, keys).selectExpr(
        *map(merged_column_sql, stored.columns)
    )


def apply_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table with a change set applied. Columns missing from inserts are set to null."""
    return apply_updates(
        union_all([stored, get_inserts(changes)]), get_updates(changes), keys
    )


def apply_updates(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`overwrite_matched_rows`, shuffling only the rows that may match an update."""
    updated = overwrite_matched_rows(
        prefilter_by_keys(rows, updates, keys), updates, keys
    )
    return updated.union(get_prefilter_rejects(rows, updates, keys))


def _build_insert_changes(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    return _build_change_set(rows, spec, "'insert'", stamp="NULL", batch_rows="1L")


def _build_change_set(
    rows: DataFrame,
    spec: LoadSpec,
    action: str,
    stamp: str,
    batch_rows: str = BATCH_ROWS,
) -> DataFrame:
    columns = [
        *map(quoted, spec.names),
        f"{action} AS {ACTION}",
        f"{batch_rows} AS {BATCH_ROWS}",
    ]
    if spec.stamped:
        columns.append(f"CAST({stamp} AS TIMESTAMP_NTZ) AS {UPDATED_AT_COLUMN}")
    # Keep lineage columns on inserts too, so both upsert branches reuse one shuffle of the batch.
    return rows.selectExpr(*LINEAGE_COLUMNS, *columns)
