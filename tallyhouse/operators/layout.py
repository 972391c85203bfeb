"""Infer a load spec from cell contents for sheets that do not have one yet.

Headers and footers are detected per sheet. Sheets with identical headers are treated as exports of
one report (a *layout*), and their rows are combined to infer column types. Layouts that share most
headers, e.g. after a column was added, moved or renamed, form a *layout group* with a common key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from tallyhouse.functions.sql_text import literal, literal_list
from tallyhouse.functions.values import CellType, has_value_sql, cast_cell_sql
from tallyhouse.operators.joins import lookup_join, null_safe_join, union_all
from tallyhouse.operators.sheets import normalize_nulls
from tallyhouse.scratch import ScratchDir
from tallyhouse.spec import (
    LINEAGE_COLUMNS,
    UPDATED_AT_COLUMN,
    TOTAL_MARKER,
    TRUNCATE,
    UPSERT,
    CleanupRules,
    LoadSpec,
)

# Minimum fraction of a column's values that must match a type; the rest are treated as typos.
MIN_TYPE_RATIO = 0.8
# Minimum ratio of distinct keys to rows within sheets, and the score gain required per key column.
MIN_KEY_RATIO = 0.75
KEY_COLUMN_PENALTY = 0.15
# Candidate columns whose scores are within this tolerance are considered tied.
_TIE_TOLERANCE = 0.05

_IS_TOTAL_ROW = (
    f"coalesce(get(cells, 0) RLIKE {literal(f'(?iu)^ *{TOTAL_MARKER} *$')}, false)"
)


def infer_layouts(grid: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Infer the layout of each sheet that contains a table, returning one row per ``sheet_id``.

    The result has ``header_rows``, ``footer_rows``, ``data_rows``, ``has_total_rows``, and the
    arrays ``column_names``, ``column_types``, ``column_misfits`` (type mismatch counts across the
    layout's sheets) and ``key_columns``. ``key_share`` is the best key's uniqueness ratio within
    sheets, aggregated over the whole layout. Below ``MIN_KEY_RATIO``, ``key_columns`` is empty.
    """
    rows = grid.filter("row_no > 0").withColumn(
        "filled", expr(f"size(filter(cells, cell -> {has_value_sql('cell')}))")
    )
    below_header = null_safe_join(
        rows,
        scratch.keep(_detect_header_rows(rows)),
        ["sheet_id"],
        also="row_no > header_rows",
    )
    sheet_bounds = scratch.keep(_with_column_names(_detect_data_bounds(below_header)))
    # Select exactly the rows that a load using the inferred spec would treat as data.
    data_rows = scratch.keep(
        null_safe_join(rows, sheet_bounds.drop("column_names"), ["sheet_id"])
        .filter("row_no > header_rows AND row_no < footer_start AND filled > 0")
        .filter(f"NOT get(cells, 0) <=> {literal(TOTAL_MARKER)}")
        .transform(normalize_nulls)
        .selectExpr(
            "layout", "sheet_id", "row_no", "slice(cells, 1, width) AS cells", "kinds"
        )
    )
    column_profiles = scratch.keep(_profile_columns(data_rows))
    layout_groups = scratch.keep(_group_related_layouts(sheet_bounds))
    aligned_rows = null_safe_join(
        data_rows.filter(f"NOT {_IS_TOTAL_ROW}"), layout_groups, ["layout"]
    ).selectExpr(
        "head AS layout", "sheet_id", "transform(places, at -> get(cells, at)) AS cells"
    )
    inferred_keys = _infer_keys(
        aligned_rows, column_profiles, scratch
    ).withColumnRenamed("layout", "head")
    key_names = "array_distinct(array_compact(transform(key, at -> get(column_names, places[at]))))"
    key_columns = f"if(key_share >= {MIN_KEY_RATIO}, {key_names}, array())"
    layouts = null_safe_join(
        lookup_join(layout_groups, inferred_keys, ["head"]), column_profiles, ["layout"]
    )
    return null_safe_join(sheet_bounds, layouts, ["layout"]).selectExpr(
        "sheet_id",
        "int(header_rows) AS header_rows",
        "footer_rows",
        "has_total_rows",
        "data_rows",
        "column_names",
        "transform(column_names, (name, at) -> nvl(columns[at].type, 'string')) AS column_types",
        "transform(column_names, (name, at) -> nvl(columns[at].misfits, 0)) AS column_misfits",
        f"{key_columns} AS key_columns",
        "nvl(key_share, 0) AS key_share",
    )


def _detect_header_rows(df: DataFrame) -> DataFrame:
    """Detect each sheet's header: the text-only row with the most populated cells.

    The row qualifies only if it has more than half as many values as the most populated row.
    """
    is_text = "forall(kinds, kind -> kind IS NULL OR kind = 's')"
    candidates = df.groupBy("sheet_id").agg(
        expr(
            f"max(if({is_text}, struct(filled, -row_no AS above, cells), NULL)) AS best"
        ),
        expr("max(filled) AS fullest"),
        expr("max(size(cells)) AS width"),
    )
    has_header = "best.filled * 2 > fullest"
    return candidates.selectExpr(
        "sheet_id",
        f"if({has_header}, -best.above, 0) AS header_rows",
        f"if({has_header}, best.cells, array_repeat(string(NULL), width)) AS titles",
    )


def _detect_data_bounds(df: DataFrame) -> DataFrame:
    """Find where each sheet's data ends and only total rows or single-cell notes remain."""
    is_data = f"filled >= least(2, size(titles)) AND NOT {_IS_TOTAL_ROW}"
    sheet_bounds = df.groupBy("sheet_id", "header_rows", "titles").agg(
        expr("max(row_no) AS last_row"),
        expr(f"max(row_no) FILTER (WHERE {is_data}) AS last_data_row"),
        expr(f"count_if({is_data}) AS data_rows"),
        expr(f"min(row_no) FILTER (WHERE {_IS_TOTAL_ROW}) AS first_total_row"),
        expr(f"max(row_no) FILTER (WHERE {_IS_TOTAL_ROW}) AS last_total_row"),
    )
    # Footers are dropped regardless of content, so filter totals above the last row by marker.
    footer_start = (
        "greatest(last_data_row + 1, last_total_row + int(last_total_row < last_row))"
    )
    return sheet_bounds.filter("last_data_row IS NOT NULL").selectExpr(
        "sheet_id",
        "header_rows",
        "titles",
        "data_rows",
        "if(header_rows > 0, xxhash64(to_json(titles)), xxhash64(sheet_id)) AS layout",
        "size(titles) AS width",
        f"{footer_start} AS footer_start",
        f"int(last_row - {footer_start} + 1) AS footer_rows",
        f"coalesce(first_total_row < {footer_start}, false) AS has_total_rows",
    )


def _profile_columns(data_rows: DataFrame) -> DataFrame:
    """Build each layout's ``columns`` map from position to ``type``, ``misfits`` and ``key_rank``.

    Text columns are the preferred key candidates, followed by integers and timestamps. Amounts are
    excluded, as are row numbers, which shift whenever a row is inserted above.
    """

    def meets_type_ratio_sql(condition: str) -> str:
        return f"avg(int({condition})) >= {MIN_TYPE_RATIO}"

    def is_castable_sql(cell_type: CellType) -> str:
        return f"{cast_cell_sql('value', cell_type)} IS NOT NULL"

    # Digits stored as text, such as phone numbers, stay text.
    is_number = f"avg(int(kind = 'n')) > 0.5 AND {meets_type_ratio_sql(is_castable_sql(CellType.DECIMAL))}"
    # Whole amounts may be fractional in later loads, so only row numbers are typed as integers.
    is_row_number = "at = 0 AND NOT bool_or(contains(value, '.'))"
    inferred_type = f"""CASE
        WHEN {meets_type_ratio_sql(is_castable_sql(CellType.TIMESTAMP))} THEN 'ts'
        WHEN {is_number} THEN if({is_row_number}, 'bigint', 'dec')
        WHEN bool_and(kind = 'b') THEN 'boolean'
        ELSE 'string'
    END"""
    non_text_types = [
        cell_type for cell_type in CellType if cell_type is not CellType.TEXT
    ]
    mismatch_counts = ", ".join(
        f"'{cell_type.value}', count_if(NOT {is_castable_sql(cell_type)})"
        for cell_type in non_text_types
    )
    tracks_row_position = (
        "avg(int(try_cast(value AS BIGINT) BETWEEN 0 AND row_no)) > 0.5"
    )
    key_rank = f"""CASE
        WHEN {inferred_type} = 'string' THEN 0
        WHEN {inferred_type} <> 'bigint' AND NOT bool_or(contains(value, '.')) THEN 1
        WHEN {inferred_type} = 'bigint' AND NOT {tracks_row_position} THEN 1
    END"""
    return (
        data_rows.selectExpr(
            "layout", "row_no", "kinds", "posexplode(cells) AS (at, value)"
        )
        .filter("value IS NOT NULL")
        .withColumn("kind", expr("get(kinds, at)"))
        .groupBy("layout", "at")
        .agg(
            expr(f"{inferred_type} AS type"),
            expr(f"map({mismatch_counts})[{inferred_type}] AS misfits"),
            expr(f"{key_rank} AS key_rank"),
        )
        # The collected list is bounded because a sheet has at most 16,384 columns.
        .groupBy("layout")
        .agg(
            expr(
                "map_from_entries(collect_list((at, (type, misfits, key_rank)))) AS columns"
            )
        )
    )


def _with_column_names(sheet_bounds: DataFrame) -> DataFrame:
    normalized_name = (
        r"btrim(regexp_replace(lower(title), '[^\\p{L}\\p{M}\\p{N}]+', '_'), '_')"
    )
    base_name = f"coalesce(nullif({normalized_name}, ''), 'column')"
    reserved_names = literal_list([*LINEAGE_COLUMNS, UPDATED_AT_COLUMN])
    is_available = (
        f"array_position(names, name) = at + 1 AND name NOT IN ({reserved_names})"
    )
    unique_name = f"if({is_available}, name, concat(name, '_', at + 1))"
    return sheet_bounds.withColumn(
        "names", expr(f"transform(titles, title -> {base_name})")
    ).selectExpr(
        "* EXCEPT (titles, names)",
        f"transform(names, (name, at) -> {unique_name}) AS column_names",
    )


def _group_related_layouts(sheet_bounds: DataFrame) -> DataFrame:
    """Map each layout to a canonical layout (``head``) and locate its columns (``places``).

    Each column name votes for the largest layout, by row count, that contains it. A candidate
    becomes canonical if its votes cover more than half of the columns of both layouts; otherwise
    the layout maps to itself. ``places`` holds each canonical column's position in this layout.
    """
    layouts = sheet_bounds.groupBy("layout", "column_names").agg(
        expr("sum(data_rows) AS rows"), expr("max(header_rows) > 0 AS is_titled")
    )
    headers = layouts.filter("is_titled").selectExpr(
        "*", "explode(column_names) AS title"
    )
    largest_layout = expr(
        "max_by((layout AS head, column_names AS names), (rows, layout)) AS leader"
    )
    vote_counts = (
        null_safe_join(
            headers.select("layout", "title"),
            headers.groupBy("title").agg(largest_layout),
            ["title"],
        )
        .groupBy("layout", "leader")
        .count()
    )
    has_majority = "2 * count > greatest(size(column_names), size(leader.names))"
    position = "int(coalesce(nullif(array_position(column_names, name), 0) - 1, at))"
    return null_safe_join(
        layouts, vote_counts, ["layout"], "left", also=has_majority
    ).selectExpr(
        "layout",
        "nvl(leader.head, layout) AS head",
        f"transform(nvl(leader.names, column_names), (name, at) -> {position}) AS places",
    )


def _infer_keys(
    data_rows: DataFrame, column_profiles: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Infer each layout's ``key`` positions and ``key_share``, greedily adding one column per pass.

    A key's score combines its uniqueness within sheets with how well it distinguishes rows with
    different text values across all sheets. The second term avoids selecting a column that is
    unique in each small sheet only by chance.
    """
    text_values = "transform(cells, (cell, at) -> if(columns[at].key_rank = 0, nvl(cell, ''), ''))"
    row_counts = (
        null_safe_join(data_rows, column_profiles, ["layout"])
        .groupBy("layout")
        .agg(
            expr("count(*) AS rows"),
            expr(f"count(DISTINCT xxhash64({text_values})) AS variants"),
        )
    )
    initial_state = (
        "CAST(array() AS ARRAY<INT>) AS key",
        "0D AS key_share",
        "0D AS score",
    )
    active_layouts = scratch.keep(
        null_safe_join(column_profiles, row_counts, ["layout"]).selectExpr(
            "*", *initial_state
        )
    )
    pass_results = [active_layouts]
    while True:
        active_layouts, metrics = scratch.keep_measured(
            _extend_keys(data_rows, active_layouts), layouts="count(*)"
        )
        if not metrics["layouts"]:
            longest_key = expr(
                "max_by((sort_array(key) AS key, key_share), size(key)) AS best"
            )
            return (
                union_all(pass_results)
                .groupBy("layout")
                .agg(longest_key)
                .select("layout", "best.*")
            )
        pass_results.append(active_layouts)


def _extend_keys(data_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the best column to each key, returning only the layouts whose score improves enough."""
    key_hash = "xxhash64(transform(key, at -> nvl(get(cells, at), '')))"
    # Numeric and timestamp columns are a fallback, eligible only until the key is unique enough.
    is_eligible = f"columns[at].key_rank <= int(key_share < {MIN_KEY_RATIO})"
    is_eligible += " AND NOT array_contains(key, at)"
    candidate_values = f"transform(cells, (cell, at) -> if({is_eligible}, cell, NULL))"
    distinct_counts = (
        null_safe_join(data_rows, layouts, ["layout"])
        .selectExpr(
            "layout",
            "sheet_id",
            f"{key_hash} AS so_far",
            f"{candidate_values} AS candidates",
        )
        .selectExpr(
            "layout", "sheet_id", "so_far", "posexplode(candidates) AS (at, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("layout", "at", expr("xxhash64(so_far, value)"))
        .agg(expr("count(DISTINCT sheet_id) AS sheets"))
        .groupBy("layout", "at")
        .agg(expr("sum(sheets) AS within"), expr("count(*) AS across"))
    )
    candidate_score = "(within / rows + least(across / variants, 1)) / 2"
    candidates = (
        null_safe_join(distinct_counts, layouts, ["layout"])
        .selectExpr("*", "within / rows AS share", f"{candidate_score} AS reached")
        .filter(f"reached >= score + {KEY_COLUMN_PENALTY}")
        .withColumn("merit", expr("reached - columns[at].key_rank * 0.4"))
        .groupBy("layout")
        .agg(
            expr("max(merit) AS top"),
            expr("collect_list((at, share, reached, merit)) AS options"),
        )
    )
    # Break near-ties in favor of the leftmost column, which is most likely to be an identifier.
    best_candidate = (
        f"array_min(filter(options, one -> one.merit >= top - {_TIE_TOLERANCE}))"
    )
    updated_columns = {
        "key": expr("array_append(key, chosen.at)"),
        "key_share": col("chosen.share"),
        "score": col("chosen.reached"),
    }
    best_candidate = candidates.selectExpr("layout", f"{best_candidate} AS chosen")
    return (
        null_safe_join(layouts, best_candidate, ["layout"])
        .withColumns(updated_columns)
        .drop("chosen")
    )


def spec_from_layout(layout: Row, report: str, file_name: str) -> LoadSpec:
    """Build a spec from an :func:`infer_layouts` row: upsert if it has a key, else full reload.

    Columns with type mismatches are lenient, so the spec accepts the sheets it was inferred from.
    """
    names = layout.column_names
    lenient_columns = tuple(
        name
        for name, mismatch_count in zip(names, layout.column_misfits)
        if mismatch_count
    )
    return LoadSpec(
        report=report,
        file_name=file_name,
        columns=dict(zip(names, map(CellType, layout.column_types))),
        header_rows=layout.header_rows,
        footer_rows=layout.footer_rows,
        mode=UPSERT if layout.key_columns else TRUNCATE,
        keys=tuple(layout.key_columns),
        preprocess=CleanupRules(
            names[0] if layout.has_total_rows else None, lenient_columns
        ),
    )
