"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Exact duplicates are removed first. Each distinct line gets a MinHash signature over its character
shingles, lines that share an LSH band are compared by exact Jaccard similarity, and union-find
groups similar lines into connected components. The earliest line in each component is retained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    encode,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    text_or_empty,
    unique_column_name,
)
from tallyhouse.llm.union_find import union_find
from tallyhouse.operators.joins import null_safe_join, prefilter_by_keys

# Shingle lines in UTF-16, which allows indexing by character without scanning the line.
_ENCODING = "UTF-16LE"
_CHAR_BYTES = 2
# Shingles hashed per exploded row. Higher values mean fewer aggregation buffer updates.
_SHINGLES_PER_ROW = 8
# Low bits of a scaled shingle hash that hold its offset within a bin. The rest hold the bin index.
_OFFSET_BITS = 32
_EMPTY_BIN = f"{1 << _OFFSET_BITS}L"
_SHARD_LINES = 1024
# One column per 64-bit word of a line's parity sketch.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]
# Sentinel value. A shingle is no more likely to hash to it than to collide with another shingle.
_SEPARATOR = "0L"
# Key documents by both id and text hash so that null and duplicate ids are handled safely.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_POSITION_KEYS = [*_DOCUMENT_KEYS, "line_no"]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with similarity s shares a band with probability 1 - (1 - s ** rows) ** bands. With the
    defaults, recall is 98.5% at the threshold, 99.7% at 0.85 and 99.98% at 0.9, and slightly lower
    for lines of only a few words. Increasing ``rows`` reduces false-positive candidates; use 5 rows
    and 12 bands for more than a few terabytes of text.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 8
    rows: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(f"need a threshold in (0, 1] and positive sizes: {self}")


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with exact and near duplicates of earlier lines removed.

    Text is split on line feeds, and lines are compared with surrounding spaces trimmed. Characters
    are UTF-16 code units, and a line shorter than the shingle size forms a single shingle. Lines
    are ordered by document id (nulls first), then line number, so duplicates within a document are
    also removed.

    Blank lines are always retained, and null and empty texts are unchanged. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id
    are ordered by text hash. Texts and lines are never truncated. Other columns pass through. If
    ``removed_col`` is set, a column of that name is added with the number of removed lines.
    """
    text = text_or_empty(text_col)
    corpus = docs.select(
        quoted_col(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with StepMaterializer(docs.sparkSession) as scratch:
        lines = scratch.keep(_assign_lsh_buckets(_distinct_lines(corpus), similarity))
        near_duplicates = _find_near_duplicates(corpus, lines, similarity, scratch)
        retained = StepMaterializer(docs.sparkSession).keep(
            _get_retained_line_numbers(lines, near_duplicates)
        )

    temp_col = unique_column_name(docs, "survivors")
    join_condition = quoted_col(id_col).eqNullSafe(col(temp_col).doc_id) & (
        xxhash64(text) == col(temp_col).text_hash
    )
    joined = docs.join(
        retained.select(struct("*").alias(temp_col)), join_condition, "left"
    )
    lines_col = unique_column_name(docs, "lines")
    retained_col = unique_column_name(docs, "staying")
    annotated = joined.withColumn(lines_col, split(text, "\n")).withColumn(
        retained_col, _with_blank_lines(col(temp_col).numbers, col(lines_col))
    )
    deduped_text = array_join(
        transform(retained_col, lambda i: col(lines_col)[i]), "\n"
    )
    result_struct = struct(
        when(quoted_col(text_col).isNotNull(), deduped_text).alias("text"),
        (size(lines_col) - size(retained_col)).cast("long").alias("removed"),
    )
    # The generator blocks predicate pushdown, which could re-split the text for every line.
    deduped = annotated.withColumn(temp_col, explode(array(result_struct)))
    columns = {name: quoted_col(name) for name in docs.columns} | {
        text_col: col(temp_col).text
    }
    if removed_col:
        columns[removed_col] = col(temp_col).removed
    return deduped.select(*[column.alias(name) for name, column in columns.items()])


def _is_blank(line: Column) -> Column:
    return when(F.ascii(line) > ord(" "), False).otherwise(~line.rlike(r"\S"))


def _with_blank_lines(line_numbers: Column, lines: Column) -> Column:
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )
    return sort_array(concat(coalesce(line_numbers, array()), blank_indices))


def _distinct_lines(corpus: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by 128-bit digest, keeping the position of each first occurrence."""
    lines = (
        corpus.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(~_is_blank(col("line")))
        .withColumn("line", trim("line"))
    )
    digest_cols = [xxhash64(lit(i), "line").alias(f"digest_{i}") for i in (0, 1)]
    first_occurrences = lines.groupBy(*digest_cols).agg(
        F.min(struct(*_LINE_POSITION_KEYS, "line")).alias("first"),
        count("*").alias("copies"),
    )
    return first_occurrences.select("digest_0", "digest_1", "copies", "first.*")


def _last_shingle_start_sql(chars: str, similarity: LineSimilarity) -> str:
    return (
        f"greatest(length({chars}) - {similarity.shingle_chars * _CHAR_BYTES}, 0) + 1"
    )


def _shingle_sql(chars: str, start: str, similarity: LineSimilarity) -> str:
    return f"substr({chars}, {start}, {similarity.shingle_chars * _CHAR_BYTES})"


def _compute_minhash_bins(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's ``minima``: its minimum shingle hash in each equal-width hash bin.

    This is one-permutation MinHash (Li, Owen and Zhang, 2012), where each shingle falls in exactly
    one bin. Shingles are exploded into rows and aggregated with ``min`` because that uses codegen,
    whereas array lambdas are interpreted. Lines are already partitioned by digest, so the
    aggregation needs no shuffle.
    """
    num_bins = similarity.bands * similarity.rows
    last_start = _last_shingle_start_sql("chars", similarity)
    encoded = lines.withColumn("chars", encode("line", _ENCODING)).drop("line")
    shingle_batches = encoded.selectExpr(
        "*",
        f"explode(sequence(1, {last_start}, {_SHINGLES_PER_ROW * _CHAR_BYTES})) AS start",
    )

    def scaled_hash(index: int) -> Column:
        shingle = _shingle_sql(
            "chars", f"least(start + {index * _CHAR_BYTES}, {last_start})", similarity
        )
        return expr(f"(hash({shingle}) & ({_EMPTY_BIN} - 1)) * {num_bins}")

    hash_cols = {f"point_{i}": scaled_hash(i) for i in range(_SHINGLES_PER_ROW)}
    bin_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({name}, {_OFFSET_BITS})))" for name in hash_cols
    )

    def bin_min_sql(bin_index: int) -> str:
        offsets = ", ".join(
            f"{name} ^ {bin_index << _OFFSET_BITS}L" for name in hash_cols
        )
        filter_clause = f"FILTER (WHERE hit & shiftleft(1L, {bin_index}) <> 0)"
        return f"coalesce(min(least({_EMPTY_BIN}, {offsets})) {filter_clause}, {_EMPTY_BIN})"

    return (
        shingle_batches.withColumns(hash_cols)
        .withColumn("hit", expr(bin_mask))
        .groupBy("digest_0", "digest_1", "copies", *_LINE_POSITION_KEYS)
        .agg(expr(f"array({', '.join(map(bin_min_sql, range(num_bins)))}) AS minima"))
    )


def _assign_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Assign each distinct line a ``line_id`` and its LSH ``buckets``, one per band.

    Each empty bin of a short line is filled from the first non-empty bin in its own random probe
    order (Shrivastava, "Optimal densification", 2017). Filling from the adjacent bin instead would
    let a single changed shingle alter every band.
    """
    rank = f"shiftleft(xxhash64(number, lender), {_OFFSET_BITS})"
    ranked_value = f"if(lent = {_EMPTY_BIN}, NULL, {rank} | lent)"
    fill_value = f"array_min(transform(minima, (lent, lender) -> {ranked_value}))"
    densified = (
        f"transform(minima, (own, number) -> if(own = {_EMPTY_BIN}, {fill_value}, own))"
    )
    signatures = _compute_minhash_bins(lines, similarity).withColumn(
        "signature",
        expr(f"if(array_contains(minima, {_EMPTY_BIN}), {densified}, minima)"),
    )
    buckets = ", ".join(
        f"xxhash64({band}, slice(signature, {band * similarity.rows + 1}, {similarity.rows}))"
        for band in range(similarity.bands)
    )
    # Frequent lines get the lowest ids so they become pivots, which their variants tend to match.
    line_id = "shiftleft(bigint(-log2(copies)), 56) + monotonically_increasing_id() AS line_id"
    return signatures.selectExpr(
        line_id, *_LINE_POSITION_KEYS, f"array({buckets}) AS buckets"
    )


def _find_near_duplicates(
    corpus: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
    scratch: StepMaterializer,
) -> DataFrame:
    """Return the positions of distinct lines that share a component with an earlier line.

    Bucket members are first compared only with the bucket's pivot, which resolves a cluster of
    duplicates in linear time. Pairs still in different components are compared next, so the final
    components match those of an all-pairs comparison within each bucket.
    """
    members = scratch.keep(_find_shared_buckets(lines, scratch))
    prefiltered = prefilter_by_keys(lines, members, ["line_id"])
    candidates = scratch.keep(
        _with_text(prefiltered.join(members, "line_id", "left_semi"), corpus, scratch)
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        scored = scratch.keep(
            _with_jaccard(pairs.filter("a <> b").distinct(), candidates, similarity)
        )
        return scored.filter(col("jaccard") >= similarity.threshold).select("a", "b")

    roots = union_find(
        verify_pairs(members.selectExpr("pivot AS a", "line_id AS b")), scratch
    )
    unresolved = _find_multi_component_buckets(members, roots, scratch)
    sketches = scratch.keep(
        _compute_parity_sketches(
            candidates.join(unresolved, "line_id", "left_semi"), similarity
        )
    )
    new_edges = verify_pairs(
        _find_candidate_pairs(
            scratch.keep(unresolved.join(sketches, "line_id")), similarity
        )
    )
    if not new_edges.isEmpty():
        roots = union_find(new_edges.union(roots), scratch)

    components = roots.union(roots.select("root", "root").distinct())
    positions = candidates.join(components, expr("line_id = node")).select(
        "root", struct(*_LINE_POSITION_KEYS).alias("place")
    )
    first_positions = positions.groupBy("root").agg(F.min("place").alias("place"))
    return positions.join(first_positions, ["root", "place"], "left_anti").select(
        "place.*"
    )


def _find_shared_buckets(lines: DataFrame, scratch: StepMaterializer) -> DataFrame:
    """Return the members of multi-line buckets, with each bucket's ``size`` and ``pivot`` line."""
    entries = lines.select("line_id", explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(
        entries.groupBy("bucket")
        .agg(F.min("line_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return prefilter_by_keys(entries, shared_buckets, ["bucket"]).join(
        shared_buckets, "bucket"
    )


def _with_text(
    lines: DataFrame, corpus: DataFrame, scratch: StepMaterializer
) -> DataFrame:
    lines_by_doc = scratch.keep(
        lines.groupBy(*_DOCUMENT_KEYS).agg(
            expr("collect_list((line_id, line_no)) AS wanted")
        )
    )
    docs = null_safe_join(
        prefilter_by_keys(corpus, lines_by_doc, _DOCUMENT_KEYS),
        lines_by_doc,
        _DOCUMENT_KEYS,
    )
    docs = docs.withColumn("lines", split("text", "\n"))
    lookup_sql = (
        "transform(wanted, w -> (w.line_id, w.line_no, trim(lines[w.line_no])))"
    )
    line_texts = docs.selectExpr(
        *_DOCUMENT_KEYS, f"inline({lookup_sql}) AS (line_id, line_no, line)"
    )
    return line_texts.distinct()


def _shingle_hashes_sql(line_col: str, similarity: LineSimilarity) -> str:
    """Build a SQL expression for the 64-bit hashes of all shingles in a line.

    The outer lambda binds the encoded line, since a column would be copied for every shingle.
    """
    starts = (
        f"sequence(1, {_last_shingle_start_sql('chars', similarity)}, {_CHAR_BYTES})"
    )
    hashes = f"transform({starts}, start -> xxhash64({_shingle_sql('chars', 'start', similarity)}))"
    return f"transform(array(encode({line_col}, '{_ENCODING}')), chars -> {hashes})[0]"


def _with_jaccard(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            candidates.selectExpr(f"line_id AS {side}", f"line AS line_{side}"), side
        )
    shingled = pairs.selectExpr(
        "a",
        "b",
        *[
            f"{_shingle_hashes_sql(f'line_{side}', similarity)} AS in_{side}"
            for side in "ab"
        ],
    )
    # array_union preserves order, so the separator's position gives a's distinct count for free.
    merged = shingled.selectExpr(
        "a",
        "b",
        f"array_union(concat(in_a, array({_SEPARATOR})), in_b) AS merged",
        "size(array_distinct(in_b)) AS size_b",
    )
    b_only_count = f"size(merged) - array_position(merged, {_SEPARATOR})"
    return merged.selectExpr(
        "a", "b", f"(size_b - ({b_only_count})) / (size(merged) - 1) AS jaccard"
    )


def _find_multi_component_buckets(
    members: DataFrame, roots: DataFrame, scratch: StepMaterializer
) -> DataFrame:
    """Return the non-pivot members of buckets that span multiple components.

    Each row includes its component's ``root``, the root of the ``largest`` component in its bucket,
    and the number of ``shards`` the bucket is split into.
    """
    non_pivots = members.filter("size > 2 AND line_id <> pivot")
    labelled = scratch.keep(
        non_pivots.join(roots, expr("line_id = node"), "left").selectExpr(
            "bucket", "line_id", "coalesce(root, line_id) AS root"
        )
    )
    bucket_stats = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max((count, root)).root AS largest"),
            ceil(F.sum("count") / _SHARD_LINES).alias("shards"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return scratch.keep(
        null_safe_join(labelled, bucket_stats.drop("components"), ["bucket"])
    )


def _compute_parity_sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's count of distinct ``shingles`` and its ``parity`` sketch.

    Each shingle flips one bit. Shared shingles cancel under XOR, so the Hamming distance between
    two sketches is a lower bound on the number of shingles in which the lines differ.
    """
    hashes = f"array_distinct({_shingle_hashes_sql('line', similarity)})"
    # Codegen requires exploding a plain column, and only explode_outer evaluates it just once.
    shingled = lines.selectExpr("line_id", f"{hashes} AS hashes")
    bit_flips = shingled.selectExpr(
        "line_id", "explode_outer(hashes) AS shingle"
    ).selectExpr(
        "line_id",
        f"pmod(shiftright(shingle, 6), {len(_PARITY_COLUMNS)}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    sketch_words = bit_flips.groupBy("line_id", "word").agg(
        count("*").alias("shingles"), bit_xor("bit").alias("bits")
    )
    parity_exprs = [
        f"bit_or(if(word = {i}, bits, 0)) AS {name}"
        for i, name in enumerate(_PARITY_COLUMNS)
    ]
    return sketch_words.groupBy("line_id").agg(
        F.sum("shingles").alias("shingles"), *map(expr, parity_exprs)
    )


def _find_candidate_pairs(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the cross-component pairs in each bucket that pass the parity sketch filter.

    Only lines outside the bucket's largest component probe for matches, which avoids self-joining
    a large cluster of duplicates. These lines are replicated to every shard of the bucket so that
    shards can be joined in separate tasks.
    """
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _PARITY_COLUMNS
    )
    max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
    join_condition = expr(
        f"""x.bucket = y.bucket AND x.shard = y.shard AND (y.root = y.largest OR y.root < x.root)
        AND {hamming_distance} <= ceil({max_diff_ratio}D * (x.shingles + y.shingles))"""
    )
    all_shards = explode(expr("sequence(0, shards - 1)"))
    probe_lines = members.filter("root <> largest").withColumn("shard", all_shards)
    sharded_lines = members.withColumn("shard", pmod(xxhash64("line_id"), "shards"))
    pairs = probe_lines.alias("x").join(sharded_lines.alias("y"), join_condition)
    pair_ids = "x.line_id, y.line_id"
    return pairs.selectExpr(f"least({pair_ids}) AS a", f"greatest({pair_ids}) AS b")


def _get_retained_line_numbers(
    lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return, per document, the ``numbers`` of the lines that are earliest in their component."""
    # Store line numbers in 64-bit bitmaps. Near duplicates appear twice, so XOR clears their bits.
    bitmaps = (
        lines.select(*_LINE_POSITION_KEYS)
        .union(near_duplicates)
        .groupBy(*_DOCUMENT_KEYS, expr("line_no - line_no % 64 AS start"))
        .agg(expr("bit_xor(shiftleft(1L, line_no % 64)) AS bits"))
    )
    line_numbers = "filter(sequence(start, start + length(bin(bits)) - 1), n -> getbit(bits, n % 64) = 1)"
    return bitmaps.groupBy(*_DOCUMENT_KEYS).agg(
        expr(f"flatten(collect_list({line_numbers})) AS numbers")
    )
