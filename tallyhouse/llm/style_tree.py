"""Extract the main text of web pages using a site style tree.

The DOMs of a host's pages are merged into one tree (Yi, Liu and Li, "Eliminating noisy information
in web pages for data mining", 2003). A node is important if it varies between pages, as measured by
the entropy of its layouts (presentation) and of its phrase distribution across pages (content).
Low-importance subtrees are treated as site boilerplate and removed from each page.

The tree is a DataFrame with one row per node, built by aggregation, so a host's pages never need to
be collected in one partition. It is broadcast when small, and otherwise joined on the page key.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    lower,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from tallyhouse.llm.batches import slice_text_batches
from tallyhouse.llm.frames import (
    StepMaterializer,
    quoted_col,
    repartition_small_input,
    broadcast_helper,
    text_or_empty,
    column_type,
)
from tallyhouse.llm.html_regions import Page, Region

# Each additional layout of a node shifts this fraction of its weight from content to presentation.
_ATTENUATION = 0.1
# Importance multiplier for regions outside the article, when the page marks one.
_OUTSIDE_ARTICLE_WEIGHT = 0.4
# Allows a long text to be a page's main region even if it is duplicated elsewhere on the site.
_MIN_IMPORTANCE = 0.1

# Some sites wrap the whole page in a form, or in a container named after boilerplate it also holds.
_WRAPPER_TAGS = ("div", "section", "form", "table")
_NON_WRAPPER_MARKERS = frozenset({"comment", "comments", "related"})

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_NUMBER_PATTERN = re.compile("[0-9]+")
_PHRASE_SEPARATOR_PATTERN = re.compile(" [|·•–—-] ")
_SHORT_TEXT_CHARS = 200
_OCCURRENCES_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "feature": pa.int32(), "chars": pa.int32()})
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    *,
    max_broadcast_nodes: int = 500_000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, joining blocks with single spaces.

    A subtree is dropped if its importance is below ``threshold`` times that of the page's main
    region. Markup acts as a prior on importance and is the only signal for single-page hosts: link
    text and elements marked as menus, footers, ads, forms or comments get zero weight. Null, empty
    and textless pages yield an empty string; truncated and very long pages are parsed to the end.
    Pages without a host are treated as one site. Duplicate pages count once in the tree, but each
    gets an output row. ``max_broadcast_nodes`` affects only the query plan, not the result.
    """
    html = text_or_empty(html_col)
    site = regexp_extract(lower(text_or_empty(url_col)), _HOST_PATTERN, 1)
    keyed_pages = pages.select(
        quoted_col(id_col).alias("page_id"),
        quoted_col(url_col).cast("string").alias("url"),
        site.alias("site"),
        xxhash64(site, html).alias("page"),
        html.alias("html"),
    )
    with StepMaterializer(pages.sparkSession) as materializer:
        occurrences = materializer.keep(
            _extract_feature_occurrences(repartition_small_input(keyed_pages))
        ).selectExpr("page", "inline(seen)")
        tree, n_nodes = materializer.keep_counted(
            build_style_tree(occurrences).select("node", "importance")
        )
        if n_nodes <= max_broadcast_nodes:
            node_importance = dict(zip(*tree.toArrow().to_pydict().values()))
            extraction_input = keyed_pages
        else:
            nodes_by_page = (
                occurrences.filter("chars = 0").join(tree, "node").groupBy("page")
            )
            importance_maps = StepMaterializer(pages.sparkSession).keep(
                nodes_by_page.agg(
                    expr("map_from_entries(collect_list((node, importance))) AS nodes")
                )
            )
            # Force a sort-merge join: these maps compress so well that Spark would broadcast them.
            node_importance, extraction_input = {}, keyed_pages.join(
                importance_maps.hint("merge"), "page", "left"
            )
    return repartition_small_input(extraction_input).mapInArrow(
        partial(
            _extract_text_batches,
            broadcast_helper(pages.sparkSession, node_importance),
            threshold,
        ),
        f"page_id {column_type(keyed_pages, 'page_id')}, url string, text string",
    )


def build_style_tree(occurrences: DataFrame) -> DataFrame:
    """Compute ``presentation``, ``content`` and overall ``importance`` for nodes on multiple pages.

    Each occurrence records that a page has a ``feature`` at a ``node``: either a phrase of length
    ``chars``, or a layout when ``chars`` is 0. Entropies use the node's page count as the log base,
    so both measures are 0 if all pages are identical and 1 if all differ.
    """
    features = occurrences.groupBy("node", "feature", "chars").agg(
        count("*").alias("pages")
    )
    layout_pages = when(col("chars") == 0, col("pages"))

    def compute_entropy(weight: Column) -> Column:
        redundancy = try_divide(
            F.sum(weight * log("pages")), F.sum(weight) * log(F.sum(layout_pages))
        )
        return F.round(1 - coalesce(redundancy, lit(0)), 6)

    nodes = features.groupBy("node").agg(
        F.sum(layout_pages).alias("pages"),
        count(layout_pages).alias("layouts"),
        compute_entropy(layout_pages).alias("presentation"),
        compute_entropy(col("pages") * col("chars")).alias("content"),
    )
    content_weight = F.pow(lit(1 - _ATTENUATION), col("layouts") - 1)
    importance = content_weight * col("content") + (1 - content_weight) * col(
        "presentation"
    )
    return nodes.filter("pages > 1").withColumn("importance", importance)


def _extract_feature_occurrences(pages: DataFrame) -> DataFrame:
    schema = "page long, seen array<struct<node: long, feature: int, chars: int>>"
    page_features = pages.select("page", "site", "html").mapInArrow(
        _extract_feature_batches, schema
    )
    return page_features.dropDuplicates(["page"])


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, batch["site"].to_pylist(), batch["html"].to_pylist())


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        occurrences = pa.array(
            list(map(_extract_features, _parse_pages(batch))), _OCCURRENCES_TYPE
        )
        yield pa.record_batch({"page": batch["page"], "seen": occurrences})


def _extract_features(page: Page) -> list[tuple[int, int, int]]:
    layouts, phrases = defaultdict(list), {}
    for region in page.regions:
        layouts[region.node] += region.layout
        for text in region.texts:
            # Short texts are often templates that differ only by a date, count or name.
            is_short = len(text) < _SHORT_TEXT_CHARS
            for phrase in (
                _PHRASE_SEPARATOR_PATTERN.split(_NUMBER_PATTERN.sub("0", text))
                if is_short
                else [text]
            ):
                phrases[region.node, _hash_text(phrase), len(phrase) or 1] = None
    return [
        *[(node, _hash_text(" ".join(layout)), 0) for node, layout in layouts.items()],
        *phrases,
    ]


def _hash_text(text: str) -> int:
    return xxh32_intdigest(text.encode()) - 2**31


def _extract_text_batches(
    importance_broadcast: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        texts = []
        importance_maps = (
            batch["nodes"].to_pylist()
            if "nodes" in batch.schema.names
            else repeat(None)
        )
        for page, nodes in zip(_parse_pages(batch), importance_maps):
            node_importance = dict(nodes) if nodes else importance_broadcast.value
            selected_regions = _select_important_regions(
                page.regions, node_importance, threshold
            )
            runs = [
                text
                for region, text in page.runs
                if region is None or region in selected_regions
            ]
            texts.append(" ".join("".join(runs).split()))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_important_regions(
    regions: list[Region], node_importance: dict[int, float], threshold: float
) -> set[Region]:
    subtree_chars = _sum_subtrees(regions, {region: region.chars for region in regions})
    boilerplate = _find_boilerplate_regions(regions, subtree_chars)
    importance = {
        region: node_importance.get(region.node, 1.0)
        * (1 - region.link_chars / region.chars)
        for region in regions
        if region.chars > region.link_chars and region not in boilerplate
    }
    if not importance:
        return set()

    def score_region(region: Region) -> float:
        prior = 1 if region.in_landmark else _OUTSIDE_ARTICLE_WEIGHT
        return (
            prior
            * (region.chars - region.link_chars)
            * (importance[region] + _MIN_IMPORTANCE)
        )

    main_region = max(importance, key=score_region)
    ancestor_path = _get_ancestor_path(main_region)
    article_regions = _find_subtree_regions(
        regions, {next((r for r in ancestor_path if r.is_landmark), regions[0])}
    )
    for region in importance.keys() - article_regions:
        importance[region] *= _OUTSIDE_ARTICLE_WEIGHT * importance[main_region]

    cutoff = threshold * importance[main_region]
    weighted_chars = _sum_subtrees(
        regions, {r: r.chars * value for r, value in importance.items()}
    )
    content_chars = _sum_subtrees(
        regions, {r: r.chars for r in regions if r not in boilerplate}
    )
    noisy_regions = _find_subtree_regions(
        regions,
        {
            r for r in regions if weighted_chars[r] < cutoff * content_chars[r]
        }.difference(ancestor_path),
    )
    return {
        region
        for region, value in importance.items()
        if value >= cutoff
        and region not in noisy_regions
        and (cutoff or region in article_regions)
    }


def _find_boilerplate_regions(
    regions: list[Region], subtree_chars: Counter
) -> set[Region]:
    """Return regions in subtrees marked as boilerplate, unless the subtree wraps the article."""
    title_counts = _sum_subtrees(
        regions, {r: r.tag == "h1" or "h1" in r.layout for r in regions}
    )
    landmark_counts = _sum_subtrees(regions, {r: r.is_landmark for r in regions})
    sidebar_counts = _sum_subtrees(
        regions, {r: "sidebar" in r.names or r.tag == "aside" for r in regions}
    )

    def wraps_article(region: Region) -> bool:
        if region.is_landmark and title_counts[region]:
            return True
        if region.tag not in _WRAPPER_TAGS or not _NON_WRAPPER_MARKERS.isdisjoint(
            region.names
        ):
            return False
        has_page_structure = (
            title_counts[region]
            or landmark_counts[region]
            or sidebar_counts[region] > 1
        )
        is_article_elsewhere = (
            landmark_counts[regions[0]] > landmark_counts[region] == 0
        )
        return (
            has_page_structure
            and not is_article_elsewhere
            and 2 * subtree_chars[region] > subtree_chars[regions[0]]
        )

    return _find_subtree_regions(
        regions, {r for r in regions if r.is_furniture and not wraps_article(r)}
    )


def _sum_subtrees(regions: list[Region], values: dict[Region, float]) -> Counter:
    sums = Counter(values)
    for region in reversed(regions):
        sums[region.parent] += sums[region]
    return sums


def _find_subtree_regions(regions: list[Region], roots: set[Region]) -> set[Region]:
    subtree_regions = set(roots)
    for region in regions:
        if region.parent in subtree_regions:
            subtree_regions.add(region)
    return subtree_regions


def _get_ancestor_path(region: Region) -> list[Region]:
    path = [region]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
