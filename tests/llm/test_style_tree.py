"""Tests for main-text extraction from synthetic sites, with and without semantic markup."""

import random

import pytest

from tallyhouse.llm.style_tree import extract_main_text
from tests.llm.corpus import generate_prose, generate_sentence
from tests.support.rows import assert_same_rows, collect_column, create_df

ARTICLE_TEXT = generate_prose(random.Random(12))
# Maps HTML to the expected text. Each page is the only one on its host.
SINGLE_PAGE_CASES = {
    "<p>a &amp;lt; b&#x21; <b>c</b>d<br>e\n\t f<p>g": "a &lt; b! cd e f g",
    "<p>&lt;p&gt; 1 < 2": "<p> 1 < 2",
    '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p>kept': "kept",
    f"<header>Site</header><nav>Home</nav><div class='ad-top'>Buy</div><article><header><h1>Title"
    f"</h1></header><p>{ARTICLE_TEXT}</p><aside>More</aside><p hidden>No</p><form>Mail</form><p>See "
    f"<a href='/x' title='a>b'>this</a>.</article><div>Small print</div><section id='comments'>"
    f"<article>{ARTICLE_TEXT * 3}</article></section><footer>Legal</footer>": f"Title {ARTICLE_TEXT} See this.",
    f"<form><div class='with-sidebar'><h1>Title</h1><p>{ARTICLE_TEXT}</div></form>": f"Title {ARTICLE_TEXT}",
    f"<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><div>{ARTICLE_TEXT}</div>": ARTICLE_TEXT,
    f"<div><p>{ARTICLE_TEXT}<table><tr><td>1<td>2<tr><td>3</table><ul><li>x<li>y": f"{ARTICLE_TEXT} 1 2 3 x y",
    f"<header><h1>Site</h1></header><div class='has-sidebar'><h1>T</h1><p>{ARTICLE_TEXT}": f"T {ARTICLE_TEXT}",
    f"<div class='has-sidebar'><div>{ARTICLE_TEXT}</div><div id='sidebar'>More</div>": ARTICLE_TEXT,
    f"<article class='tag-social'><h1>T</h1><p>Short.</article><footer>{ARTICLE_TEXT}": "T Short.",
    f"<div>Short.</div><aside><article>{ARTICLE_TEXT}</article></aside>": "Short.",
    "<div>" * 3000 + "deep" + "</span>" * 3000: "deep",
    f"<p>{ARTICLE_TEXT}</p>" * 2000
    + '<a href="cut off': " ".join([ARTICLE_TEXT] * 2000),
    "<nav>only a menu</nav>": "",
    "just text": "just text",
    "": "",
    None: "",
}


def extract_page_texts(spark, urls, htmls, **options):
    pages_df = create_df(
        spark, page_id=range(len(urls)), url=urls, html=htmls
    ).repartition(3)
    return collect_column(
        extract_main_text(pages_df, **options).orderBy("page_id"), "text"
    )


def test_uses_markup_for_single_page_hosts(spark):
    urls = [f"https://site{n}.example/" for n in range(len(SINGLE_PAGE_CASES))]
    assert extract_page_texts(spark, urls, list(SINGLE_PAGE_CASES)) == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.parametrize(
    "plan", [{}, {"max_broadcast_nodes": 0}], ids=["broadcast", "joined"]
)
def test_learns_template_per_host_without_semantic_markup(spark, plan):
    rng = random.Random(13)
    notice = generate_prose(rng, 12)
    offers = [generate_sentence(rng) for _ in range(2)]
    articles = [
        [generate_prose(rng, 3), "Summary", *[generate_prose(rng, 2)] * (n % 3)]
        for n in range(24)
    ]
    htmls = [
        f"<div><div>{notice}</div><div>{offers[n % 2]}</div><div><p>{'</p><p>'.join(blocks)}</p>"
        f"</div></div><div>Page {n} of 24 | Made with care</div>"
        for n, blocks in enumerate(articles)
    ]
    urls = [f"HTTP://user@News.example:{n}/{n}" for n in range(24)]

    *same_host_texts, other_host_text = extract_page_texts(
        spark, [*urls, "//other.example"], [*htmls, htmls[0]], **plan
    )

    assert same_host_texts == [" ".join(blocks) for blocks in articles]
    assert notice in other_host_text


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    htmls = [
        f"<div>Offer {'x' * (n % 9)}</div><article>{ARTICLE_TEXT}</article>"
        for n in range(300)
    ]
    assert set(extract_page_texts(spark, ["https://a.example/"] * 300, htmls)) == {
        ARTICLE_TEXT
    }


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    ids = [None, 1, 1]
    urls = [None, "no host", "no host"]
    pages_df = create_df(
        spark, page_id=ids, url=urls, html=["<p>a", "<p>b", "<p>b"], page=ids, site=ids
    )
    expected = [
        dict(zip(("page_id", "url", "text"), row)) for row in zip(ids, urls, "abb")
    ]
    assert_same_rows(extract_main_text(pages_df), expected)
