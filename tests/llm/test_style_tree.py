"""Tests for main text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import re
from collections import Counter

import pytest

from citymetrics.llm import joins, queries
from citymetrics.llm.dom import Page
from citymetrics.llm.style_tree import extract_main_text, outline_pages, site_style_tree
from citymetrics.sources.tables import read_table
from tests.llm.corpus import make_df, make_text

PAGE_SCHEMA = "page_id long, url string, html string"


def article(seed: int) -> list[str]:
    return [
        make_text(seed * 10 + part, 25 if part else 4) for part in range(2 + seed % 3)
    ]


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic tags, classes or IDs to identify its sections."""
    title, *paragraphs = article(seed)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<div><h1>The Gazette</h1><p>{make_text(-1, 200)}</p></div>
        <div><h1>{title}</h1>{body}<div>Tell your friends about us</div></div>
        <div><div><p>A reader writes {make_text(1000 + seed, 300)}</p></div></div>
        <div><p>Offer {seed % 2}</p></div><div>Served in {seed} ms</div>"""


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b> \n c&amp;&#x41;&eacute;<br>d<p>e", ["ab c&Aé d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE>a<!-- <p> -->b",
            ["ab"],
        ),
        ('<p title="a>b">1 < 2 &lt;i&gt;</p>', ["1 < 2 <i>"]),
        ("<ul><li>a<li>b</ul></div>c<table><tr><td>d<td>e<tr><td>f", list("abcdef")),
        ("<b><p>a</b>b</p><p>c<a href='", ["ab", "c"]),
        ("<div>" * 20_000 + "deep" + "<a x=" * 20_000, ["deep"]),
    ],
    ids=["inline", "unseen", "brackets", "implied ends", "misnested", "deep"],
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_entropies_match_hand_computed_values(spark):
    bodies = [
        "<p>aa</p>",
        "<p>aa</p><hr><b></b>",
        "<p>bb</p>",
        "<p>cc</p><b></b>",
        "<p>aa</p>",
    ]
    rows = [
        (n, "http://a.example/", f"<h1>same</h1>{body}")
        for n, body in enumerate(bodies)
    ]
    tree = site_style_tree(outline_pages(make_df(spark, rows, PAGE_SCHEMA))).drop(
        "node"
    )
    assert sorted(tree.collect()) == [
        (4, 1, 0.0, 0.0),
        (4, 1, 0.0, 0.75),
        (4, 2, 0.5, 1.0),
    ]


@pytest.mark.parametrize(
    ("use_names", "broadcast_bytes"), [(True, 1 << 20), (False, 0)]
)
def test_entropy_removes_boilerplate_without_semantic_markup(
    spark, monkeypatch, use_names, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    seeds = [*range(1, 21), *[1] * 15]
    rows = [
        (n, f"https://A.example/{n}", make_non_semantic_page(seed))
        for n, seed in enumerate(seeds)
    ]
    rows.append((99, "https://b.example/", "<div>Tell your friends about us</div>"))
    texts = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA), use_names=use_names
    ).drop("url")
    expected = {n: " ".join(article(seed)) for n, seed in enumerate(seeds)}
    assert dict(texts.collect()) == expected | {99: "Tell your friends about us"}


def test_handles_single_page_sites_and_edge_cases(spark):
    page_with_boilerplate = f"""<body><div class="sidebar-layout"><header><h1>Site</h1></header>
        <div id="cookieNotice">We use cookies</div><ul><li><a href="/">Home</a></ul>
        <main><article><header><h1>Title</h1></header><p>One <a href="/">link</a>.
        <div class="ad-slot">Buy</div><ul><li>An item</ul><p hidden>Unseen</p><p>Two.</p></article>
        <section id="comments"><article><p>{make_text(1, 300)}</p></article></section></main>
        <aside>More</aside><form><label>Name</label></form><footer>Legal</footer></div>"""
    long_text = make_text(2, 40_000)
    cases = [
        (1, "http://a.example/", page_with_boilerplate, "Title One link. An item Two."),
        (2, "http://b.example/", None, ""),
        (3, "http://b.example/", "", ""),
        (4, "http://c.example/", "<nav>Only a menu</nav>", ""),
        (7, "http://e.example/", '<div class="tag-cookies"><p>Bake</div>', "Bake"),
        (None, None, "plain text", "plain text"),
        (6, "no scheme", "<div>" * 3000 + "deep", "deep"),
        *[(5, "http://d.example/", f"<p>{long_text}", long_text)] * 6,
    ]
    pages = make_df(
        spark,
        [case[:3] for case in cases],
        PAGE_SCHEMA,
        "text",
        "host",
        "nodes",
        "shape",
    )
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert Counter(map(tuple, extract_main_text(pages).collect())) == expected


def test_handles_empty_table(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_main_text_query_extracts_each_article(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.1", {}
    for page in read_table(spark, data_dir, "pages").collect():
        article_html = page.html.partition("<article>")[2].partition("</article>")[0]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    rows = queries.page_main_text(spark, data_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
