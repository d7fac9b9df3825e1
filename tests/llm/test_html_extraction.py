"""Test message passing against exhaustive enumeration, and extraction on synthetic page layouts."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from caserelay.llm.corpus import read_corpus
from caserelay.llm.dom import DomForest
from caserelay.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    compute_marginals,
)
from caserelay.llm.layouts import generate_synthetic_page
from tests.llm.texts import generate_prose, table, with_conflicting_columns

FIRST, SECOND, OTHER = (f"{generate_prose(seed, 60)}." for seed in range(3))
LINKS = "<ul>" + "<li><a href='/a'>Home page</a>" * 4 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short<p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort\n{SECOND}"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <aside>{OTHER}</aside><footer>By us</footer></article><p>More soon</p></main>
        <form><label>Mail</label><input><button>Go</button></form><footer>{OTHER}</footer>""",
    "named": f"""<div id=cookieNotice><p>{OTHER}</div><div class="page has-sidebar">
        <div class="post-content">{BODY}<div class="ad-slot">{OTHER}</div></div>
        <div class=sidebar><p>{OTHER}</div></div>""",
    "long comments": f"""<article>{BODY}<section id=comments><h2>Replies</h2>
        {f"<article><div class=text><p>{OTHER}</div></article>" * 40}</section></article>""",
    "own header": f"""<article><header><h1>Title</h1><p>By us, today</p></header>
        <div><p>{FIRST}<p>Short<p>{SECOND}</div>{LINKS}</article>""",
    "inside a form": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "no cues": f"""<div>{LINKS}</div><div>We use cookies.</div><div><div>Title</div>
        <div>{FIRST}</div><div>Short</div><div>{SECOND}</div></div><div>Call us today</div>""",
    "unnamed comments": f"""<div>{LINKS}</div><div>{BODY}</div>
        <div>{f"<div><a href=u>Reader</a><p>{OTHER}</p></div>" * 6}</div>""",
    "teasers": f"<article class='comments-open'>{BODY}</article><article><p>{OTHER}</article>",
    "title apart": f"""<div id=top>{LINKS}</div><div><h1>Title</h1>
        <div class=text><p>{FIRST}<p>Short<p>{SECOND}</div></div><div>{OTHER}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Us</table>",
}


@pytest.fixture(scope="module")
def model(spark, medium_dir) -> ContentModel:
    return ContentModel.fit(read_corpus(spark, medium_dir, "pages"))


def extract_texts(spark, model: ContentModel, pages) -> list[str]:
    rows = model.extract(table(spark, enumerate(pages), "page_id html")).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in sorted(rows)]


def test_marginals_match_exhaustive_enumeration():
    forest = DomForest(["<div><p>a</p>b</div>", "c"])
    rng = np.random.default_rng(0)
    nodes = np.arange(len(forest.parent))
    children = np.flatnonzero(forest.parent >= 0)
    node_scores = rng.normal(size=(len(nodes), 3))
    edge_scores = rng.normal(size=(3, 3))
    node_totals = np.zeros_like(node_scores)
    edge_totals = np.zeros_like(edge_scores)
    for assignment in map(np.array, product(range(3), repeat=len(nodes))):
        edge_states = assignment[forest.parent[children]], assignment[children]
        weight = np.exp(
            node_scores[nodes, assignment].sum() + edge_scores[edge_states].sum()
        )
        node_totals[nodes, assignment] += weight
        np.add.at(edge_totals, edge_states, weight)
    for actual, expected in zip(
        compute_marginals(forest, node_scores, edge_scores), (node_totals, edge_totals)
    ):
        assert actual == pytest.approx(expected / node_totals[0].sum())


def test_extracts_article_from_unseen_layouts(spark, model):
    actual = dict(zip(PAGE_LAYOUTS, extract_texts(spark, model, PAGE_LAYOUTS.values())))
    assert actual == dict.fromkeys(PAGE_LAYOUTS, ARTICLE)


def test_preserves_article_text_in_boilerplate_like_markup(spark, model):
    fragments = {
        "<p>found him <span class='legal-term'>not</span> guilty": "found him not guilty\n",
        "<section id=discussion><h2>Discussion</h2><p>It held.</section>": "Discussion\nIt held.\n",
        "<h2 id='related-work'>Related work</h2>": "Related work\n",
        "<h2 id='social-impact'>Social impact</h2>": "Social impact\n",
        "<section><header><h2>Methods</h2></header><p>We asked.</section>": "Methods\nWe asked.\n",
        "<table><tr class='header'><th>Year<tr><td>2020</table>": "Year\n2020\n",
        "<pre><code><span class='hljs-comment'># add up</span></code></pre>": "# add up\n",
        "<p>Read on <span class=ad>Buy now</span>": "Read on\n",
        "<div><span class=share>Tell a friend</span></div>": "",
        f"<div id=related><h3>More</h3>{LINKS}</div><div id=social>Follow us</div>": "",
    }
    pages = [
        f"<nav>{LINKS}</nav><article>{BODY}{fragment}<p>{OTHER}</article>"
        for fragment in fragments
    ]
    assert extract_texts(spark, model, pages) == [
        f"{ARTICLE}\n{text}{OTHER}" for text in fragments.values()
    ]


def test_trained_model_outperforms_prior_on_unseen_pages_and_ties_exclude_text(
    spark, model
):
    articles = [
        "\n".join(
            f"{generate_prose(9 * seed + line, 3 + 17 * line % 50)}."
            for line in range(2 + seed % 7)
        )
        for seed in range(300)
    ]
    pages = [
        generate_synthetic_page(article, [FIRST, OTHER], seed)
        for seed, article in enumerate(articles)
    ]
    trained_matches, prior_matches = (
        sum(map(str.__eq__, extract_texts(spark, candidate, pages), articles))
        for candidate in (model, ContentModel.prior())
    )
    assert trained_matches > prior_matches

    neutral_params = np.zeros_like(model.parameters)
    neutral_params[-3:, 0] = -1e4
    assert extract_texts(spark, ContentModel(neutral_params), ["even odds"]) == [""]


@pytest.mark.parametrize("unclosed", ["<font>", "<div>"])
def test_extraction_is_independent_of_nesting_depth(spark, model, unclosed):
    page = f"""<nav><div><p>{OTHER}</div></nav><article>{BODY}<div hidden><p>{OTHER}</div></article>
        <footer><p>{OTHER}</footer>"""
    pages = [unclosed * depth + page for depth in (0, 511, 2_000)]
    assert extract_texts(spark, model, pages) == [ARTICLE] * 3


def test_handles_malformed_unusual_and_large_html(spark, model):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain 1 < 2": "plain 1 < 2",
        "<article><P title='a>b'> a&amp;lt;\n\t<b>b</b><i>c</i> &#x1F600;<br>d</i></div><p": (
            "a&lt; bc 😀\nd"
        ),
        "<article>a<!-- <p>x --><script>'</p>'</SCRIPT >b <span hidden>x</span> c<style>x": "ab c",
        "<article><p>Read <a href=/x/>this</a>.<p><a href=y>More</a></article>": "Read this.\nMore",
        f"<article>{'<div>' * 20_000}deep": "deep",
        f"<article>{f'<p><b>{FIRST}' * 3_000}</article><footer>x": "\n".join(
            [FIRST] * 3_000
        ),
    }
    assert extract_texts(spark, model, expected) == list(expected.values())


def test_learns_to_exclude_headlines_from_custom_labels(spark):
    def make_labeled_page(seed: int) -> tuple:
        lines = [
            f"{generate_prose(seed + seed_offset, 50)}." for seed_offset in (0, 500)
        ]
        markup = f"<article><h1>{generate_prose(seed, 3)}</h1><p>{'<p>'.join(lines)}</article>"
        return seed, markup, "\n".join(lines)

    model = ContentModel.fit(
        table(spark, map(make_labeled_page, range(40)), "page_id html main_text")
    )
    _, pages, without_headlines = zip(*map(make_labeled_page, range(100, 120)))
    assert extract_texts(spark, model, pages) == list(without_headlines)


def test_extracts_article_from_every_corpus_page(spark, medium_dir):
    expected = {}
    for page in read_corpus(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected[page.page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert (
        dict(extract_main_text(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages = with_conflicting_columns(
        table(spark, [(None, BODY)] * 2 + [(1, None)], "page_id html"),
        "text n_chars task",
    )
    actual = ContentModel.fit(pages).extract(pages).collect()
    assert [(row.text, row.task) for row in actual] == [(ARTICLE, "mine")] * 2 + [
        ("", "mine")
    ]
    assert ContentModel.fit(pages.limit(0)).extract(pages.limit(0)).collect() == []
