"""Tests for HTML parsing and main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from cartlake.llm import queries
from cartlake.llm.pages import dom, extraction, features, layouts, tree_crf
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_df, read_table

TITLE = "A day at the harbour"
ONE = generate_text(1, 70)
TWO = generate_text(2, 45)
THREE = generate_text(3, 90)
BOILERPLATE_TEXTS = [generate_text(seed, 60, "south") for seed in range(6)]
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
PAGES = {
    "semantic": f"""<title>{TITLE} - Daily</title><header><h1>Daily</h1><p>All that is new</p></header>
        <nav><ul>{LINKS}</ul></nav><div role="dialog"><p>{BOILERPLATE_TEXTS[0]}<button>OK</button></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{ONE}<div class="ad-slot">Buy our boats today</div>
        <p>{TWO}<aside><p>{BOILERPLATE_TEXTS[1]}</aside><p>{THREE}</article>
        <section id="comments">{"".join(f"<article><p>{text}</article>" for text in BOILERPLATE_TEXTS * 9)}</section></main>
        <footer><p>{BOILERPLATE_TEXTS[2]}</footer>""",
    "named": f"""<body class="has-comments"><form id="all"><div id="topMenu"><ul>{LINKS}</ul></div>
        <div class="page with-sidebar"><div class="post"><h1>{TITLE}</h1><div class="post-body"><p>{ONE}</p><p>{TWO}</p>
        <p>{THREE}</p></div><div class="share"><a href="#">Share</a> this</div></div>
        <div class="sidebar"><p>{BOILERPLATE_TEXTS[0]}</p></div></div><div class="siteFooter">{BOILERPLATE_TEXTS[1]}</div></form>""",
    "opaque": f"""<div class="q1"><ul>{LINKS}</ul></div><div class="q2">We store small files on your device.</div>
        <div class="q3"><div class="q4"><h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>
        <div class="q5">{"".join(f'<div class="q6"><b>Kim</b><p>{text}</p></div>' for text in BOILERPLATE_TEXTS)}</div></div>
        <div class="q7">All rights reserved</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Home</a> | <a href=/a>About</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{ONE}<br><br>{TWO}<br><br>{THREE}<tr><td colspan=2>All rights reserved</table>""",
    "fragment": f"<h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}",
}


@pytest.fixture(scope="module")
def model(spark) -> tree_crf.TreeModel:
    return extraction.train(layouts.labelled_layouts(spark, extraction.LABELLED_PAGES))


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 1, 1, 0, 4, 5, 7, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    forest = tree_crf.Forest(
        parent, depth, rng.integers(5, size=9), rng.integers(6, size=(2, 9))
    )
    model = tree_crf.TreeModel(rng.normal(size=6), rng.normal(size=(5, 2, 2)))

    def count_features(states: np.ndarray) -> np.ndarray:
        potential_indices = (4 * forest.edge + 2 * states[parent] + states)[
            forest.depth > 0
        ]
        active_features = forest.features[:, states == 1].ravel()
        return np.append(
            np.bincount(active_features, minlength=6),
            np.bincount(potential_indices, minlength=20),
        )

    labellings = np.array(list(product((0, 1), repeat=9)))
    counts = np.array([count_features(states) for states in labellings])
    weights = np.exp(counts @ np.append(model.weights, model.potentials))
    assert model.marginals(forest)[0] == pytest.approx(
        weights @ labellings / weights.sum()
    )
    assert model.gradient(forest, labellings[300]) == pytest.approx(
        counts[300] - weights @ counts / weights.sum()
    )


@pytest.mark.parametrize(
    ("markup", "runs"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp;amp; &#x41;&nbsp;&lt;p&gt;",
            ["ab c d", "e &amp; A <p>"],
        ),
        (
            '<script>"</p>x"</SCRIPT>a<!-- <p>b --><style>p{}</style><img alt="1 > 0">c',
            ["ac"],
        ),
        (
            "1 < 2 <div>a</span></p></div></div>b<div class='never closed>c",
            ["1 < 2", "a", "b", "c"],
        ),
        (f"a &#{'9' * 5000}; <!-- never closed <p>b", ["a \N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_html_like_a_browser(markup, runs):
    assert [node.text for node in dom.parse(markup).nodes if node.text] == runs


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_from_handwritten_pages(model, style):
    assert extraction.extract_batch_texts([PAGES[style]], model) == [
        f"{TITLE} {ONE} {TWO} {THREE}"
    ]


def test_extraction_precision_and_recall_on_held_out_layouts(model):
    pages = [dom.parse(layouts.Layout(seed).page()) for seed in range(5000, 5500)]
    labels = np.concatenate([features.extract_labels(page) for page in pages])
    predicted = (
        model.marginals(
            features.build_forest([features.extract_features(page) for page in pages])
        )[0]
        >= 0.5
    )
    char_counts = np.array([len(node.text) for page in pages for node in page.nodes])
    assert char_counts[predicted & labels].sum() > 0.97 * max(
        char_counts[predicted].sum(), char_counts[labels].sum()
    )


def test_extract_main_text_handles_edge_cases(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{ONE}' * 5000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{LINKS}</ul></nav><footer>All rights reserved</footer>", ""),
        (ONE, ONE),
        (f"{'<div>' * 5000}<p>{ONE}", ONE),
        (long_page, " ".join([ONE] * 5000)),
        (long_page, " ".join([ONE] * 5000)),
    ]
    pages = create_df(
        spark,
        "page_id long, html string, TEXT int, n_chars string",
        [(None, m, 1, "x") for m, _ in cases],
    )
    actual = extraction.extract_main_text(pages, model)
    assert_same_rows(
        actual, [(None, markup, text, len(text)) for markup, text in cases]
    )
    assert extraction.extract_main_text(pages.limit(0), model).collect() == []


def test_page_texts_query_returns_complete_articles(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(sample_dir, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
