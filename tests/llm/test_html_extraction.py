"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import sort_rows, generate_text, read_table_rows
from tests.support.results import values
from tests.support.tables import create_df
from tillworks.llm.dom import extract_paragraphs, parse
from tillworks.llm.html_extraction import (
    extract_main_text,
    label_pages,
    main_texts,
    train_extractor,
)
from tillworks.llm.tables import read_corpus
from tillworks.llm.tree_model import TreeModel, Forest

FIRST = generate_text(0, 60)
SECOND = generate_text(1, 45)
THIRD = generate_text(2, 70)
CHATTER = generate_text(3, 25)
ARTICLE_BODY_HTML = f"<h1>Tides &amp; moons</h1><p>{FIRST}<p>Yes.<h2>More</h2><p>{SECOND} <a href=x>here</a>."
ARTICLE_END_HTML = f"<ul><li>One<li>Two</ul><p><a href=y>Source</a></p><p>{THIRD}</p>"
MAIN_TEXT = "\n\n".join(
    [
        "Tides & moons",
        FIRST,
        "Yes.",
        "More",
        f"{SECOND} here.",
        "One",
        "Two",
        "Source",
        THIRD,
    ]
)
LINKS = "<ul>" + "<li><a href='/a'>Some other page</a></li>" * 6 + "</ul>"

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><p>All the news</p></header><nav>{LINKS}</nav>
        <main><article>{ARTICLE_BODY_HTML}<aside><p>{CHATTER}</p></aside>{ARTICLE_END_HTML}
        <footer>Filed under moons</footer></article>
        <section id="comments">{f"<article><p>{CHATTER}</p></article>" * 200}</section></main>
        <form><p>Sign up for our letter</p><button>Go</button></form><footer>{CHATTER}</footer>""",
    "named": f"""<div id="cookieBanner"><p>{CHATTER}</p></div><div class="top-menu">{LINKS}</div>
        <div class="layout has-sidebar"><div class="entry">{ARTICLE_BODY_HTML}<div class="ad">{CHATTER}</div>
        <p style="display: none">Unseen</p>{ARTICLE_END_HTML}</div>
        <div class="sidebar"><p>{CHATTER}</div></div>
        <div class="comment-list"><div><b>Ann</b><p>{CHATTER}</p></div></div>
        <div id=footer>{"© Us <span class=dot>·</span> " * 30}</div>""",
    "nameless": f"""<div class="a1">{LINKS}</div>
        <div class="a2"><div class="a3">{ARTICLE_BODY_HTML}{ARTICLE_END_HTML}</div>
        <div class="a4"><h3>Read on</h3>{LINKS}</div></div>
        <div class="a5"><p>{CHATTER}</p></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_BODY_HTML}{ARTICLE_END_HTML}<tr><td>All rights reserved</table>",
    "in a form": f"<form><nav>{LINKS}</nav><article>{ARTICLE_BODY_HTML}{ARTICLE_END_HTML}</article><p>Imprint</p></form>",
    "teasers": f"""<article>{ARTICLE_BODY_HTML}{ARTICLE_END_HTML}<div>{LINKS}</div></article>
        {f"<article><h2><a href=z>Next</a></h2><p>{CHATTER}</p></article>" * 3}""",
    "bare": ARTICLE_BODY_HTML + ARTICLE_END_HTML,
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_extractor(label_pages(read_corpus(spark, small_dir, "pages")))


def test_extracts_main_text_from_unseen_layouts(spark, model):
    pages = create_df(spark, "design string, html string", PAGE_LAYOUTS.items())
    extracted = values(extract_main_text(pages, model), "design", "text")
    assert dict(extracted) == dict.fromkeys(PAGE_LAYOUTS, MAIN_TEXT)


def test_handles_edge_case_pages(cramped, model):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>let a = '<p>no</p>'": "",
        f"<nav>{LINKS}</nav><article></article><footer>{CHATTER}</footer>": "",
        FIRST: FIRST,
        f"<article><h1>Cut</h1><p>{FIRST}</p><p class='of": f"Cut\n\n{FIRST}",
        f"<article>{f'<p>{FIRST}' * 5000}": "\n\n".join([FIRST] * 5000),
        f"{'<div>' * 3000}<article><p>{FIRST}": FIRST,
        f"<article><p>{FIRST}{'<div><img></div>' * 2000}": FIRST,
        f"<article><p>{FIRST}{f'<p class=comment>{CHATTER}' * 500}": FIRST,
        f"<article><h1>Up</h1><p>Yes.{f'<div class=comment>{CHATTER}</div>' * 500}": "Up\n\nYes.",
    }
    rows = [(None, page, "clash") for page in expected] * 2
    pages = create_df(cramped, "page_id bigint, html string, text string", rows)
    extracted = values(extract_main_text(pages, model), "html", "text")
    assert extracted == sort_rows([*expected.items()] * 2)


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, "html string", [])
    assert values(extract_main_text(pages, train_extractor(label_pages(pages)))) == []


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert values(main_texts(spark, medium_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> <i>c</i><br>d<p>e", ["ab c d", "e"]),
        ("<div>a<p>b</p>c</div></div></p>d", ["a", "b", "c", "d"]),
        ("<P title='1 > 0'>1 < 2 &lt;p&gt; &#233;&#x41;&nbsp; x", ["1 < 2 <p> éA x"]),
        ("a<!-- <p>b</p> --><STYLE>p{}</Style ><script>'</p>'</script>c<!-- d", ["ac"]),
        ("<span class=x>a</span> <span class=y>b</span>", ["a b"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(extract_paragraphs(parse(page)).values()) == blocks


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 3, 0, -1, 6])
    kinds = rng.integers(0, 2, 8)
    features = rng.normal(size=(8, 2))
    model = TreeModel(*rng.normal(size=(2, 2)))
    states = np.array(list(product((0, 1), repeat=8)))
    potentials = states * model.potentials[kinds]
    scores = states @ features @ model.weights + (potentials * states[:, parents]) @ (
        parents >= 0
    )
    expected = np.exp(scores) @ states / np.exp(scores).sum()
    assert np.allclose(model.marginals(Forest(parents, kinds, 2), features), expected)
