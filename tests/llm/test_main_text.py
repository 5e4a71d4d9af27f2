"""Tests for article text extraction on synthetic pages and the sample dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.main_text import extract_main_text, extract_article_text
from tallyhouse.llm.queries import page_articles
from tests.llm.corpus import connect_duckdb, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows

ONE, TWO, THREE = (
    f"Paragraph {n} tells, at some length, what happened, and why it matters to us."
    for n in (1, 2, 3)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
NOISE = "Not the story, but long, wordy, and full of commas, on and on, " * 4
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you might like</a></li>'
    for n in range(12)
)
HTML_FRAGMENTS = [
    "<a href>",
    *'<p> </p> <div> </div> </a> <li> <td> <h1> <!-- <script> < & =" x, <br>'.split(),
]

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>"
    f"{BODY}<footer>{NOISE}</footer></article><aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "class names": f'<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post"><h1>Title</h1>'
    f'{BODY}<div class="share">Share</div></div><div class="side-bar sidebar"><p>{NOISE}</p></div></div>',
    "no hints": f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2>{BODY}</div><div>All rights reserved.</div>",
    "long comments": f'<div class="entry"><h1>Title</h1>{BODY}<section id="comments">'
    f"{f'<p>{NOISE}</p>' * 9}</section></div>",
    "meaningless names": f'<div class="q1">We store cookies, as you know, to measure, improve, and advertise.</div>'
    f'<div class="q2"><h1>Title</h1>{BODY}</div><div class="q3">{f"<div><b>Kim</b><p>{ONE} {TWO}</p></div>" * 3}</div>',
    "advert and form inside": f'<article><h1>Title</h1><p>{ONE}</p><div class="ad-slot">{NOISE}</div><p>{TWO}</p>'
    f"<form><p>{NOISE}</p><input></form><ul>{LINKS}</ul><p hidden>{NOISE}</p><p>{THREE}</p></article>",
    "split in siblings": f'<div><h1>Title</h1><div class="x"><p>{ONE}</p><p>{TWO}</p></div><div class="y">Buy now</div>'
    f'<div class="x"><p>{THREE}</p></div></div><div><ul>{LINKS}</ul></div>',
    "divs as paragraphs": f"<div>{LINKS}</div><div><div>Title</div><div>{ONE}</div><div><div>{TWO}</div></div>"
    f"<div>{THREE}</div></div>",
    "table and breaks": f"<table><tr><td><ul>{LINKS}</ul><td><b>Title</b><br><br>{ONE}<br> <br>{TWO}<p>{THREE}</table>",
    "wrapped in a form": f'<form><div class="menu">{NOISE}</div><div><h1>Title</h1>{BODY}</div></form>',
    "unclosed tags": f"<UL><LI><A HREF=/>Home<LI><A HREF=/b>News</UL><DIV><H1>Title</H2><P><B>{ONE}<P>{TWO}<P>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title><script>x = '<p>{NOISE}</p>'</script></head><body>{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n") == ["Title", ONE, TWO, THREE]


def test_handles_entities_whitespace_and_inline_markup():
    page = (
        '<article><p title="a > b"> Fish &amp;\n\tchips&nbsp; &#233;&#x20AC; &lt;b&gt; un<i>bro</i>ken'
        "<!-- <p>no</p> --><br>1 < 2</p><p> </p>"
        f'<ul><li>see <a href="/">this</a> item</li></ul><p>&#{"9" * 5000};</p></article>'
    )
    assert (
        extract_article_text(page)
        == "Fish & chips é€ <b> unbroken 1 < 2\nsee this item\n�"
    )


def test_selects_first_container_on_tie():
    assert (
        extract_article_text(
            "<article><p>first</p></article><article><p>other</p></article>"
        )
        == "first"
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div><span>" * 30_000 + "deep"
    long_html = f"<article>{BODY * 10_000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (4, f"<nav>{LINKS}</nav>"),
        (5, nested_html),
        (5, nested_html),
        (6, long_html),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    ).selectExpr("*", "1 as text")
    long_text = "\n".join([ONE, TWO, THREE] * 10_000)
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (4, ""),
        (5, "deep"),
        (5, "deep"),
        (6, long_text),
    ]
    assert_same_rows(
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text"), expected
    )
    assert extract_main_text(pages_df).columns == pages_df.columns
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_articles_matches_sample_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, markup in (
        connect_duckdb(sample_dir("sf0.1"))
        .sql("select page_id, url, html from pages")
        .fetchall()
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir("sf0.1")).collect(), expected)
