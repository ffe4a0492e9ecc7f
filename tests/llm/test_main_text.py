"""Tests for main text extraction. All HTML pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadpulse.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import documents, generate_text

FIRST, SECOND, OTHER = (generate_text(Random(seed), 70) for seed in range(3))
SHORT_TEXT = "Buy this now, please."
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>One<li>Two</ul><blockquote><p>Said</blockquote><p>{SECOND}"
ARTICLE_TEXT = f"Title {FIRST} Part One Two Said {SECOND}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 8 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""
        <head><title>Site</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside><p>{OTHER}</p></aside><form><p>{OTHER}</p></form><footer>{OTHER}</footer>""",
    "class names": f"""
        <div id="cookieNotice"><p>{OTHER}</p></div><div class="post">{ARTICLE_HTML}<div class="ad-slot">{SHORT_TEXT}</div></div>
        <div class="comments">{f'<div class="comment"><p>{OTHER} {OTHER}</p></div>' * 9}</div>""",
    "names that tell nothing": f"""
        <div class="a">{LINKS_HTML}</div><div class="b">{SHORT_TEXT}</div><div class="c">{ARTICLE_HTML}</div>
        <div class="d">{f'<div class="e"><p>{SHORT_TEXT} {SHORT_TEXT}</p></div>' * 40}</div><div class="f">{SHORT_TEXT}</div>""",
    "no names at all": f"""
        <div>{LINKS_HTML}</div><div>{SHORT_TEXT}</div><div><div>{ARTICLE_HTML}</div><div><h2>Also</h2><p>{SHORT_TEXT}</p></div></div>
        <div>{f'<div><p>{SHORT_TEXT * 9}</p></div>' * 20}</div><div><p>{SHORT_TEXT}</p></div>""",
    "table layout": f"<table><tr><td>{SHORT_TEXT}<tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><p>{SHORT_TEXT}<tr><td>{SHORT_TEXT}</table>",
    "a div for each paragraph": f"<div>{SHORT_TEXT}</div><div><div>{ARTICLE_TEXT.replace(' ', '</div><div>', 3)}</div></div>",
    "wrappers with bad names": f"<body class='has-sidebar'><form><div>{ARTICLE_HTML}</div><footer>{OTHER}</footer></form>",
    "title in a header": f"<main><article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}",
    "hidden text and links": f"<article>{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>{OTHER}{LINKS_HTML}</article>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_layout(name):
    assert extract_main_text(LAYOUTS[name]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x20AC; &copy &bogus;</p>",
            "a&b <i> é€ © &bogus;",
        ),
        ("<p> un<b>believ</b>able \n\t so<br>far </p>", "unbelievable so far"),
        ("<P><b>open<br><p>never closed", "open never closed"),
        (
            "<p title='a > b'>1 < 2 <!-- <p>no</p> --> and 3 > 2</i></div>",
            "1 < 2 and 3 > 2",
        ),
        ("<p>cut off<script>never ends", "cut off"),
        (f"<p>&#{'9' * 5_000};</p>", "\ufffd"),
        ("<nav>Only a menu.</nav><footer>And a footer.</footer>", ""),
        ("plain text", "plain text"),
    ],
    ids=range(8),
)
def test_markup_edge_cases(markup, text):
    assert extract_main_text(markup) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>", "<a href='", "<!--", "<", "</p>", "<li><ul>", '<p a="', "&#1"],
)
def test_handles_long_runs_of_malformed_markup(unit):
    assert extract_main_text(
        f"<article><p>{FIRST}</p></article>{unit * 30_000}"
    ).startswith(FIRST)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <td> </a> <a> <svg/> <article> <nav> <head> < > " = & x . \n'.split(
                " "
            )
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = extract_main_text("".join(parts))
    assert text == " ".join(text.split())


def test_extracts_full_text_for_every_row(either):
    paragraphs = [generate_text(Random(seed), 50) for seed in range(5_000)]
    pages = [
        None,
        "",
        LAYOUTS["class names"],
        LAYOUTS["class names"],
        "<p>".join(["<article>", *paragraphs]),
    ]
    pages_df = documents(either, enumerate(pages), "page_id bigint, html string")
    actual = [
        text
        for _, text in sorted(
            pages_df.select("page_id", main_text(col("html"))).collect()
        )
    ]
    assert actual == ["", "", ARTICLE_TEXT, ARTICLE_TEXT, " ".join(paragraphs)]
    assert pages_df.filter("page_id < 0").select(main_text(col("html"))).isEmpty()
