"""Tests that the full article text is extracted without boilerplate from synthetic pages with different layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import queries
from tapeloom.llm.main_text import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The council met on Monday, as it does every week. After a long debate, it agreed to mend the old bridge."
SECOND_PARAGRAPH = "Work begins in May, and should take a year. Until then, a ferry will run; it is free of charge."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Bridge news\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))
PAGES = {
    "semantic": f"""<header><h1>Town Post</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article>
        <header><h1>Bridge news</h1></header>{BODY}<div class="ad-slot">Buy now, pay later.</div><footer>Tags</footer>
        </article><section id="comments"><article><p>{FIRST_PARAGRAPH * 9}</p></article></section></main>
        <aside>{SECOND_PARAGRAPH}</aside>""",
    "named": f"""<body class="comments-open"><div id="cookieNotice">{FIRST_PARAGRAPH}</div><div class="page has-sidebar">
        <div class="post"><h1>Bridge news</h1><div class="entry">{BODY}</div></div>
        <div class="sidebar">{SECOND_PARAGRAPH}</div></div>
        <form><label>Your name, please.</label><textarea><p>draft</p></textarea></form>""",
    "unnamed": f"""<div class="a"><ul>{NAV_LINKS}</ul></div><div class="b">Weather today</div>
        <div class="c"><h2>Bridge news</h2>{BODY}<ul>{NAV_LINKS}</ul></div><div class="d"><p>Town Post 2024</p></div>""",
    "table": f"""<table><tr><td class="l"><a href="/">Home</a> <a href="/x">More</a>
        <td><h3>Bridge news</h3>{BODY}</table>""",
    "in_a_form": f"""<form id="page"><nav><ul>{NAV_LINKS}</ul></nav><div><h1>Bridge news</h1>{BODY}</div>
        <div class="comments"><p>{FIRST_PARAGRAPH}</p></div><footer><p>{SECOND_PARAGRAPH}</p></footer></form>""",
    "framed": f"""<header><h1>Town Post</h1></header><div class="layout sidebar-right">
        <article class="post comments-open"><h1>Bridge news</h1>{BODY}</article><div class="sidebar"><p>{SECOND_PARAGRAPH}</div>
        <section id="comments"><h1>Replies</h1><p>{FIRST_PARAGRAPH * 9}</p></section></div>""",
    "broken": f"""<!DOCTYPE html><title>Town <p>Post</title><script>if (a < b) write("</p><p>no")</script><!-- <p>no -->
        </div><ARTICLE><h1>Bridge news</h2><p title="a > b"><b>{FIRST_PARAGRAPH}<br><p>Yes.<p>{SECOND_PARAGRAPH}<img src=""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE


def test_handles_block_elements_entities_and_whitespace():
    page = """<article><p> A&amp;B &lt;p&gt;\n\t<i>it</i>alic&nbsp;&#x1F600; <a href="x">link</a> 1 < 2<br>end
        <span class="ad"><span>no</span> no</span>s<button>Share</button>.</p><p hidden>no</p><p> </p>
        <ul><li>one<li>two</ul><blockquote><p>Said so</p></blockquote>loose<hr>tail</article>"""
    assert (
        extract_page_text(page)
        == "A&B <p> italic 😀 link 1 < 2 end s.\none\ntwo\nSaid so\nloose\ntail"
    )


def test_prefers_short_article_over_long_boilerplate():
    assert (
        extract_page_text(
            f'<div class="ad">{FIRST_PARAGRAPH}</div><article><p>a</p></article><footer>{SECOND_PARAGRAPH}</footer>'
        )
        == "a"
    )


def test_boilerplate_only_page_returns_empty_text():
    form = "<form><h1>Sign in</h1><label>Your name and your address, please.</label></form>"
    assert extract_page_text(f'<div class="menu">Home</div>{form}') == ""
    assert (
        extract_page_text(f"<aside><h1>About us</h1><p>{FIRST_PARAGRAPH}</p></aside>")
        == ""
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;x",
                "<p>",
                "</p>",
                "<li>",
                "<div",
                "</div>",
                "<svg>",
                "<!--",
                "<script>",
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string, text int"
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None, None, 0),
        (2, "u", "", 0),
        (None, "u", "é😀", 0),
        (3, "u", nested_html, 0),
        (4, "u", long_html, 0),
        (4, "u", long_html, 0),
    ]
    result = extract_main_text(spark.createDataFrame(rows, schema))
    expected_texts = ["", "", "é😀", "deep", *["\n".join([FIRST_PARAGRAPH] * 5000)] * 2]
    assert result.collect() == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_job_extracts_articles_from_sample_data(spark, samples):
    input_dir = str(samples / "sf0.01")
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, input_dir).collect()
    }
    for page in spark.read.parquet(f"{input_dir}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert texts[page.page_id] == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
