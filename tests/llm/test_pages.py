"""All pages here are made up for the test, but for those of the pages table."""

import re
from html import unescape

import pytest

from tickstream.llm.pages import extract_text, text_blocks
from tickstream.llm.shared import read

LONG = "The harbour was closed for a week after the storm, and the boats stayed out in the bay until the pilots came back. "
SECOND = "Nobody had expected the repairs to take so long, least of all the people who sell fish in the market behind it. "

PAGES = {
    "named elements": (
        f"<body class='has-sidebar'><header><a href=/>Home</a><p>Daily news</header><nav><ul><li><a>News<li><a>Sport</ul></nav>"
        f"<div class='cookie-notice'>{SECOND}</div><article><header><h1>Harbour  closed</h1></header><p>{LONG}<p>Why?"
        f"<div class=ad>Buy boats now</div><p>{SECOND}<form><label>Mail</label><button>Subscribe</button></form></article>"
        f"<section id=comments><article><p>{LONG}</article></section><aside><h2>More</h2><p>{LONG}</aside><footer>&copy; 2026</footer>",
        ["Harbour closed", LONG, "Why?", SECOND],
    ),
    "plain elements": (
        "<div><a>Home</a></div><div><a>News</a></div><div><a>All sport</a></div>"
        f"<div>Harbour closed after the storm</div><div>{LONG * 3}</div><div>{SECOND * 2}</div><div>{LONG}</div>"
        "<div><a>Older</a></div><div><a>Newer posts</a></div>",
        ["Harbour closed after the storm", LONG * 3, SECOND * 2, LONG],
    ),
    "links in a text": (f'<main><p>{LONG}<a href="x>y">the bay</a>, {SECOND}</main>', [LONG + "the bay, " + SECOND]),
}


def squeeze(text):
    return " ".join(text.split())


@pytest.mark.parametrize("name", PAGES)
def test_layouts(spark, name):
    html, want = PAGES[name]
    pages = spark.createDataFrame([(1, "u", html, "x")], "page_id long, url string, html string, text string")
    (row,) = extract_text(pages).collect()
    assert row["text"] == "\n".join(map(squeeze, want))
    assert row["n_chars"] == len(row["text"])


def test_markup():
    text = lambda html: [b.text for b in text_blocks(html)]
    assert text("a<br>b <b>c</b>d &amp; &eacute;&#33;&am<p>\t e&nbsp;\n f") == ["a b cd & é!&am", "e f"]
    assert text('x<script>var t="</p><p>";</script>y<!-- <p> -->z<style>p{}</style>') == ["xyz"]
    assert text("1 < 2 <p>3 > 2") == ["1 < 2", "3 > 2"]
    assert text("a<script>b") == ["a"] and text("a<p title='b") == ["a"] and text("a<!-- b") == ["a"] and text("a</") == ["a"]
    assert text("") == text("<p></p>") == text(" \n ") == []
    assert text("<div>" * 20000 + "deep" + "</p>" * 20000 + "<i '" * 20000) == ["deep"]


def test_articles_of_all_pages(spark, sf001):
    """The tree never saw these pages; their article elements tell what it should find."""
    for row in extract_text(read(spark, sf001, "pages")).join(read(spark, sf001, "pages"), "page_id").collect():
        article = re.search("<article>(.*?)</article>", row["html"], re.DOTALL)[1]
        blocks = [squeeze(unescape(re.sub("<[^>]*>", " ", b))) for b in re.split("</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(b for b in blocks if b)


def test_odd_rows(spark):
    schema = "page_id long, url string, html string"
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (None, "u", "<article>" + "word " * 50_000)]
    got = sorted((r["n_chars"], r["text"][:4]) for r in extract_text(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, ""), (0, ""), (0, ""), (249_999, "word")]
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
