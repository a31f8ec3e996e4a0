"""Main text of hand-made pages."""

import time

import pytest

from tagpulse.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies, a lot of them, for your comfort and ours.</div>
<div id="{id}"><h1>Head &amp; line</h1><p>First   <b>bold</b>
 text.<p>Second &#233; &lt;b&gt;.</p><ul><li>Item</li></ul></div>
<aside>Side</aside><div class="comments"><p>A comment that is much longer than all of the article together, says a reader of it.</p></div>
<form><label>Mail</label><input></form><footer>&copy; all</footer></body></html>"""
WANT = "Head & line\nFirst bold text.\nSecond é <b>.\nItem"


def test_article_without_its_surroundings(spark):
    odd = [None, "", "plain text", "<p>only", "<", "<div", "</div></div>x", "<nav>menu</nav>", "&amp;&nbsp;", "<p>﻿</p>" * 3]
    rows = [(i, f"http://h.example/{i}", PAGE.format(id=f"post-{i}"), "own") for i in range(5)] + [(100 + i, None, t, "own") for i, t in enumerate(odd)]
    found = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    assert len(found) == len(rows)
    assert [found[i].text for i in range(5)] == [WANT] * 5
    assert found[0].n_chars == len(WANT)
    assert [found[100 + i].text for i in (0, 1, 2, 3, 7)] == ["", "", "plain text", "only", ""]


def test_hosts_agree_on_the_container(spark):
    """A page whose comments of an unknown kind are longer than its article follows the other pages of its host."""
    page = '<div class="post"><p>{}</p></div><div class="talk"><p>{}</p></div>'
    rows = [(i, "http://h.example/", page.format("article " * 20, "talk")) for i in range(5)] + [(9, "http://h.example/", page.format("short article", "talk " * 90))]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == "short article"


def test_an_article_keeps_its_introduction_sections_list_and_table():
    many = "text " * 200
    parts = f"<h1>Head</h1><p>Introduction</p><section><p>{many}</p></section><section><ul><li>{many}</li></ul></section><table><tr><td>{many}</td></tr></table>"
    want = "\n".join(["Head", "Introduction", *[many.strip()] * 3])
    for tag in ("article", 'div class="post"'):
        page = f"<body><nav>Menu</nav><{tag}>{parts}</{tag.split()[0]}><footer>End</footer></body>"
        assert html_text.main_text(page, html_text.best_path(page)) == want
    path = html_text.best_path(f'<body><div class="post"><div class="text"><p>{many}</p></div></div></body>')
    assert html_text.main_text('<body><div class="post"><p>First</p><div class="text"><p>Second</p></div></div></body>', path) == "First\nSecond"


MANY = "word " * 300


@pytest.mark.parametrize("page, want", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>{}</p></article>', ["Title", MANY]),
    ('<form id="aspnetForm"><nav>Menu</nav><div><h1>Title</h1><p>{}</p></div></form>', ["Title", MANY]),
    ('<div class="lead"><p>Introduction</p></div><div class="body"><p>{}</p></div>', ["Introduction", MANY]),
    ('<article><p>{}</p><section id="related-work"><p>A</p></section><section id="market-share"><p>B</p></section></article>', [MANY, "A", "B"]),
    ('<article><p>{}</p><section id="comments"><p>No</p></section><div class="share">No</div></article><div class="ad">No</div>', [MANY]),
    ('<div class="site-header">No</div><div class="post"><p>{}</p></div><div class="post-comments">No</div><form><p>Mail</p></form>', [MANY]),
])
def test_nothing_of_the_article_is_lost_and_nothing_else_stays(page, want):
    page = f"<html><body>{page.format(MANY)}</body></html>"
    assert html_text.main_text(page, html_text.best_path(page)) == "\n".join(x.strip() for x in want)


@pytest.mark.parametrize("piece", [
    "x <b ", "<div><p>x</p>", "<div>", "</section><div>", '<b "><b" ', "<b \"<b '\" ' x", "<!", "<script", "<div class=a></p>", "<a href='", "&#", "<ul><li>x",
])
def test_broken_pages_take_time_in_proportion(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.perf_counter()
    html_text.main_text(page, html_text.best_path(page))
    assert time.perf_counter() - start < 10


def test_no_pages(spark):
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
