"""Page extraction on hand-written pages, made up for the test."""

import time

import pytest

from shoptrail.llm import pages


@pytest.fixture(scope="module")
def field():
    return pages.trained_field()


@pytest.mark.parametrize(("page", "texts"), [
    ("""<p title="5"">one</p><p class=x' >two</p><p class=x'>isn't it</p>""", ["one", "two", "isn't it"]),
    ("""<p a="x>open</p><p>b</p>""", ["open", "b"]),
    ("""<p title="a > b" data-x='"'>c</p>""", ["c"]),
    ("<p>a < b, c > d and 1 <2 &lt;p&gt;</p>", ["a < b, c > d and 1 <2 <p>"]),
    ("a<svg/>b<svg><title>no</title></svg>c<img alt='x>y'>d", ["abcd"]),
    ("<!-->a<!-- <p>no</p> --!>b<!doctype x>c</ x>d", ["abcd"]),
    ("""<script>"<p>no</p>"</script >a<STYLE x=">">no</STYLE>b<script>no""", ["ab"]),
    ("<div>a<p>b<p>c</i></div>d</div></p>e", ["a", "b", "c", "d", "e"]),
    ("", []), ("<", ["<"]), ("<p", []), ("</", []),
])
def test_markup_is_read_as_browsers_do(page, texts):
    assert [block.text for block in pages.blocks(page)] == texts


ARTICLE = """<html><head><title>T</title></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<article class="post"><h1>Further reading on mills</h1>
<p title="the 5" wheel">These guides helped us when we rebuilt
the wheel last spring.</p>
<ul><li><a href="/a">How water wheels work</a></li><li><a href="/b">Choosing oak for the paddles</a></li></ul>
<p class=end'>Write to us if you&#39;d add others.</p></article>
<aside class="sidebar"><ul><li><a href="/x">Most read today</a></li></ul></aside>
<div class="comments"><p>I built one of these with my father. It still turns.</p></div>
<footer>&copy; Mill</footer></body></html>"""


def test_article_keeps_its_links_and_loses_what_surrounds_it(field):
    assert field.main_text(ARTICLE).split("\n") == [
        "Further reading on mills",
        "These guides helped us when we rebuilt the wheel last spring.",
        "How water wheels work",
        "Choosing oak for the paddles",
        "Write to us if you'd add others.",
    ]


@pytest.mark.parametrize("piece", ["<a ", "<", '<a b="', "<!x ", "<!--", "<script ", "</script ", "<p a='\"", "<svg ", "<div>"])
def test_broken_pages_take_time_linear_in_their_size(piece):
    start = time.perf_counter()
    pages.blocks(piece * 200_000 + "</q>" * 1000)
    assert time.perf_counter() - start < 20


def test_empty_table_and_null_page(spark, tmp_path):
    rows = spark.createDataFrame([(1, "u", None), (2, None, ARTICLE), (2, None, ARTICLE)], "page_id long, url string, html string")
    rows.write.parquet(str(tmp_path / "a" / "pages.parquet"))
    rows.limit(0).write.parquet(str(tmp_path / "b" / "pages.parquet"))
    found = sorted(tuple(r)[:1] + (r.n_chars,) for r in pages.page_texts(spark, str(tmp_path / "a")).collect())
    assert found[0] == (1, 0) and found[1] == found[2] and found[1][1] > 100
    assert pages.page_texts(spark, str(tmp_path / "b")).count() == 0
