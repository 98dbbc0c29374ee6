"""Main-text extraction on small pages that are made up for the test."""

from __future__ import annotations

import time

import pytest

from starmart.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style></head><body>
<header><h1>The site</h1><p>Its motto</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-banner">We use cookies &amp; more, so that you enjoy this site</div>
<main><article><header><h1>The &quot;title&quot;</h1><p class=byline>By someone</p></header>
<p>First   line<br>and a <b>bold</b>word.<p><a href="/x">A link.</a></p><p>After it.</p><div class="ad">Buy now</div>
<p>1 &lt; 2 &#233;</p><form><label>Mail</label><input><button>Go</button></form><ul><li>one<li>two</ul>
<footer>Filed under x</footer></article>
<section id="comments"><h2>Comments</h2><div class=comment><p>A comment with many words, more than the article
has in its longest paragraph.</p></div></section></main>
<aside><h3>More</h3><p>Text beside the article</p></aside><footer>&copy; us</footer><script>x="<p>no</p>"</script>"""


@pytest.fixture(scope="module")
def tree():
    return html_text.train()


def test_only_the_article_is_left(tree):
    assert html_text.main_text(PAGE, tree) == (
        'The "title"\nFirst line and a boldword.\nA link.\nAfter it.\n1 < 2 é\none\ntwo')


def test_neighbours_decide_where_no_element_names_the_article(tree):
    words = "word " * 40
    page = (f'<div><a href="/">Home</a></div><div>Our fine motto</div><div><a href="/a">A</a> <a href="/b">B</a></div>'
            f'<h1>Title</h1><p>{words}</p><p>Short one.</p><p>{words}</p><div><a href="/n">Next one</a></div>')
    assert html_text.main_text(page, tree) == f"Title\n{words.strip()}\nShort one.\n{words.strip()}"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p> \n</p>", ""), ("just text", "just text"),
    ("<article><p>Whole</p><p>Cut of<a href='x", "Whole\nCut of"), ("<article><p>a < b</p><!-- never closed", "a < b"),
    ("<article><p title='a > b'>x</p></article>", "x"), ("<article><p>1 <2</p><script>never closed", "1 <2"),
])
def test_odd_pages(tree, html, text):
    assert html_text.main_text(html, tree) == text


@pytest.mark.parametrize("part", ["<div>", "</div>", '<a "', "<!--", "<svg>", "<", "<p><li>", "<p x='"])
def test_time_grows_with_the_length_of_broken_markup(tree, part):
    start = time.monotonic()
    html_text.main_text(part * 100_000, tree)
    assert time.monotonic() - start < 20


def test_every_row_has_its_text(spark):
    schema = "page_id bigint, url string, html string, text string"
    pages = spark.createDataFrame(
        [(1, "u", "<article>x</article>", "clash"), (1, "u", "<article>x</article>", None), (None, None, None, None)], schema)
    assert sorted(html_text.extract_main_text(pages).collect(), key=str) == [(1, "u", "x"), (1, "u", "x"), (None, None, "")]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0
