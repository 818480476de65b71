import time

import pytest

from tillpoint.llm.page_text import render, visible_text

PAGES = [
    ("<title>T</title><h1>Head</h1><p>One<p>two <b>bold</b>\n words<br>next", "Head\n\nOne\n\ntwo bold words\nnext"),
    ("<div>a</div><div>b<span> c</span></div>d", "a\nb c\nd"),
    ("<ul><li>one<li>two<ol start=3><li>x<li>y</ol><li>three</ul>end", "- one\n- two\n  3. x\n  4. y\n- three\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Christopher<td>22</table>", "Name         N\nAnn          1\nChristopher  22"),
    ("<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>e", "a     d\n\nb  c\n\ne"),
    ('a<p hidden>no</p><p style="display: none">no<i>no</i></p><div style=\'visibility:hidden\'>no</div>b', "a\n\nb"),
    ('<script>var t="</p>";if(1<2){}</script><style>p{}</style><!-- no <p> -->yes<noscript>no</noscript>', "yes"),
    ("<pre>a\n  b   c</pre>x", "a\n  b   c\n\nx"),
    ("&copy; &amp;lt; &am 1 < 2 > 0 &#8364;", "© &lt; &am 1 < 2 > 0 €"),
    ("<p>a</div></b></p>b<nosuch>c</nosuch>", "a\n\nbc"),
    ("<dl><dt>t<dd>d<dt>u</dl>", "t\nd\nu"),
    ("<html><head><title>T</title><body><p>Hello", "Hello"),
    ("<head><meta charset=utf-8><title>T</title>\n<link rel=a><h1>Head</h1>text", "Head\n\ntext"),
    ("<head><style>p{}</style><template><p>no</p></template> plain <b>text</b>", "plain text"),
    ("<html><head> <title>T</title> </head> <body>x", "x"),
    ("<table><tr><td>a<td>b<td>c<tr><td colspan=2>Total<td>9</table>", "a  b  c\nTotal  9"),
    ("<table><tr><td>aaaa<td>bbbb<td>c<tr><td colspan='2'>Total<td>9<tr><td>x<td>y<td>z</table>", "aaaa  bbbb  c\nTotal       9\nx     y     z"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("a<dialog>no</dialog>b<dialog open>yes</dialog>", "a\nb\nyes"),
    ("<details><summary>More</summary>no<p>no</details>x<details open><summary>S</summary>yes</details>", "More\nx\nS\nyes"),
    ("<details hidden><summary>no</summary>no</details>x", "x"),
    ("", ""),
    ("   \n ", ""),
    ("<a title='x > y' href=\"/q\">link</a", "link</a"),
    (None, None),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_layout(page, text):
    assert render(page) == text


def test_long_and_deep_pages_take_linear_time():
    start = time.process_time()
    assert render("<b>" * 100_000 + "x") == "x"
    assert render("<div>" * 50_000 + "x" + "</p>" * 50_000) == "x"
    assert len(render("<table>" + "<tr><td>" * 20_000 + "y" * 100_000)) >= 100_000
    assert render("<" * 100_000) == "<" * 100_000
    assert render('<a b="' * 3_000).startswith("<a")
    assert time.process_time() - start < 30


def test_column(spark):
    pages = spark.createDataFrame([(i, *p) for i, p in enumerate(PAGES)], "id int, html string, text string")
    assert pages.where(~visible_text("html").eqNullSafe(pages.text)).count() == 0
    assert pages.limit(0).select(visible_text("html")).count() == 0
