"""Main text of made-up pages, well-formed and not."""

from __future__ import annotations

from time import perf_counter

import pytest
from hypothesis import given, settings, strategies as st

from callsift.llm.html_text import extract_text, main_text

LONG = "The mill stood by the river for as long as anyone in the valley was able to remember it."
MORE = "It was sold to the miller and to his two sons, who kept it until the flood of that spring."

RUSSIAN = "Мельница стояла у реки столько, сколько люди в долине себя помнили, и никто не знал, кто её построил."

PAGES = {
    "furniture around an article": (
        f"""<!DOCTYPE html><html><head><title>Mill</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
        <div class="cookie-notice">We use cookies on this page.</div><div id="ad-1">Buy a mill today.</div>
        <article><header><h1>The mill &amp; the flood</h1></header><p>{LONG}<p>Short.</p><p>{MORE}<br>End.</p>
        <form>Your mail <input name=m><button>Send</button></form>
        <section id="comments"><article class="comment"><p>{LONG}</p></article></section></article>
        <aside>{MORE}</aside><footer>&copy; Mill</footer></body></html>""",
        ["The mill & the flood", LONG, "Short.", f"{MORE} End."]),
    "no article element": (
        f"""<div class=menu><a href=1>One</a> <a href=2>Two</a></div><div id=content><h2>A title</h2>{LONG}
        <p>Well.</p><div>{MORE}</div></div><div><a href=3>More of this</a> <a href=4>And this</a></div>""",
        ["A title", LONG, "Well.", MORE]),
    "white space and references": (f"<main><p>\n {LONG}&nbsp;&eacute;\t&#233;&lt;b&gt; <b>x</b>y </p></main>", [f"{LONG} é é<b> xy"]),
    "a short article alone": ("<nav><a href=1>One</a></nav><article><p>Only this.</p></article>", ["Only this."]),
    "left open": (f"<article><h1>T</h1><p><b>{LONG}<br><p>{MORE}", ["T", LONG, MORE]),
    "a formula": (
        f"<article><p>{LONG} So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2 source</annotation></semantics></math> holds.</p></article>",
        [f"{LONG} So x=2 holds."]),
    "teasers below the text": (
        f"""<div id=content><h1>A title</h1><p>{LONG}</p><p>{MORE}</p></div><div class="related"><article><p>{LONG}</p></article>
        <article><a href=1>Another mill</a></article></div>""", ["A title", LONG, MORE]),
    "teasers under no name": (f"<div><p>{LONG}</p><p>{MORE}</p></div><div><article><a href=1>Another mill</a></article><article>"
                              "<a href=2>A third</a></article></div>", [LONG, MORE]),
    "an article in a wrapper named like furniture": (
        f"<div class=widget><article><h1>T</h1><p>{LONG}</p><p>{MORE}</p></article></div><p>Short.</p>", ["T", LONG, MORE, "Short."]),
    "names that only sound like furniture": (
        f"""<article><div class="post-header"><h1>A title</h1></div><section id="search-methods"><p>{LONG}</p></section>
        <div class="related-posts"><p>{MORE}</p></div><div class="share-buttons">Share this</div></article>""", ["A title", LONG]),
    "an anchor and a link left open": (f'<div><p><a name="s1">{LONG}</p><p>{MORE}</p><p>By <a href=1>Ann</p><p>{LONG}</p></div>',
                                       [LONG, MORE, "By Ann", LONG]),
    "links within an article": (f"<article><p>{LONG}</p><ul><li><a href=1>The first mill</a></li></ul><p>{MORE}</p></article>",
                                [LONG, "The first mill", MORE]),
    "a language without stop words": (f"<nav><a href=1>Дом</a></nav><div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div>", [RUSSIAN, RUSSIAN]),
    "marked sections": (f"<![foo[ x ]]><![if IE]><p>{LONG}</p><![endif]><![CDATA[ y ]]><!x>", [LONG]),
    "no markup": (LONG, [LONG]), "nothing": ("", []), "only furniture": ("<nav>Home</nav><script>x()", []),
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    html, blocks = PAGES[page]
    assert main_text(html) == "\n\n".join(blocks)


def test_every_row_stays(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "old"), (1, "u", f"<p>{LONG}</p>", "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages)
    assert sorted((r["page_id"] or 0, r["text"]) for r in got.collect()) == [(0, ""), (1, LONG), (1, LONG)]
    assert extract_text(pages.limit(0)).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "<!", "<![", "]]>", "--", "<!--", "</", "<p>", "</p>", "<a href=x>", "</div>", "<div class='ad'>", "<article>",
                                 "<script>", "</script", "&#", "&#x110000;", "&amp", "'", '"', "=", "\0", "text ", "<?", "<svg/>", "CDATA["])))
def test_no_markup_raises_an_error(parts):
    assert isinstance(main_text("".join(parts)), str)


def test_time_grows_with_the_size_of_the_page_not_its_depth():
    def seconds(depth: int) -> float:
        page, start = "<div>" * depth + LONG + "</p></div>" * depth, perf_counter()
        assert main_text(page) == LONG
        return perf_counter() - start

    assert seconds(80_000) < 20 * max(seconds(10_000), 0.01)
