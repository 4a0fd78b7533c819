"""Main text of hand-made pages."""

import time

import pytest
from pyspark.sql import functions as F

from runlens.llm.html_text import main_text, page_text

LONG = "A long sentence about the harvest, the weather and the price of grain. " * 4

PAGE = f"""<!DOCTYPE html><html><head><title>Grain</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><header><h2>The Daily</h2></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies. <button>OK</button></div><div class="ad">{LONG}</div>
<article><h1>Grain &amp; rain</h1><p><b>First{chr(10)}  part.<br><p>{LONG}</p><p>Of.</p><p>Fish&nbsp;&#8212; chips &lt;3</p>
<form><p>Mail: <input name=m></p></form><aside>Read more</aside><ul><li>One<li>Two</ul>
<section id="comments"><p>{LONG}</p></section></article>
<aside><p>{LONG}</p></aside><footer>&copy; 2026</footer>"""

TEXT = "\n\n".join(["Grain & rain", "First part.", LONG.strip(), "Of.", "Fish \u2014 chips <3", "One", "Two"])


def test_article_only():
    assert main_text(PAGE) == TEXT


def test_region_without_article_element():
    page = (f'<body><div id="top"><a href="/">Home</a> <a href="/x">More</a></div><div><h1>Head</h1><p>{LONG}</p><p>Of.</p>'
            f'<p>{LONG}</p></div><div><a href="/1">1</a><a href="/2">2</a></div></body>')
    assert main_text(page) == "\n\n".join(["Head", LONG.strip(), "Of.", LONG.strip()])


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "word " + "</div>" * 3000
    pages = [(1, None), (2, ""), (3, "no tags at all"), (4, "<p>"), (5, "<b>a"), (6, "<!-- x -->"), (7, deep),
             (8, "<article>" + "<p>line</p>" * 20000), (9, PAGE), (9, PAGE)]
    frame = spark.createDataFrame(pages, "page_id long, html string")
    got = [(r.page_id, r.text) for r in frame.select("page_id", page_text(F.col("html")).alias("text")).collect()]
    assert got == [(1, ""), (2, ""), (3, "no tags at all"), (4, ""), (5, "a"), (6, ""), (7, "word"),
                   (8, "\n\n".join(["line"] * 20000)), (9, TEXT), (9, TEXT)]
    assert frame.limit(0).select(page_text(F.col("html"))).collect() == []


def test_article_in_sibling_containers():
    parts = [f"<p>{LONG}</p>" * 3, f"<p>{LONG}</p>" * 2]
    text = "\n\n".join([LONG.strip()] * 5)
    for tag in ("section", "div", "article"):
        first, second = (f"<{tag}>{part}</{tag}>" for part in parts)
        assert main_text(f"<body><nav>Home</nav><div>{first}{second}</div></body>") == text
        assert main_text(f"<body><main><h1>Head</h1>{first}{second}</main></body>") == f"Head\n\n{text}"
    assert main_text(f"<main><h1>Head</h1><article>{parts[0]}{parts[1]}</article></main>") == f"Head\n\n{text}"


def test_wrapper_with_a_marking_class():
    comments = f'<div class="comments"><article><p>{LONG}</p></article></div>'
    for name in ("content has-sidebar", "no-comments"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{name}"><{tag}><h1>Head</h1><p>{LONG}</p></{tag}>{comments if tag != "div" else ""}</div></body>'
            assert main_text(page) == f"Head\n\n{LONG.strip()}"


def test_parts_of_the_article_with_marking_words():
    body = (f'<h1>Ships</h1><p>{LONG}</p><h2 id="related-work">Related work</h2><p class="notice">{LONG}</p>'
            f'<section id="navigation"><h2>Navigation</h2><p>By the stars.</p></section>'
            f'<div class="related">{LONG}</div><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p>')
    aside = '<div class="related"><a href="/1">More on ships</a> <a href="/2">Boats</a></div><div class="comments"><p>Nice!</p></div>'
    assert main_text(f"<body><article>{body}{aside}</article></body>") == "\n\n".join(
        ["Ships", LONG.strip(), "Related work", LONG.strip(), "Navigation", "By the stars.", LONG.strip(), "So x=2."])


@pytest.mark.parametrize("tag", ["<font>", "<div>", '<div class="ad">', "<b></i>", "<article>", "<div>x"])
def test_time_grows_with_the_page(tag):
    page = f"<body><article><p>{LONG}</p></article>" + tag * 100_000 + "end"
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 20  # minutes if each tag looked at all open ones
