"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from sorteio.llm.html_text import extract_main_text, main_text

LONG = "A long sentence, with commas, that tells the story of the town and its people in some detail."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>Title</title><style>p{{}}</style></head><body>
    <header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Head &amp; line</h1><p><b>{LONG}<br>Next  line<p>Short.<script>var t="</p>";</script>
    <form><input name=q>Search</form><p>{LONG}</p><div class="ad">Buy, buy, buy</div></article>
    <aside>{LONG}</aside><div id="comments"><p>{LONG} I disagree.</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Head & line {LONG} Next line Short. {LONG}"


def test_plain_containers_are_found_by_their_score():
    links = "".join(f"<li><a href='/{i}'>{LONG}</a></li>" for i in range(5))
    page = f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><div>{LONG[:20]}</div>"
    assert main_text(page) == f"{LONG} {LONG} End."


@pytest.mark.parametrize("begin, end", [
    ("<head><title>T</title><body>", ""), ("<head><title>T</title>", ""), ("<body class='has-sidebar'><div class='wrap has-sidebar comments-open'>", "</div>"),
    ("<body><form action='/'><div>", "</div></form>"), ("<body><div class='sidebar-layout'>", "</div>")])
def test_wrappers_do_not_hide_the_article(begin, end):
    page = f"""{begin}<nav>Menu</nav><article><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></article>
    <div class="sidebar"><p>{LONG}</p></div><article class="comment"><p>{LONG * 9}</p></article>{end}"""
    assert main_text(page) == f"Head {LONG} {LONG}"
    assert main_text(page.replace("<article>", "<div>").replace("</article>\n", "</div>\n").replace("h1", "h2")) == (
        f"Head {LONG} {LONG}" if "sidebar-layout" not in begin else "")


def test_a_small_form_and_a_long_advert_stay_out():
    assert main_text(f"<article><p>Short.</p></article><div class=ad>{LONG}</div><form><p>{LONG}</p></form>") == "Short."
    assert main_text(f"<div class=ad>{LONG}</div>") == ""


def test_time_grows_with_the_page_not_with_its_nesting():
    start = time.perf_counter()
    text = main_text("".join(f"<div>text {i}" for i in range(20_000)) + "</section>" * 20_000)
    assert time.perf_counter() - start < 3 and text.endswith("text 19999")


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> <br></p>") == main_text("<script>x()</script>") == ""
    assert main_text("just text &lt;ok&gt;") == "just text <ok>"
    assert main_text("<article><p>cut off &am") == "cut off &am"
    assert main_text("<div>" * 20000 + "deep") == "deep"
    assert len(main_text("<p>" + "word, " * 200_000)) == 1_199_999


def test_rows_keep_their_ids_and_repeat(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é one</p>", "x"), (1, "u", "<p>é one</p>", "x"), (None, None, None, None)],
                                  "page_id long, url string, html string, text string")
    assert sorted(extract_main_text(pages).collect(), key=str) == sorted(
        [(1, "u", "é one", 5), (1, "u", "é one", 5), (None, None, "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
