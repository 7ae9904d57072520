"""Main text of made-up pages."""

import pytest

from starmart.llm.main_text import extract, main_text

LONG = "Some words, and some more, that make a sentence of a usual length for an article."


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    (f"<p>{LONG}", LONG),
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>a &amp; b&nbsp;c<br>d</article><footer>f</footer>",
     f"Title {LONG} a & b c d"),
    (f"<article><p><b>{LONG}<br><p>Sh<i>or</i>t.</p></article><div class=ad>Buy, buy, buy, {LONG}</div>", f"{LONG} Short."),
    (f"<div class='sidebar'><p>{LONG}</p></div><div id=content><p>{LONG}</p><ul><li>one</li><li>two</ul>"
     f"<div class='comments'><p>{LONG}</p></div></div>", f"{LONG} one two"),
    (f"<div><ul>{'<li><a href=x>a link, with text</a></li>' * 30}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div>",
     f"{LONG} {LONG}"),
    (f"<script>var t='</p><p>{LONG}</p>'</script><style>p{{}}</style><!-- <p>no</p> --><main><p>{LONG}</p></main>", LONG),
    (f"<article><p>{LONG}</p><form><p>Name, mail, {LONG}</p></form><aside>{LONG}</aside><p>End.</p></article>",
     f"{LONG} End."),
    (f"<article><h1>Title</h1><section>{f'<p>{LONG}</p>' * 40}</section><section><p>Last, but short.</p></section></article>",
     f"Title {' '.join([LONG] * 40)} Last, but short."),
    (f"<article><header><h1>Title</h1></header><div class='entry-content'><p>{LONG}</p></div></article>", f"Title {LONG}"),
    (f"<div><h1>Title</h1>Bare <b>text</b>.<div>{f'<p>{LONG}</p>' * 9}</div><div><p>End.</p></div></div>",
     f"Title Bare text. {' '.join([LONG] * 9)} End."),
    (f"<html><head><title>t</title><meta charset=utf-8><body><p>{LONG}</p>", LONG),
    (f"<head><title>t</title><article><p>{LONG}</p></article>", LONG),
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'><p>{LONG} {LONG}</p></div></div>"
     "<div><p>Imprint.</p></div>", LONG),
    (f"<form id=page><div class='with menu'><div><p>{LONG}</p><p>{LONG}</p></div></div></form>", f"{LONG} {LONG}"),
    (f"<article><p>Short.</p></article><div class='comments'><article><p>{LONG}</p></article></div>", "Short."),
    (f"<table><tr><td><a href=x>menu</a><td><p>{LONG}</p><p>{LONG}</p></table>", f"{LONG} {LONG}"),
    (f"<form class='page-comments-open'><p>{LONG}</p><div class='comments'><p>{LONG * 9}</p></div></form>", LONG),
    (f"<div class='entry-header'><h1>Title</h1></div><div class='elementor-widget post-content'><p>{LONG}</p></div>", f"Title {LONG}"),
])
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", [
    "class='post-comments'", "class='sidebar-content'", "class='ad-text'", "class='cookie-content'", "class='commentList'",
    "id=commentBody", "class='main_comments'", "class='notice text'", "class='related-posts'", "class='story-share'",
    "class='newsletter-body'", "hidden", "style='color: red; display: none'", "style=visibility:hidden", "role=complementary"])
@pytest.mark.parametrize("tag", ["div", "section", "article", "span"])
def test_other_parts_are_left_out(part, tag):
    """Made-up asides inside and below the article, longer than the article itself."""
    aside = f"<{tag} {part}><p>{LONG}</p><p>{LONG}, {LONG}</p></{tag}>"
    assert main_text(f"<article><h1>Title</h1><p>{LONG}</p>{aside}<p>End.</p></article>{aside}") == f"Title {LONG} End."
    assert main_text(f"<div class='post'><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>{aside}</div>{aside}") == f"{LONG} {LONG} {LONG}"


def test_every_row_is_returned(spark):
    rows = [(1, "u", None, 1), (2, None, f"<p>{LONG} \U0001F600</p>", 2), (2, None, "<" * 50_000, 2)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [(1, "u", 0), (2, None, len(LONG) + 2), (2, None, 50_000)]
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
