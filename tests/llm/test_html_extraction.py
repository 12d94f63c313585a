"""Tests for main text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortcast.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats, few as they were, went out."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge will stay shut. Engineers, who came at noon, want it dry."
THIRD_PARAGRAPH = "Schools open again on Monday, if the rain holds off. Until then, the hall serves soup, bread and tea to all."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Damage</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One mill<li>Two barns</ul><p>{THIRD_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = "\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH,
        "Damage",
        SECOND_PARAGRAPH,
        "One mill",
        "Two barns",
        THIRD_PARAGRAPH,
        "End.",
    ]
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News, views, and more.</a></ul>'
COOKIE_NOTICE = "We use cookies, as everyone does. By reading on, you agree."
COMMENT = "I was there, and I must say, it was worse than this. Truly, much worse, whatever they say."
TEASER = f'<article><h3><a href="/next">Drought</a></h3><p>{COMMENT}</p></article>'
HTML_FRAGMENTS = [
    *"<>/&;=\"' a.",
    "<p>",
    "</p>",
    "<div",
    "<li>",
    "<td>",
    "<!--",
    "<script>",
    "<a href>",
    "<div>",
    "<h2>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1></header><nav>{MENU}</nav><main><article><header><h1>Flood</h1></header>
        {BODY}<footer>{COOKIE_NOTICE}</footer></article><aside><p>{COMMENT}</p></aside></main><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div id="menu">{MENU}</div><div class="cookieBar"><p>{COOKIE_NOTICE}</p></div>
        <div class="page has-sidebar"><div class="post"><div class="post-header"><h1>Flood</h1></div>
        <div class="text">{BODY}</div></div><div class="sidebar"><p>{COMMENT}</p></div></div>""",
    "meaningless names": f"""<div class="a1">{MENU}</div><div class="b2"><p>{COOKIE_NOTICE}</p></div>
        <div class="c3"><h1>Flood</h1>{BODY}<div class="d4">Buy boots, now.</div></div>
        <div class="e5">{COOKIE_NOTICE}</div>""",
    "no names": f"<div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<td><p>{COOKIE_NOTICE}</table>",
    "longer comments": f"""<article><h1>Flood</h1>{BODY}<section id="comments">
        {f"<article><p>{COMMENT}</p></article>" * 30}<form><label>Name</label></form></section></article>""",
    "unnamed comments": f"""<div class="x1"><h1>Flood</h1>{BODY}</div>
        <div class="x2">{f'<div class="x3"><b>Reader</b><p>{COMMENT}</p></div>' * 5}</div>""",
    "boxes as paragraphs": f"""<div class="a1">{COOKIE_NOTICE}</div>
        <div class="b2">{"".join(f"<div>{block}</div>" for block in ARTICLE_TEXT.splitlines())}</div>""",
    "unnamed parts": f"""<div class="a1"><h1>Flood</h1><div>{BODY.removesuffix("<p>End.</p>")}</div>
        <div><p>End.</p></div></div><div class="b2"><p>{COOKIE_NOTICE}</p></div>""",
    "no boxes": f'<div class="a1"><p>{COOKIE_NOTICE}</p></div>{MENU.replace("ul", "ol")}<h1>Flood</h1>{BODY}',
    "form around all": f"<form><div>{MENU}</div><div><h1>Flood</h1>{BODY}</div></form>",
    "qualifying classes": f"""<div class="layout with-sidebar"><article class="post tag-social"><h1>Flood</h1>{BODY}
        </article></div><div id="comments">{f"<p>{COMMENT}</p>" * 9}</div>""",
    "second-rank headline": f"""<header><h1>The Paper</h1></header><div class="page has-sidebar">
        <article><header><h2>Flood</h2></header>{BODY}</article><div class="sidebar"><p>{COMMENT}</p></div></div>""",
    "teasers": f'<div class="a1"><h1>Flood</h1>{BODY}</div><div class="b2">{TEASER * 3}</div>',
    "teasers beside the article": f"<main><article><h1>Flood</h1>{BODY}</article>{TEASER * 3}</main>",
    "titled comments": f"""<div class="x1"><h1>Flood</h1>{BODY}</div>
        <div class="x2"><h3>90 Comments</h3>{f"<div><b>Reader</b><p>{COMMENT * 3}</p></div>" * 90}</div>""",
    "titled inserts": f"""<article><h1>Flood</h1>{BODY}<div><h3>Read on</h3>{MENU}</div>
        <section><header><h2>Kommentare (1)</h2></header><p>{COMMENT}</p></section></article>""",
    "deep boxes": f"<div><div><div><div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "deep table": f'<div id="a"><div id="b"><table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<td><p>{COOKIE_NOTICE}</table>',
    "wrapped page": f"<div><div>{MENU}<div><h2>Flood</h2><div>{BODY}</div></div><div><p>{COOKIE_NOTICE}</p></div>",
    "parts below an outer headline": f"""<div>{MENU}</div><h1>Flood</h1>
        <div class="a1"><div>{BODY.removesuffix("<p>End.</p>")}</div><div><p>End.</p></div></div>""",
    "clutter inside": f"""<article><h1>Flood</h1><div class="ad-slot"><p>{COOKIE_NOTICE}</p></div>
        <script>x="<p>no</p>"</script>
        {BODY}<p hidden>{COOKIE_NOTICE}</p><button>Share</button><!-- <p>{COOKIE_NOTICE}</p> --><div>{MENU}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<html><head><title>T</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_decodes_entities_and_merges_inline_elements():
    page = """<article><p title="a>b">Fish &amp;\n\t <b>chip</b>s&nbsp;&#x41;&lt;p&gt;, 1 < 2<br>and <a href=x>on</a>.
        <p><i>Unclosed<br><br>Parted</article>"""
    assert main_text(page) == "Fish & chips A<p>, 1 < 2 and on.\nUnclosed\nParted"


def test_anchors_table_headers_and_syntax_highlighting_are_not_boilerplate():
    page = f"""<article><h2 id="search-and-rescue">Rescue</h2><p>{FIRST_PARAGRAPH}<h2><span id="Social_life">Life</span></h2>
        <table><tr class="header"><th>Depth<tr><td>2 m</table><pre>x = 1 <span class="comment"># one</span></pre>"""
    assert main_text(page).split("\n") == [
        "Rescue",
        FIRST_PARAGRAPH,
        "Life",
        "Depth",
        "2 m",
        "x = 1 # one",
    ]


def test_prefers_short_article_over_longer_cookie_notice():
    assert (
        main_text(f"<div>{COOKIE_NOTICE}</div><article><h1>Hi</h1><p>Hi</p></article>")
        == "Hi\nHi"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n")
    )


def test_handles_deep_nesting_oversized_entities_and_large_pages():
    assert main_text("<div>" * 5000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p>&#{'9' * 5000};") == "\N{REPLACEMENT CHARACTER}"
    assert main_text(f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )


def test_edge_case_rows_produce_non_null_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (None, "plain"),
        (4, "<p>a"),
        (4, "<p>a"),
    ]
    pages_df = with_clashing_columns(
        documents(spark, rows, "page_id long, html string")
    ).selectExpr("*", "0 AS text")
    extracted_df = extract_main_text(pages_df)
    assert collect_sorted(extracted_df, "page_id", "text") == [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "a"),
        (4, "a"),
    ]
    assert_clashing_columns_preserved(extracted_df)
    assert extract_main_text(pages_df.filter("page_id < 0")).isEmpty()
