from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopshed.llm import jobs
from shopshed.llm.main_text import (
    find_content_ranges,
    extract_main_text,
    extract_page_text,
)
from shopshed.session import small_frame
from tests.llm.support import (
    index_by_id,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sample_dir, sorted_tuples

FIRST = random_text(1, 60)
SECOND = random_text(2, 40)
ASIDE = random_text(3, 12)
MENU = "<ul>" + "<li><a href='/x'>Section</a> | " * 5 + "</ul>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
MARKUP_FRAGMENTS = [
    " ",
    *"< </ <! <![ <? <!-- --> > /> ' = & &# x ; p li a div article script svg".split(),
]
# Synthetic pages, each with the same article in a different layout.
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><p>{ASIDE}</p><article><header><h1>Title</h1></header>"
    f"<p>{FIRST}<div class='inline-ad'>{ASIDE}</div>{MENU}<p>{SECOND}<p>End.<footer>Tags</footer>"
    f"<section id='comments'><article>{FIRST * 3}</article></section></article></main><aside>{FIRST}</aside>",
    "unnamed": f"<div>{MENU}</div><div><p>{ASIDE}</p></div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
    f"</div><div><div>{ASIDE}</div></div>",
    "named": f"<body class='sidebar'><div class='page has-sidebar'><div id='cookieNotice'>{FIRST}</div><div>Title</div>"
    f"<div>{FIRST}</div><div>{SECOND}<br>End.</div><div class='comment-list'><p>{FIRST}</p></div></div>",
    "table": f"<table><tr><td>{MENU}<td><h2>Title</h2>{FIRST}<p>{SECOND}<p>End.<td>{MENU}<tr><td>Imprint</table>",
    "in a form": f"<form><label>Search</label><main><h1>Title</h1><p hidden>{ASIDE}<p>{FIRST}</p>"
    f"<script>x = '</p>{ASIDE}'</script><div><div><p>{SECOND}</p></div></div>End.</main></form>",
    "wrapped": f"<form><div class='page-with-sidebar'><article>Title<p>{FIRST}<p>{SECOND}<p>End.</article>"
    f"<div class='sidebar'><article>{FIRST}</article></div></div></form>",
    "misnamed wrapper": f"<div class='content-sidebar-wrap'><article class='post comments-open'><h1>Title</h1>"
    f"<p>{FIRST}<p>{SECOND}<p>End.</article><div class='sidebar'><p>{FIRST}</div></div>",
    "teasers": f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End.</div><div><article><p>{ASIDE}</article></div>",
    "all in a form": f"<form><label>Search</label><div>{MENU}</div><div><h2>Title</h2>{BODY}</div></form>",
    "subtitle in a wrapper": f"<div class='content-sidebar-wrap'><article><h2>Title</h2>{BODY}</article></div>",
    "subtitle and teaser": f"<div><h2>Title</h2>{BODY}</div><article>Read on</article>",
    "title in a header": f"<header><h1>Site</h1>{MENU}</header><div><header><h1>Title</h1></header>{BODY}</div>",
    "named header": f"<div><div class='entry-header'><h1>Title</h1></div><div class='text'>{BODY}</div></div>",
    "site's header": f"<header><h1>Site</h1></header><div><h2>Title</h2>{BODY}</div>",
    "reply": f"<article><h1>Title</h1>{BODY}</article><article><h3>A reader</h3><p>{FIRST * 9}</article>",
    "reply to a subtitle": f"<main><article><h2>Title</h2>{BODY}</article><article><p>{FIRST * 9}</article></main>",
    "forms and oddly named boxes": f"<div class='x-cookie-y'>{FIRST}</div><div><h1>Title</h1>{BODY}<form>{FIRST}</form>"
    f"<div class='acme-comments'><p>{FIRST * 9}</div></div>",
    "pictures": f"<div><h1>Title</h1><div><img></div><p>{FIRST}<p>{SECOND}<div><div class='ad'>{ASIDE}</div></div>"
    f"<p>End.</p>{MENU}<p>Imprint</div><div><p>{ASIDE}</div>",
    "wrapper named for its sidebar": f"<div class='site right-sidebar'><article><h1>Title</h1>{BODY}</article>"
    f"<div class='sidebar'><p>{FIRST * 9}</div></div>",
    "the same, unmarked": f"<div class='page sidebar-left'><div><h1>Title</h1>{BODY}</div><aside>{FIRST}</aside></div>",
    "the same, with a subtitle": f"<div class='sidebar-left'><article><h2>Title</h2>{BODY}</article></div><p>Imprint",
    "sponsored": f"<article class='post sponsored'><h1>Title</h1>{BODY}</article><div>Imprint</div>",
    "hidden until loaded": f"<div style='visibility:hidden'><article><h1>Title</h1>{BODY}</article></div>",
    "aside left open": f"<aside><p>{ASIDE}</p><article><h1>Title</h1>{BODY}</article>",
    "notice with a title": f"<div class='modal'><h1>Privacy</h1><p>{FIRST * 9}</div><div><h1>Title</h1>{BODY}</div>",
    "notice under its name": f"<div><h1>Title</h1>{BODY}</div><div id='cookies'><h2>Cookies</h2><p>{FIRST}</div>",
    "title before the article": f"<main><h1>Title</h1><article>{BODY}</article></main>",
    "thread in the article": f"<article><h1>Title</h1>{BODY}<section><h2>Comments</h2><article><p>{FIRST}</article>"
    f"<article><h3>A reader</h3><p>{SECOND}</article></section></article>",
    "counted thread": f"<div><h1>Title</h1>{BODY}</div><div><h3>2 Comments</h3><p>{FIRST}<p>{SECOND}</div>",
    "listed thread": f"<main><h1>Title</h1>{BODY}<ol class='commentlist'><li>{FIRST}</ol><div id='respond'>Reply</div>",
}
LEAD = random_text(5, 100)
LONG = random_text(6, 3_000)
BLURB = random_text(7, 30)
# Wrappers for each section of an article that has no semantic container element.
SECTION_TEMPLATES = [
    "<section>{}</section>",
    "<div>{}</div>",
    "<div class='row'><div class='cell'>{}</div></div>",
]


def extract_text(markup: str) -> str:
    return extract_page_text(markup, 3, 86)


def strip_tags(markup: str) -> str:
    return " ".join(re.sub("<[^>]*>", " ", markup.replace(MENU, "")).split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_text(LAYOUTS[layout]) == f"Title {FIRST} {SECOND} End."


@pytest.mark.parametrize("part", SECTION_TEMPLATES)
@pytest.mark.parametrize(
    "contents",
    [
        [f"<h1>Title</h1><p>{LEAD}</p>", f"<p>{LONG}</p>"],
        [f"<h1>Title</h1><p>{LONG}</p>", f"<h2>More</h2><p>{LEAD}</p>", "<p>End.</p>"],
        [f"<h1>Title</h1><p>{LONG}</p>", "<p>End.</p>"],
        [
            "<h1>Title</h1>",
            *(f"<p>{text}</p>" for text in ("Yes.", LEAD, "No.", LONG, SECOND, "End.")),
        ],
        [f"<p>{text}</p>" for text in ("Yes.", LONG, LEAD, "End.")],
        [
            "<h1>Title</h1>",
            MENU,
            f"<p>{LEAD}</p>",
            MENU,
            f"<p>{LONG}</p>",
            MENU,
            "<p>End.</p>",
        ],
        [f"<h1>One</h1><p>{LEAD}</p>", f"<h1>Two</h1><p>{LONG}</p>"],
    ],
    ids=[
        "short lead",
        "longest first",
        "short end",
        "paragraphs",
        "no title",
        "lists of links",
        "two titles",
    ],
)
def test_unmarked_article_keeps_sections_of_uneven_length(part, contents):
    article = "".join(map(part.format, contents))
    page = f"<body><div><p>{BLURB}</p></div><div>{article}</div><div><p>{BLURB}</p></div></body>"
    assert extract_text(page) == strip_tags(article)


@pytest.mark.parametrize("part", SECTION_TEMPLATES)
@pytest.mark.parametrize(
    "texts", [(LEAD, LONG), (LONG, LEAD)], ids=["longest last", "longest first"]
)
@pytest.mark.parametrize("container", ["body", "div"])
def test_keeps_nested_sections(part, texts, container):
    sections = zip(("<h1>Title</h1>", "<h2>More</h2>"), texts)
    article = "".join(
        part.format(part.format(heading) + part.format(f"<p>{text}</p>"))
        for heading, text in sections
    )
    assert extract_text(f"<{container}>{article}</{container}>") == strip_tags(article)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LAYOUTS['unnamed']}</div>",
        f"<div><div><h1>Site</h1></div>{MENU}<div class='story'><h2>Title</h2><p>{FIRST}<p>{SECOND}<p>End.</div>"
        "<div class='bottom'><p>Imprint</div></div>",
        f"<div><article><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End.</article><article><p>{ASIDE}</article></div>",
    ],
    ids=["asides", "title of the site", "another article"],
)
def test_page_wrapper_is_not_selected_as_article(page):
    assert extract_text(page) == f"Title {FIRST} {SECOND} End."


@pytest.mark.parametrize("container", ["div", "main"])
def test_drops_teaser_between_sections_of_uneven_length(container):
    sections = f"<section><h1>Title</h1><p>{LEAD}</section><article><p>{ASIDE}</article><section><p>{LONG}</section>"
    assert (
        extract_text(f"<{container}>{sections}</{container}>") == f"Title {LEAD} {LONG}"
    )


def test_article_element_followed_by_long_text_is_not_treated_as_teaser():
    assert (
        extract_text(
            f"<div><h1>Title</h1><article><p>{FIRST}</article><div><p>{LONG}</div></div>"
        )
        == FIRST
    )


def test_multiple_short_blocks_do_not_outrank_article():
    short_blocks = f"<div><p>{ASIDE}</p></div>" * 40
    assert FIRST in extract_text(
        f"<div><h1>Site</h1></div><div>{short_blocks}</div><article><p>{FIRST}</article>"
    )
    trailing_blocks = "".join(
        f"<div><p>{'x' * length}</p></div>" for length in (50, 45, 40)
    )
    page = f"<div class='content-sidebar-wrap'><article><h1>Title</h1><p>{FIRST}</article></div>{trailing_blocks}"
    assert extract_text(page) == f"Title {FIRST}"


def test_short_sections_with_different_layouts_reach_density_threshold_together():
    sections = "".join(
        f"<div class='part-{i}'><p>{random_text(i, 5)}</p></div>" for i in range(9)
    )
    article = f"<div><h1>Title</h1><p>{LONG}</p></div>{sections}"
    assert extract_text(f"<div>{article}</div>") == strip_tags(article)


@pytest.mark.parametrize("container", ["body", "div"])
def test_keeps_paragraphs_shorter_than_title(container):
    article = f"<div><h1>{ASIDE}</h1></div><div><p>Yes.</p></div><div><p>End.</p></div>"
    assert extract_text(f"<{container}>{article}</{container}>") == f"{ASIDE} Yes. End."


@pytest.mark.parametrize("article", ["", "<article>Short.</article>"])
def test_site_title_does_not_promote_boilerplate_to_content(article):
    page = f"<div class='masthead'><h1>Site</h1></div>{article}<div class='comments'><p>{FIRST}</div>"
    assert extract_text(page) == ("Short." if article else "")


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "passage",
    [
        "<section id='market-share'><p>Rising.</p></section><section id='related-work'><p>Little.</p></section>",
        "<h2 id='social-impact'>Impact</h2><h2 id='cookies'>Cookies</h2><div class='price-notice-2'>Cheap</div>",
        "<pre>x = 1 <span class='hljs-comment'># one</span> <span class='token comment'># two</span></pre>",
        "<table><tr><td>Source<td><a href='/a'>Census</a><tr><td><a href='/b'>Survey</a></table>",
        "<ul><li><a href='/a'>First source</a><li><a href='/b'>Second</a><li><a href='/c'>Third</a></ul>",
        f"<section id='cookies'><h2>Cookies</h2><p>{LEAD}</section><div id='menu'><h2>The menu</h2><p>{BLURB}</div>",
        f"<section><h2>Comments</h2><p>{BLURB}</p><div><pre># like this</pre></div></section>",
        "<blockquote><p>Less is more.</p><footer>An architect</footer></blockquote>",
    ],
    ids=[
        "sections",
        "headings",
        "code",
        "links in cells",
        "list of links",
        "anchors",
        "on comments",
        "quotation",
    ],
)
def test_keeps_links_and_elements_with_boilerplate_names_inside_content_range(
    container, passage
):
    article = f"<h1>Title</h1><p>{FIRST}</p>{passage}<p>End.</p>"
    assert extract_text(
        f"<nav>{MENU}</nav><{container}>{article}</{container}>"
    ) == strip_tags(article)


@pytest.mark.parametrize(
    "closing",
    [f"<p>{LEAD}</p>", f"<h2>Last</h2><p>{LEAD}</p>", "<h2>Last</h2><p>End.</p>"],
)
def test_keeps_closing_section_with_different_layout_after_long_section(closing):
    article = f"<div><div><h1>Title</h1></div><div><p>{LONG}</p></div></div><div class='closing'>{closing}</div>"
    assert extract_text(f"<body><div>{article}</div></body>") == strip_tags(article)


@pytest.mark.parametrize(
    ("window", "surge"), [(1, 86), (2, 40), (3, 86), (3, 200), (5, 150), (9, 86)]
)
def test_matches_reference_line_block_implementation(window, surge):
    """The generated HTML already contains the blank lines that the layout step should produce."""

    def extract_reference_text(page):
        lines = [re.sub("<[^>]*>", "", line) for line in page.split("\n")]
        block_lengths = [
            len("".join(lines[start : start + window])) for start in range(len(lines))
        ] + [0]
        candidates = []
        range_start = 0
        reached_threshold = False
        for i, block_length in enumerate(block_lengths):
            reached_threshold |= block_length >= min(surge, max(block_lengths))
            if not block_length:
                candidates += [lines[range_start:i]] * reached_threshold
                range_start, reached_threshold = i, False
        return " ".join(
            filter(None, max(candidates, key=lambda candidate: len("".join(candidate))))
        )

    def make_siblings(make_element, blank_lines):
        return ("\n" * (blank_lines + 1)).join(
            make_element(i) for i in range(rng.randrange(1, 5))
        )

    def make_div(_):
        return f"<div>{make_siblings(lambda _: f'<p>{random_text(rng.random(), rng.randrange(1, 30))}</p>', 1)}</div>"

    rng = random.Random(window)
    for _ in range(200):
        page = make_siblings(
            lambda i: f"<div class='column-{i}'>{make_siblings(make_div, 2)}</div>", 8
        )
        assert extract_page_text(page, window, surge) == extract_reference_text(page)


def test_density_drop_ends_content_range_even_with_article_element():
    page = f"<article><h1>Title</h1><p>{FIRST}</p><div><p>End.</p></div></article><div>Imprint</div>"
    expected = [
        "Title",
        f"Title {FIRST}",
        f"Title {FIRST} End.",
        f"Title {FIRST} End. Imprint",
    ]
    assert [extract_page_text(page, window, 86) for window in (1, 2, 3, 9)] == expected


def test_content_range_spans_non_empty_blocks_around_density_peak():
    lengths = [20, 0, 0, 0, 5, 200, 0, 0, 7, 0, 0, 0, 80, 0, 0, 0, 90]
    selected_lengths = [
        lengths[i]
        for content_range in find_content_ranges(lengths, 3, 86)
        for i in content_range
    ]
    assert [length for length in selected_lengths if length] == [5, 200, 7, 90]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b>c &lt;i&gt; &amp;amp;&nbsp;\n &#233;</p>", "abc <i> &amp; é"),
        ("1 < 2 &amp", "1 < 2 &"),
        ("<p title='a > b'>kept<a href='cut off", "kept"),
        ("<![odd]><p>kept<!-- never closed", "kept"),
        (f"&#{'9' * 5000};&#000000000065;", "�A"),
    ],
)
def test_handles_html_entities_and_malformed_markup(markup, text):
    assert extract_text(markup) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extraction_handles_edge_case_rows(spark):
    long_text = random_text(4, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (3, "u", "<p>b"),
        (3, "u", "<p>b"),
    ]
    rows.append((4, "u", "<div>" * 5_000 + long_text.replace(" ", "<p>")))
    pages_df = with_conflicting_columns(
        small_frame(spark, rows, "page_id long, url string, html string")
    )
    pages_df = pages_df.selectExpr("*", "'clash' AS text")
    actual = sorted_tuples(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(1, ""), (2, ""), (3, "b"), (3, "b"), (4, long_text), (None, "a")]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_job_extracts_articles_from_sample_data(spark):
    actual = index_by_id(jobs.page_texts(spark, sample_dir("sf0.01")), "page_id")
    for page in read_sample_table("pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert [*actual[page["page_id"]].values()] == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


@pytest.mark.parametrize(
    "paragraph", ["<p>", "</div><div><p>"], ids=["one div", "a div per paragraph"]
)
def test_extracts_sample_articles_without_article_tags(paragraph):
    for page in read_sample_table("pages")["html"].to_pylist():
        before, article, after = re.split("</?article>", page)
        unmarked_page = f"{before}<div>{article.replace('<p>', paragraph)}</div>{after}"
        assert (
            extract_text(unmarked_page).split()
            == html.unescape(strip_tags(article)).split()
        )
