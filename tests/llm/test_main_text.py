"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest

from tests.compare import collect_rows
from tillhouse.llm.main_text import extract_article_text
from tillhouse.llm.queries import html_extraction
from tillhouse.llm.tables import read_pages

FIRST_PARAGRAPH = "The harbour reopened on Monday after a week of repairs to the northern pier, the council has announced."
SECOND_PARAGRAPH = "Ferries will keep to the winter timetable until the last of the mooring posts has been replaced in spring."
BOILERPLATE_TEXT = "A few words that are no part of it."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the latest news</a></ul>'
BODY = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Harbour {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</p>"
ARTICLE_LEAD = f"<h1>Harbour</h1>{PARAGRAPHS}"

PAGES = {
    "semantic elements": f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><article>{BODY}</article><footer>{BOILERPLATE_TEXT}</footer>",
    "named boxes": f'<div id="cookieBar">{BOILERPLATE_TEXT}</div><div>{BODY}</div><div class="user-comments"><p>{FIRST_PARAGRAPH * 9}</div>',
    "unnamed boxes": f"<div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div>{BODY}</div><div><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div><p>{BOILERPLATE_TEXT}",
    "no boxes": f"<p>{BOILERPLATE_TEXT}</p>{MENU}{MENU}{BODY}{MENU}{MENU}<p>{BOILERPLATE_TEXT}</p>",
    "table layout": f"<table><tr><td>{MENU}{BOILERPLATE_TEXT}<td>{BODY}<tr><td>{BOILERPLATE_TEXT}</table>",
    "title apart": f"<div><h1>Harbour</h1><div><p>{FIRST_PARAGRAPH}</p>\n\n\n\n\n<p>{SECOND_PARAGRAPH}</p><p>End.</p></div></div>",
    "boxed lines": f"<div>{BOILERPLATE_TEXT}</div><div><h1>Harbour</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}<br>End.</div></div>",
    "a box within": f"<div>{BOILERPLATE_TEXT}</div><div><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<div><p>{SECOND_PARAGRAPH}</div><p>End.</div>",
    "links within": BODY.replace(
        f"<p>{SECOND_PARAGRAPH}", f"{MENU}{MENU}<h1>{SECOND_PARAGRAPH}</h1>"
    ),
    "advert within": BODY.replace(
        "<p>End",
        f'<div class="ad-slot"><p>{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form><p>End',
    ),
    "page in a form": f'<body class="sidebar"><form><div class="has-sidebar"><main>{BODY}</main>{BOILERPLATE_TEXT}</div></form>',
    "comments as articles": f'<article>{BODY}</article><section id="comments"><article>{FIRST_PARAGRAPH * 9}</article></section>',
    "teasers as articles": f"<div><article><p>{BOILERPLATE_TEXT}</article></div><article>{BODY}</article>",
    "header in the article": "<article>"
    + BODY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "unseen text": f'<title>T</title><script>"</p><p>{BOILERPLATE_TEXT}"</script><!-- <p>{BOILERPLATE_TEXT} --><p hidden>{BOILERPLATE_TEXT}</p>{BODY}',
    "unnamed thread": f"<div>{BODY}</div><div><h3>2 Comments</h3><div><p>{FIRST_PARAGRAPH * 9}</div><div><p>{FIRST_PARAGRAPH}</div></div>",
    "thread in the article": f"<article>{BODY}<h2>Kommentare (1)</h2><div><b>Bo</b><p>{FIRST_PARAGRAPH * 9}</div></article>",
    "plain page in a form": f'<form><div>{MENU}</div><div>{BODY}</div><div class="footer"><p>{FIRST_PARAGRAPH}</div></form>',
    "wrapper named after a sidebar": f'<div id="content-sidebar-wrap"><div>{BODY}</div><div id="sidebar"><p>{FIRST_PARAGRAPH}',
    "wrapper named after a state": f'<div class="page menu-closed"><div>{BODY}</div></div><footer>{BOILERPLATE_TEXT}</footer>',
    "article open for comments": f'<article class="comments-open">{BODY}<div class="comments"><p>{FIRST_PARAGRAPH * 9}</div>',
    "header of a post": "<div>"
    + BODY.replace("<h1>", '<div class="post-header"><h1>').replace(
        "</h1>", "</h1></div>"
    ),
    "teaser in a sidebar": f'<div>{BODY}</div><div class="sidebar"><article><p>{BOILERPLATE_TEXT * 9}</article></div>',
    "teaser in a footer": f"<main>{BODY}</main><footer><article><h2>More</h2><p>{BOILERPLATE_TEXT}</article></footer>",
    "comment in microdata": f'<article>{BODY}<div itemprop="comment"><p>{FIRST_PARAGRAPH}</div></article>',
    "broken markup": f"</div></b><![bogus]><div><b><i>{BODY}</b><span",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_text(style):
    assert extract_article_text(PAGES[style]) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>{other}</div><div>{title}{body}</div><div><div><p>{other}</div><div><p>{other}</div></div>",
        "<main><div><div>{title}</div><div>{body}</div></div><div><p>{other}</div></main>",
        "<table><tr><td><p>{other}<td>{title}{body}<tr><td><p>{other}</table>",
    ],
)
def test_prefers_titled_article_over_longer_text_in_unnamed_containers(layout):
    page = layout.format(
        title="<h1>Harbour</h1>",
        body=f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}<p>End.",
        other=BOILERPLATE_TEXT * 40,
    )
    assert (
        extract_article_text(page)
        == f"Harbour {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {FIRST_PARAGRAPH} End."
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Code</h1><p>{0}<h2>Comments</h2><p>{1}</div>",
        "<article><div><h1>Code</h1><p>{0}<h4>Comments</h4></div><div><p>{1}</div></article>",
    ],
)
def test_comments_heading_alone_does_not_start_thread(layout):
    assert (
        extract_article_text(layout.format(FIRST_PARAGRAPH, SECOND_PARAGRAPH))
        == f"Code {FIRST_PARAGRAPH} Comments {SECOND_PARAGRAPH}"
    )


def strip_tags(page: str) -> str:
    return " ".join(re.sub("<[^>]*>", " ", page).split())


@pytest.mark.parametrize(
    "box",
    ["<section>{}</section>", "<div>{}</div>", "<section><div>{}</div></section>"],
)
@pytest.mark.parametrize(
    "later",
    [
        [f"<h2>Piers</h2>{PARAGRAPHS}"] * 3,
        [PARAGRAPHS] * 2,
        [
            f"<h2>Piers</h2><p>{SECOND_PARAGRAPH * 20}</p>",
            f"<h2>Ferries</h2>{PARAGRAPHS}",
        ],
        [
            f"<h2>Piers</h2><div><p>{SECOND_PARAGRAPH * 9}</div><div><p>{FIRST_PARAGRAPH * 9}</div>"
        ],
        [
            f"<h2>Piers</h2><div><b>North</b>{PARAGRAPHS}</div><div><b>South</b>{PARAGRAPHS}</div>"
        ],
        [f"<p>{SECOND_PARAGRAPH * 9}</p>", PARAGRAPHS],
        [f"<p>{SECOND_PARAGRAPH * 3}</p>"],
    ],
    ids=[
        "headed",
        "unheaded",
        "one far fuller",
        "boxed paragraphs",
        "labelled boxes",
        "lone between",
        "lone at end",
    ],
)
def test_keeps_full_article_split_across_sibling_sections(box, later):
    page = "<main>" + "".join(map(box.format, [ARTICLE_LEAD, *later])) + "</main>"
    assert extract_article_text(page) == strip_tags(page)


@pytest.mark.parametrize("outer", ["article", "main", "div"])
@pytest.mark.parametrize(
    "heading", ["Response", "Responses (2)", "200 response", "Replies", "Comments"]
)
@pytest.mark.parametrize(
    "box",
    [f"<p>{SECOND_PARAGRAPH}", "<b>Example</b><pre>pier = 1</pre>"],
    ids=["prose", "code"],
)
def test_keeps_regular_section_with_comment_like_heading(outer, heading, box):
    for trailing_html in (
        "",
        f"<p>{FIRST_PARAGRAPH}<h2>Errors</h2><p>{SECOND_PARAGRAPH}",
    ):
        page = f"<{outer}>{ARTICLE_LEAD}<h2>{heading}</h2><div>{box}</div>{trailing_html}</{outer}>"
        assert extract_article_text(page) == strip_tags(page)


# The commenter names and comments are synthetic test data.
COMMENT_THREADS = {
    "counted": f"<h2>2 Comments</h2><div><p>{BOILERPLATE_TEXT * 9}</div><div><p>{BOILERPLATE_TEXT}</div>",
    "counted in a wrapper": f"<h2>2 Responses</h2><div><div><p>{BOILERPLATE_TEXT * 9}</div><div><p>{BOILERPLATE_TEXT}</div></div>",
    "named": f"<h2>Comments</h2><div><b>Bo</b><p>{BOILERPLATE_TEXT * 9}</div>",
    "signed": f"<h2>Responses</h2><div><div>Bo says:</div><p>{BOILERPLATE_TEXT * 9}</div>",
    "named without a heading": f"<div><b>Bo</b><p>{BOILERPLATE_TEXT * 9}</div><div><b>Al, 3 May</b><p>{BOILERPLATE_TEXT * 9}</div>",
    "signed without a heading": f"<div><p>Bo wrote:<p>{BOILERPLATE_TEXT * 9}<p>{BOILERPLATE_TEXT * 9}</div>",
}


@pytest.mark.parametrize("style", COMMENT_THREADS)
@pytest.mark.parametrize(
    "layout", ["{}", "<div>{}</div>", "<div><h2>Piers</h2>{}</div>", ""]
)
def test_drops_comments_and_keeps_following_text(style, layout):
    trailing_html = layout.format(PARAGRAPHS)
    assert extract_article_text(
        f"<main><div>{ARTICLE_LEAD}</div>{COMMENT_THREADS[style]}{trailing_html}</main>"
    ) == strip_tags(ARTICLE_LEAD + trailing_html)


def test_drops_thread_without_comment_count_outside_article():
    assert (
        extract_article_text(
            f"<div>{BODY}</div><div><h3>Comments</h3><div><p>{FIRST_PARAGRAPH * 9}</div></div>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "part, text",
    [
        ('<h2 id="side-effects">Side effects</h2>', "Side effects "),
        ('<h2><span id="Related_work">Related work</span></h2>', "Related work "),
        ('<h2 class="section-header">Piers</h2>', "Piers "),
        (f"<header><div><h2>Piers</h2></div><p>{BOILERPLATE_TEXT}</header>", "Piers "),
        (
            '<pre><code>x = 1 <span class="token comment"># metres</span></code></pre>',
            "x = 1 # metres ",
        ),
        ('<table><tr class="header"><th>Pier<tr><td>North</table>', "Pier North "),
        ('<h2 id="comments">Have your say</h2>', ""),
        ('<div class="newsletter"><header><h2>Sign up</h2></header></div>', ""),
        ("<header><nav><h2>Sections</h2></nav></header>", ""),
    ],
)
def test_article_elements_with_boilerplate_like_names(part, text):
    page = f"<article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p>{part}<p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_article_text(page)
        == f"Harbour {FIRST_PARAGRAPH} {text}{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> caf&eacute; &amp;lt;\n <b>b</b>old&#33; <a href=x>to</a></p><ul><li>a<li>b",
            "café &lt; bold! to a b",
        ),
        (f"<nav>{MENU}</nav><div>{BOILERPLATE_TEXT}</div><article>Hi</article>", "Hi"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            f'<div class="cookie-notice"><h1>Cookies</h1><p>{FIRST_PARAGRAPH}</div><footer><h1>About</h1><p>{FIRST_PARAGRAPH}</footer>',
            "",
        ),
        (
            f'<div class="sidebar"><h1>About</h1><p>{FIRST_PARAGRAPH}</div><article>Hi</article>',
            "Hi",
        ),
        (
            f"<main><h1>Site</h1><form><article><p>{FIRST_PARAGRAPH}</article></form></main>",
            FIRST_PARAGRAPH,
        ),
        (MENU, ""),
        ("", ""),
    ],
)
def test_small_pages(page, text):
    assert extract_article_text(page) == text


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_article_text(
        "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 20_000 + "</span>" * 20_000
    ) == " ".join([FIRST_PARAGRAPH] * 20_000)


def test_sample_corpus_matches_reference(spark, small_corpus):
    expected = []
    for page_id, url, page in sorted(collect_rows(read_pages(spark, small_corpus))):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(html_extraction(spark, small_corpus))) == expected
