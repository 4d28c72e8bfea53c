"""Tests that the full article is extracted from many page layouts, with or without semantic markup."""

import html
import random
import re
from itertools import permutations

import numpy as np
import pytest

from dinemart.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from dinemart.llm.queries import page_main_text, read_corpus
from tests.comparing import assert_same_rows
from tests.llm.texts import make_prose

# All pages defined here are synthetic.
FIRST = make_prose(1, 90)
SECOND = make_prose(2, 70)
BLURB = make_prose(3, 12)
RANT = make_prose(4, 400)
STORY = f"<h1>Head &amp; tail</h1><p>{FIRST}<p>So.</p>\n<p>Un<b>bro</b>ken,\n  {SECOND}<br>End.</p>"
ARTICLE_TEXT = f"Head & tail {FIRST} So. Unbroken, {SECOND} End."
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
PLAIN_COMMENTS = "".join(
    f'<div><a href="/u">Reader</a><p>{make_prose(n, 25)}</p></div>' for n in range(5)
)
INLINE_BOILERPLATE = f"<div class=ad-slot>{BLURB}</div>{LINKS}<form>Join</form>"
LAYOUTS = {
    "semantic": f"<header>{BLURB}</header><nav>{LINKS}</nav><article>{STORY}</article><footer>{BLURB}</footer>",
    "named": f'<div class="cookieBar">{BLURB}</div><div>{STORY}</div><div id="comments"><p>{RANT}</p></div>',
    "unnamed": f"<div>{LINKS}</div><div>{BLURB}</div><div>{STORY}</div><div>{PLAIN_COMMENTS}</div><div>{BLURB}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>{BLURB}</table>",
    "flat": f"{LINKS}{STORY}<div>{BLURB}</div>",
    "all in a form": f'<form><div class="has-sidebar">{STORY}<aside>{RANT}</aside></div></form>',
    "interrupted": f"<article>{STORY.replace('So.', 'So.' + INLINE_BOILERPLATE)}</article>",
    "own header": f"<article>{STORY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "headline apart": f"<div>{LINKS}</div><div>{STORY.replace('</h1>', '</h1><div>')}</div></div><div>{BLURB}</div>",
    "divs as paragraphs": f"{LINKS}<div><h1>Head &amp; tail</h1><div>{FIRST}</div><div>So.</div>"
    f"<div>Unbroken, {SECOND}</div><div>End.</div></div><div>{LINKS}{BLURB}</div>",
    "site name as h1": f"<div class=k1><h1>Site</h1>{BLURB}</div><div class=k2>{STORY.replace('h1', 'h2')}</div>",
    "comments under a count": f"<article>{STORY}<section><h2>5 Comments</h2>{PLAIN_COMMENTS}</section></article>",
    "comments as last chapter": f"<div>{STORY}<h3>Kommentare (1)</h3><p>{RANT}<h3>Leave a reply</h3>{BLURB}</div>",
    "comments outweigh": f"<div>{STORY.replace('h1', 'h2')}</div><div><h3>Reader comments</h3><p>{RANT}</div>",
    "count before headline": f"<h4>3 comments</h4><div>{STORY}</div>",
    "names as one word": f"<article>{STORY}<div class=sharebar>{BLURB}</div><div id=commentlist>{RANT}</div></article>",
    "invisible": f"<article>{STORY}<div aria-hidden=true>{BLURB}</div><p style='visibility:hidden'>{BLURB}</article>",
    "headline before main": f"{LINKS}{STORY.replace('</h1>', '</h1><main>')}</main><div>{RANT}</div>",
    "headline boxed": f"{LINKS}<div>{STORY.replace('<h1>', '<div><h1>').replace('</h1>', '</h1></div>')}</div>",
    "unclosed": f'<div hidden>{RANT}</div></span><![odd[x]]><!-- <p>{RANT} --><main>{STORY.removesuffix("</p>")}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = f'<head><title>{BLURB}</title><style>p{{}}</style><script>s = "</p>{RANT}"</script></head>'
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "layout",
    [
        f"<article>STORY</article><div><p>{RANT}</div>",
        f"<main>STORY</main><div><p>{RANT}</div>",
        f"<div role=main>STORY</div><div class=k1><p>{RANT}</div>",
        f"<div id=cookiebanner>{RANT}</div><div>STORY</div><div id=leftsidebar>{RANT}</div><p class=foot>{RANT}",
        f"<article class='post comments-open'>STORY</article><div id=comments>{RANT}</div>",
        f"<div class=content-sidebar-wrap><article>STORY</article><aside>{BLURB}</aside></div>",
        f"<form>{LINKS}<div>STORY</div></form>",
        f"<div class=k1>STORY</div><article><h3><a href=/more>More</a></h3><p>{SECOND}</article>",
        f"<div class='commentary side-by-side'>STORY</div><div class=k1>{BLURB}</div>",
    ],
    ids=lambda layout: layout[:24],
)
def test_extracts_full_article_without_headline(layout):
    assert (
        extract_page_text(layout.replace("STORY", f"<p>{FIRST}<p>So.<p>{SECOND}</p>"))
        == f"{FIRST} So. {SECOND}"
    )


@pytest.mark.parametrize("frame", ["div", "main"])
def test_keeps_lead_and_closing_text_around_body(frame):
    story = f"<h1>Head</h1><div class=k1>{BLURB}</div><div class=k2><p>{FIRST}<p>{SECOND}</div><p>End.</p>"
    assert (
        extract_page_text(f"{LINKS}<{frame}>{story}</{frame}><div>Imprint</div>")
        == f"Head {BLURB} {FIRST} {SECOND} End."
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main>HEAD<div class=content>BODY</div></main>",
        "<div class=post>HEAD<div class=content>BODY</div></div>",
        "<div class=entry>HEAD<div class=k1><div class=k2>BODY</div></div></div>",
        "<main>HEAD<article>BODY</article></main>",
        "<div class=post-title>HEAD</div><div class=content>BODY</div>",
    ],
)
def test_keeps_body_along_with_headline_and_byline(layout):
    story = layout.replace("HEAD", "<h1>Head</h1><p>By Ann</p>").replace(
        "BODY", f"<p>{FIRST}<p>{SECOND}<p>So.</p>"
    )
    assert (
        extract_page_text(f"{LINKS}{story}<div>Imprint</div>")
        == f"Head By Ann {FIRST} {SECOND} So."
    )


@pytest.mark.parametrize(
    "frame", ["<main>{}</main>", "<div class=post>{}</div>", "<div>{}</div>", "{}"]
)
@pytest.mark.parametrize(
    "story",
    [
        "<h1>Head</h1><section class=k1><p>{}</section><section class=k2><p>{}</section><section><p>{}</section>",
        "<section class=k1><h1>Head</h1><p>{}</section><section class=k2><p>{}</section><section><p>{}</section>",
        "<h1>Head</h1><div class=k1><p>{}</div><div><div class=k2><p>{}</div></div><div class=k3><p>{}</div>",
        "<h2>Head</h2><div class=k1><p>{}</div><div class=k2><p>{}</div><div><div class=k3><p>{}</div></div>",
    ],
    ids=["sections", "headline in a section", "several depths", "no h1"],
)
def test_extracts_article_across_sections_with_different_classes(frame, story):
    for sections in permutations([FIRST, SECOND, make_prose(5, 120)]):
        page = (
            f"{LINKS}{frame.format(story.format(*sections))}{LINKS}<div>Imprint</div>"
        )
        assert extract_page_text(page) == " ".join(["Head", *sections])


@pytest.mark.parametrize("frame", ["div", "main"])
def test_keeps_short_last_section_inside_container(frame):
    story = f"<h1>Head</h1><div class=k1><p>{RANT}<p>{FIRST}</div><div class=k2><h2>Last</h2><p>So.<p>End.</div>"
    assert (
        extract_page_text(f"{LINKS}<{frame}>{story}</{frame}><div>Imprint</div>")
        == f"Head {RANT} {FIRST} Last So. End."
    )


def test_excludes_unlabelled_comments_when_article_has_no_container():
    assert (
        extract_page_text(
            f"{LINKS}{STORY}<div>{PLAIN_COMMENTS}</div><div>{BLURB}</div>"
        )
        == ARTICLE_TEXT
    )


def test_prefers_short_article_with_content_class_over_long_notice():
    assert (
        extract_page_text(
            f"<div>{FIRST}</div><div class=post-body><h1>Head</h1><p>Only this.</div>"
        )
        == "Head Only this."
    )


def test_keeps_sections_and_code_with_boilerplate_like_names():
    code = "<pre>x = 1 <span class=comment># one</span></pre>"
    page = f"<article><h1>Head</h1><h2>Comments</h2>{code}<h2 id=related-work>Related work</h2><p>{FIRST}</article>"
    assert extract_page_text(page) == f"Head Comments x = 1 # one Related work {FIRST}"


def test_empty_article_or_form_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<div class=ad>{BLURB}</div><article><h1></h1></article><div id=comments>{RANT}</div>"
        )
        == ""
    )
    assert extract_page_text(f"<form><p>{BLURB}<p>Name <input></form>") == ""


def test_extracts_multi_section_article_from_tag_ratios_alone():
    section = '<div class="k1"><p>{}</p><p>So.</p></div>'
    page = f"<div>{LINKS}</div><div>{BLURB}</div>{section.format(FIRST)}{section.format(SECOND)}<div>{LINKS}{BLURB}</div>"
    assert extract_page_text(page) == f"{FIRST} So. {SECOND} So."


def test_smoothing_keeps_short_line_and_threshold_separates_clusters():
    ratios = gaussian_smooth(
        np.array([1.0, 2, 1, 0, 1, 90, 3, 80, 70, 1, 0, 2, 1]), 1.0
    )
    content_indices = set(np.flatnonzero(ratios >= cluster_threshold(ratios)))
    assert {5, 6, 7, 8} <= content_indices <= {4, 5, 6, 7, 8, 9}


def test_random_malformed_html_does_not_raise():
    tags = "p /p div /div li td tr /a b /b nav h1 h2 /h2 main /main form pre article script".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        "<a href=x>",
        "<",
        "&#x",
        "word",
        "Comments",
    ]
    for seed in range(1000):
        text = extract_page_text(" ".join(random.Random(seed).choices(fragments, k=30)))
        assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "stump", ["<a ", "<!--", "</", "<?", "<!", '<a x="', '<a href="/more']
)
@pytest.mark.parametrize("copies", [1, 50_000])
def test_drops_truncated_markup(stump, copies):
    assert extract_page_text(f"<p>{FIRST}{stump * copies}") == FIRST


@pytest.mark.parametrize(
    "fault",
    [
        "\ufeff",
        "<!-->",
        "<!--->",
        "<!-- a --!>",
        '<img src="a>',
        "<i a='b><img src=\"c>",
    ],
)
def test_parser_recovers_from_malformed_markup(fault):
    assert (
        extract_page_text(f"{fault}<h1>Head</h1><p>{FIRST} R&D <")
        == f"Head {FIRST} R&D <"
    )


def test_decodes_numeric_character_references_of_any_length():
    oversized, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    assert (
        extract_page_text(
            f'<p title="{oversized}">{oversized}{zero_padded}&#000000000;&#128512;'
        )
        == "\ufffdA\ufffd😀"
    )


def test_extract_main_text_handles_edge_case_pages(documents):
    nested_page = "<div>" * 20_000 + "deep"
    long_page = f"<p>{FIRST}" * 3000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare  text", "bare text"),
        (nested_page, "deep"),
    ]
    cases += [(long_page, " ".join([FIRST] * 3000))] * 2
    pages = documents((None, page) for page, _ in cases)
    assert_same_rows(
        extract_main_text(pages.withColumn("html", pages.text)).select("html", "text"),
        cases,
    )
    assert extract_main_text(documents([]).withColumnRenamed("text", "html")).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page.page_id, page.url, text, len(text)

    assert_same_rows(
        page_main_text(spark, medium),
        map(build_expected_row, read_corpus(spark, medium, "pages").collect()),
    )
