"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are smoothed with a
Gaussian kernel and split into two clusters by a threshold. The upper cluster selects the content regions, which
are then expanded to their element boundaries so that headlines and short paragraphs are not lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dinemart.llm.page_lines import Element, Line, parse_page_lines
from dinemart.llm.page_roles import HEADINGS
from dinemart.llm.workers import as_strings, map_texts

SIGMA = 1.0

_MIN_ARTICLE_RATIO = 0.2
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.7
_PAGE_TAGS = ("html", "body")


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each row's full ``html``, without a shuffle.

    Character references are decoded, and whitespace within and between blocks is collapsed to one space. Null, empty
    and boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis, and truncated
    tags or comments produce no text. If two regions have equal weight, the earlier one is chosen as the article.
    Rows are processed independently, and other columns do not affect the result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in as_strings(htmls)], pa.string()
        )

    return pages.withColumn(
        "text", map_texts(pages.sparkSession, "html", extract_batch, "string")
    )


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Extract one page's main text, preferring the main element if it has text. Ratios exclude link text."""
    lines = _select_main_lines(parse_page_lines(html))
    chars = np.array([len(line.text) - line.link_chars for line in lines])
    if not chars.any():
        return ""
    ratios = gaussian_smooth(chars / [max(line.tags, 1) for line in lines], sigma)
    is_content = (ratios >= min(cluster_threshold(ratios), ratios[chars > 0].max())) & (
        chars > 0
    )
    return " ".join(
        line.text
        for line in _drop_menus(_select_article_lines(lines, chars * is_content))
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, renormalizing the weights at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` in two, minimizing within-cluster variance (Otsu), and return the upper cluster's minimum.

    Clustering uses square roots so that one very long paragraph does not form a cluster of its own.
    """
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    sums = np.cumsum(np.sqrt(sorted_values))
    n_below = np.arange(1, len(sorted_values))
    n_above = len(sorted_values) - n_below
    between_variance = (
        n_below
        * n_above
        * ((sums[-1] - sums[:-1]) / n_above - sums[:-1] / n_below) ** 2
    )
    return sorted_values[between_variance.argmax() + 1]


def _select_main_lines(lines: list[Line]) -> list[Line]:
    """Keep lines in main and in articles, plus a preceding headline main lacks. Keep all if main has no body text."""
    main_indices = [
        i for i, line in enumerate(lines) if line.text and line.block.in_main
    ]
    if all(lines[i].block.tag in HEADINGS for i in main_indices):
        return lines
    prev = main_indices[0] - 1
    is_headline = (
        prev >= 0
        and lines[prev].block.tag == "h1"
        and lines[main_indices[0]].block.tag not in HEADINGS
    )
    return [
        line
        for i, line in enumerate(lines)
        if line.block.in_main or line.block.article or (is_headline and i == prev)
    ]


def _select_article_lines(
    lines: Sequence[Line], content_chars: np.ndarray
) -> list[Line]:
    """Return the non-empty lines spanning the article's lead, body and surrounding content."""
    containers = [line.block.article or line.block.group for line in lines]
    weights: Counter[Element] = Counter()
    for element, chars in zip(containers, content_chars.tolist()):
        weights[element] += chars
    with_headline = {
        element
        for element, line in zip(containers, lines)
        if line.block.tag == "h1" and line.text
    }
    with_text = {
        element
        for element, line in zip(containers, lines)
        if line.block.tag not in HEADINGS and line.text
    }
    teasers = {
        element
        for element, line in zip(containers, lines)
        if line.block.tag in HEADINGS and line.link_chars
    }
    spans = _element_line_ranges(lines)
    prefix_sums = [0, *accumulate(content_chars.tolist())]
    subtree_weights = {
        element: prefix_sums[spans[element].stop] - prefix_sums[spans[element].start]
        for element in weights
    }
    lead = _find_lead_container(
        weights,
        subtree_weights,
        with_headline & with_text,
        {element for element in with_text - teasers if element.article},
    )
    body = _find_body_container(
        lead,
        weights,
        subtree_weights,
        spans,
        {element for element in teasers if element.article},
    )
    selected = {lead, body}
    if lead in with_headline and _has_article_marker(lead):
        selected.update(containers[i] for i in spans[lead])
    if not body.has_headline:
        shares_headline = body.parent in with_headline and body.parent.tag != "body"
        selected |= {
            element
            for element in (weights if shares_headline else +weights)
            if element.path == body.path
        }
        if shares_headline and _is_article_wrapper(body.parent):
            selected.add(body.parent)
    selected.update(
        containers[i]
        for i in _article_line_indices(lines, containers, weights, spans, body)
    )
    selected_indices = [
        i
        for i, element in enumerate(containers)
        if element in selected and lines[i].text
    ]
    first, last = selected_indices[0], selected_indices[-1]
    if all(line.block.tag != "h1" for line in lines[first : last + 1]):
        while first and (
            not lines[first - 1].text or lines[first - 1].block.tag in HEADINGS
        ):
            first -= 1
    return [line for line in lines[first : last + 1] if line.text]


def _element_line_ranges(lines: Sequence[Line]) -> dict[Element, range]:
    """Map each element to the range of indices in ``lines`` that its subtree covers."""

    def find_first_indices(indices: Iterable[int]) -> dict[Element, int]:
        first_seen: dict[Element, int] = {}
        for i in indices:
            element = lines[i].block
            while element and element not in first_seen:
                first_seen[element] = i
                element = element.parent
        return first_seen

    starts = find_first_indices(range(len(lines)))
    ends = find_first_indices(reversed(range(len(lines))))
    return {
        element: range(start, ends[element] + 1) for element, start in starts.items()
    }


def _find_lead_container(
    weights: Counter[Element],
    subtree_weights: dict[Element, int],
    with_headline: set[Element],
    articles: set[Element],
) -> Element:
    """Find the article's start: a container with a headline and text, else the only article, else the largest."""
    min_weight = _MIN_ARTICLE_RATIO * max(weights.values())
    candidates = [
        element
        for element in weights
        if element in with_headline
        and (element.story or weights[element] >= min_weight)
    ]
    only_article = [
        element
        for element in articles
        if len(articles) == 1 and element.chars >= min_weight
    ]
    if candidates:
        return max(
            candidates,
            key=lambda element: (
                subtree_weights[element]
                if _has_article_marker(element)
                else weights[element]
            ),
        )
    return max(only_article or weights, key=weights.get)


def _find_body_container(
    lead: Element,
    weights: Counter[Element],
    subtree_weights: dict[Element, int],
    spans: dict[Element, range],
    teasers: set[Element],
) -> Element:
    """Return the container with the most content at or after ``lead``, or ``lead`` itself if it is an article.

    If ``lead`` has an article marker and enough of the content, containers outside it must also have a marker.
    """
    if lead.article:
        return lead
    lead_span = spans[lead]
    has_body = _has_article_marker(lead) and subtree_weights[
        lead
    ] >= _MIN_ARTICLE_RATIO * max(weights.values())
    following = (
        element
        for element in weights
        if spans[element].start >= lead_span.start and element not in teasers
    )
    candidates = (
        element
        for element in following
        if not has_body or element.story or spans[element].start in lead_span
    )
    return max([lead, *candidates], key=weights.get)


def _article_line_indices(
    lines: Sequence[Line],
    containers: Sequence[Element],
    weights: Counter[Element],
    spans: dict[Element, range],
    body: Element,
) -> Iterator[int]:
    """Yield the indices of article lines in the wrappers around ``body``, regardless of class or depth.

    Dedicated wrappers contribute all their content, and the innermost also lines too short to qualify as content. A
    page-level wrapper also holds notices and comments, so its lines must follow the headline and look like prose.
    """
    headlines = [
        i for i, line in enumerate(lines) if line.text and line.block.tag == "h1"
    ]
    wrappers = _find_wrappers(body, spans, headlines)
    dedicated = [wrapper for wrapper in wrappers if _is_dedicated_wrapper(wrapper)]
    if dedicated:
        inner = next(
            (
                wrapper
                for wrapper in dedicated
                if _contains_any(spans[wrapper], headlines)
            ),
            dedicated[-1],
        )
        yield from (i for i in spans[inner] if inner.story or _is_paragraph(lines[i]))
        yield from (i for i in spans[dedicated[-1]] if weights[containers[i]])
    if wrappers[-1] in dedicated:
        return
    page_span = spans[wrappers[-1]]
    min_weight = _MIN_ARTICLE_RATIO * weights[body]
    start = min(
        next((i for i in headlines if i in page_span), page_span.start),
        spans[body].start,
    )
    with_leading_link = {
        container for container in weights if _is_link(lines[spans[container].start])
    }
    for i in range(start, page_span.stop):
        container, is_paragraph = containers[i], _is_paragraph(lines[i])
        is_prose = weights[container] and (
            is_paragraph or weights[container] >= min_weight
        )
        is_aside = container in with_leading_link and spans[container].start >= start
        if is_prose and not is_aside or is_paragraph and container.tag == "section":
            yield i


def _find_wrappers(
    body: Element, spans: dict[Element, range], headlines: Sequence[int]
) -> list[Element]:
    """Walk up from ``body``, returning elements with an article marker and the nearest with a headline, else the root.

    An unmarked section is not a wrapper, even with the headline. Only a dedicated wrapper extends beyond an article.
    """
    ancestors = [body]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    candidates = (
        element
        for element in ancestors
        if element.story or element.tag not in ("section", "header")
    )
    headline_wrapper = next(
        (element for element in candidates if _contains_any(spans[element], headlines)),
        None,
    )
    if body.article and (
        headline_wrapper in (body, None) or not _is_dedicated_wrapper(headline_wrapper)
    ):
        return [body]
    return [
        element
        for element in ancestors
        if element is headline_wrapper or _has_article_marker(element)
    ] or ancestors[-1:]


def _is_dedicated_wrapper(element: Element) -> bool:
    return element.tag not in _PAGE_TAGS and (
        element.story or _is_article_wrapper(element)
    )


def _contains_any(span: range, sorted_indices: Sequence[int]) -> bool:
    return bisect_left(sorted_indices, span.start) < bisect_left(
        sorted_indices, span.stop
    )


def _is_paragraph(line: Line) -> bool:
    """Return whether a line is body text in a text block, as opposed to a heading, a link or bare text in a div."""
    is_text_block = (
        line.block is not line.block.group and line.block.tag not in HEADINGS
    )
    return is_text_block and bool(line.text) and not _is_link(line)


def _is_link(line: Line) -> bool:
    return bool(line.text) and line.link_chars >= _MENU_LINK_DENSITY * len(line.text)


def _has_article_marker(element: Element) -> bool:
    """Return whether an element is marked as the article. On html or body, a marker only means the page has one."""
    return element.story and element.tag not in _PAGE_TAGS


def _is_article_wrapper(element: Element) -> bool:
    """Return whether a headline-and-body wrapper holds only the article: it is marked or strictly inside the page."""
    root = element
    while root.parent:
        root = root.parent
    return (
        element.story
        or root.lines.start < element.lines.start
        and element.lines.stop < root.lines.stop
    )


def _drop_menus(lines: Sequence[Line]) -> Iterator[Line]:
    """Drop runs of lines with high link density. A paragraph consisting of a single link is kept."""
    for is_link_run, run in groupby(lines, _is_link):
        run = list(run)
        if not is_link_run or sum(line.links for line in run) < _MIN_MENU_LINKS:
            yield from run
