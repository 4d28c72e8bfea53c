"""Parse a web page into text lines with tag counts, using the standard library's event-based HTML parser.

Each line corresponds to one rendered block, so minified and pretty-printed pages produce the same lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from dinemart.llm import page_roles
from dinemart.llm.page_roles import HEADINGS

# Tag categories: text blocks, block containers, void elements (no end tag), and elements whose content is skipped.
_TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption "
    "details summary hgroup".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside menu form fieldset dialog".split()
)
_BLOCK_TAGS = _TEXT_BLOCKS | _CONTAINER_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio select textarea button".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS - {"br"}}

_FORM_LINE_THRESHOLD = 8

_BYTE_ORDER_MARK = "\ufeff"
_NUM_QUOTE_TYPES = 2
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*+)>|.*)", re.DOTALL)
# Python rejects integers with thousands of digits; the first eight significant digits already exceed any code point.
_LONG_CHARREF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its subtree's character count and line range, and state inherited from its ancestors."""

    tag: str
    parent: Element | None = None
    path: int = 0
    marked: bool = False
    story: bool = False
    unread: bool = False
    in_link: bool = False
    in_main: bool = False
    article: Element | None = None
    block: Element | None = None
    group: Element | None = None
    depth: int = 0
    chars: int = 0
    has_headline: bool = False
    furniture: bool = False
    lines: range = range(0)


@dataclass(slots=True)
class Line:
    """A block's ``text``, the tag count since the previous line, and its text fragments with their parent elements."""

    text: str = ""
    tags: int = 0
    links: int = 0
    pieces: list[tuple[str, Element]] = field(default_factory=list)

    @property
    def block(self) -> Element:
        return self.pieces[0][1].block

    @property
    def link_chars(self) -> int:
        return min(
            sum(len(text.strip()) for text, element in self.pieces if element.in_link),
            len(self.text),
        )


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's lines in document order. Boilerplate lines keep their tag counts but have empty text."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF.sub(r"&#\1", html.removeprefix(_BYTE_ORDER_MARK)))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """Parser that tracks open elements on a stack and recovers from missing or unmatched end tags much like a browser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.group = root
        self.lines: list[Line] = []
        self._line = Line()
        self._stack, self._elements = [root], []
        self._open_by_tag: defaultdict[str, list[Element]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (block := self._stack[-1].block).tag, ()
            ):
                if self._stack[-1].unread and not block.unread:
                    break
                self._close(block)
        elif tag == "a":
            self._close_latest("a")
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._line.tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close_latest(tag)

    def handle_data(self, data: str) -> None:
        if not (element := self._stack[-1]).unread:
            element.chars += len(data.strip())
            self._line.pieces.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment, which may be as short as ``<!-->``. An unterminated one consumes the rest of the page."""
        return _COMMENT.match(self.rawdata, i).end()

    def close(self) -> None:
        self._skip_endless_tags()
        super().close()
        self._end_line()
        root, *unclosed = self._stack
        if unclosed:
            self._close(unclosed[0])
        root.lines = range(len(self.lines))
        for element in self._elements:
            element.furniture = (
                element.parent.furniture
                or element.marked
                and not _is_page_wrapper(element, root)
            )
        for line in self.lines:
            line.text = " ".join(
                "".join(
                    " " if parent.furniture else text for text, parent in line.pieces
                ).split()
            )
        _clear_comment_sections(self.lines)

    def _skip_endless_tags(self) -> None:
        """Drop unterminated tags, which the base class would emit as text in quadratic time.

        The last quote of each type may be unmatched, in which case parsing resumes after the next ``>``. Any other
        unterminated tag extends to the end of the page.
        """
        for _ in range(_NUM_QUOTE_TYPES):
            if _MARKUP_START.match(self.rawdata):
                rest, self.rawdata = self.rawdata.partition(">")[2], ""
                self.feed(rest)
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._stack[-1]
        in_article = parent.article is not None or parent.in_main
        is_source_code = tag == "span" and bool(
            self._open_by_tag["pre"] or self._open_by_tag["code"]
        )
        is_link = tag == "a" and "href" in attrs
        is_main = page_roles.is_main(tag, attrs)
        element = Element(
            tag,
            parent,
            path=hash((parent.path, tag, attrs.get("class"))),
            marked=not is_source_code
            and page_roles.has_boilerplate_hint(tag, attrs, in_article),
            story=tag in _CONTAINER_TAGS and page_roles.has_article_hint(tag, attrs),
            unread=parent.unread
            or tag in _SKIPPED_TAGS
            or page_roles.is_hidden(tag, attrs),
            in_link=parent.in_link or is_link,
            in_main=parent.in_main or is_main,
            depth=len(self._stack),
            has_headline=(tag == "h1" or is_main) and parent.block.tag != "header",
            lines=range(len(self.lines), 0),
        )
        element.article = element if tag == "article" else parent.article
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.group = element if tag in _CONTAINER_TAGS else parent.group
        if tag in HEADINGS | {"p"} and parent.block.tag == "td":
            element.group = parent.block
        self._line.links += is_link
        self._stack.append(element)
        self._elements.append(element)
        self._open_by_tag[tag].append(element)

    def _close_latest(self, tag: str) -> None:
        """Close the innermost open ``tag``, ignoring unmatched end tags and formatting opened in an outer block."""
        if candidates := self._open_by_tag[tag]:
            latest = candidates[-1]
            if (
                tag in _BLOCK_TAGS
                or latest.unread
                or latest.marked
                or tag == "a"
                or latest.block is self._stack[-1].block
            ):
                self._close(latest)

    def _close(self, element: Element) -> None:
        while len(self._stack) > element.depth:
            closed = self._stack.pop()
            self._open_by_tag[closed.tag].pop()
            closed.lines = range(closed.lines.start, len(self.lines))
            closed.parent.chars += closed.chars
            closed.parent.has_headline |= closed.has_headline

    def _end_line(self) -> None:
        if any(text.strip() for text, _ in self._line.pieces):
            self.lines.append(self._line)
            self._line = Line()
        else:
            self._line.pieces.clear()


def _is_page_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element wraps the page content, despite any boilerplate hint. Some sites use a form for this."""
    if element.has_headline:
        return 2 * element.chars > root.chars
    return (
        element.tag == "form"
        and element.chars == root.chars
        and len(element.lines) > _FORM_LINE_THRESHOLD
    )


def _clear_comment_sections(lines: list[Line]) -> None:
    """Clear the text of each comment section, from its heading to the end of its container.

    The text is kept if an ``h1`` or a heading of equal or higher rank follows in the same container, since that
    means the article continues.
    """
    top_following_tags: dict[Element, str] = {}
    next_h1_index = len(lines)
    clear_until = [0] * len(lines)
    for index, line in reversed(list(enumerate(lines))):
        if not line.text or (heading := line.block).tag not in HEADINGS:
            continue
        next_h1_index = index if heading.tag == "h1" else next_h1_index
        following_tag = top_following_tags.get(heading.group)
        end = heading.group.lines.stop
        article_continues = (
            next_h1_index < end
            or following_tag is not None
            and following_tag <= heading.tag
        )
        if page_roles.is_comments_heading(line.text) and not article_continues:
            clear_until[index] = end
        else:
            top_following_tags[heading.group] = min(
                heading.tag, following_tag or heading.tag
            )
    for index, section_end in enumerate(accumulate(clear_until, max)):
        if index < section_end:
            lines[index].text = ""
