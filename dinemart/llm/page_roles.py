"""Heuristics that classify HTML elements as article content, boilerplate or hidden from their tags and attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu form dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar pagination toolbar topbar masthead banner "
    "contentinfo copyright aside complementary widget related share sharing social "
    "notice alert cookie cookies consent gdpr popup modal dialog subscribe signup "
    "ad ads promo sponsor sponsored "
    "reply replies discussion".split()
)
# Stems that are safe to match as substrings, and names that are only unambiguous as an exact match.
_BOILERPLATE_STEM = re.compile(
    "sidebar|footer|breadcrumb|newsletter|advert|adsby|sharebar|disqus|comment(?!ar|at|ed)"
    "|cookie(?:bar|banner|notice|consent)|(?:main|top|sub|site)(?:nav|menu)"
)
_BOILERPLATE_NAMES = frozenset("side rail foot".split())
_ARTICLE_WORDS = frozenset("article story post entry".split())

# Classes such as has-sidebar, which describe element state or page layout rather than the element's role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category|layout)[-_]|content-sidebar|comments?[-_](?:open|closed|enabled))\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Comment section headings in English, French, German and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:readers?\W? |user |leave a )?"
    r"(?:comments?|repl(?:y|ies)|commentaires?|kommentare?|comentarios?)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)


def is_hidden(tag: str, attrs: Mapping[str, str]) -> bool:
    """Return whether the element is hidden. ``html`` and ``body`` are exempt because scripts unhide them on load."""
    hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )
    return hidden and tag not in ("html", "body")


def is_main(tag: str, attrs: Mapping[str, str]) -> bool:
    return tag == "main" or attrs.get("role") == "main"


def has_article_hint(tag: str, attrs: Mapping[str, str]) -> bool:
    return (
        tag == "article"
        or is_main(tag, attrs)
        or bool(attrs and _ARTICLE_WORDS & _words(_element_identifiers(tag, attrs)))
    )


def has_boilerplate_hint(tag: str, attrs: Mapping[str, str], in_article: bool) -> bool:
    """Return whether the element looks like boilerplate. An article's own header is exempt as it holds the headline."""
    if tag in _BOILERPLATE_TAGS:
        return not (in_article and tag == "header")
    if not attrs or tag in ("html", "body") or is_main(tag, attrs):
        return False
    identifiers = _element_identifiers(tag, attrs)
    words = _words(identifiers)
    return bool(
        _BOILERPLATE_WORDS & words
        or ("header" in words and not in_article)
        or _BOILERPLATE_NAMES.intersection(identifiers.lower().split())
        or _BOILERPLATE_STEM.search(identifiers.lower())
        or attrs.get("aria-hidden") == "true"
    )


def is_comments_heading(heading: str) -> bool:
    return bool(_COMMENTS_HEADING.fullmatch(heading))


def _element_identifiers(tag: str, attrs: Mapping[str, str]) -> str:
    """Return the element's classes, role and id. Heading ids are excluded because they just repeat the heading text."""
    attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    return _STATE_CLASS.sub(
        "", " ".join(attrs[name] for name in attr_names if name in attrs)
    )


def _words(identifiers: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(identifiers)}
