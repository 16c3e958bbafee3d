"""Lenient HTML parser that splits a page, even a malformed one, into text runs and the elements that span them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Tag categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt"
    " ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}

# Tags, roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply search share sharing sidebar social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAME = re.compile(
    "(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_MAIN_NAME = re.compile("main|(?:main|page)?[-_]*content")
# Names that describe an element's state or topic rather than its role, e.g. "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAME = re.compile("(?:^|[-_])(?:has|with|no|tag|category)[-_]")

# Matches a comment, a tag with its attributes, or a declaration. It never backtracks, so malformed pages also
# parse in linear time.
_TOKEN = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --> | \Z ) )
           | (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

ARTICLE = "article"
MAIN = "main"
SURROUNDING = "surrounding"


@dataclass(slots=True)
class Element:
    """An element spanning the text runs from ``start`` to ``end``. ``digest`` hashes its subtree's tags and text."""

    tag: str
    role: str | None
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        """Whether this is a block-level element."""
        return self.tag not in _INLINE_TAGS


class Page(NamedTuple):
    """Decoded text runs, with spaces at block boundaries, and the elements that contain text, in post-order."""

    runs: list[str]
    elements: list[Element]


def parse(html: str) -> Page:
    """Parse a page without recursion, skipping comments, scripts, styles and other raw text elements."""
    builder, position = _TreeBuilder(), 0
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            )
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._page = Page([], [])
        self._stack = [Element("", None, 0)]
        self._depths = Counter()

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._page.runs.append(text)
        if trimmed := text.strip():
            self._stack[-1].content.append(trimmed)

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            if tag != "br" and self._depths["p"]:
                self.close("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._page.runs.append(" ")
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            role = _classify_element(
                tag, attributes, bool(self._depths["article"] or self._depths["main"])
            )
            self._stack.append(Element(tag, role, len(self._page.runs)))
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            self._pop()
        if tag not in _INLINE_TAGS:
            self._page.runs.append(" ")

    def finish(self) -> Page:
        while len(self._stack) > 1:
            self._pop()
        return self._page

    def _pop(self) -> None:
        element = self._stack.pop()
        self._depths[element.tag] -= 1
        if element.content:
            element.end = len(self._page.runs)
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\0".join([element.tag, *element.content]).encode()
                )
                >> 1
            )
            self._stack[-1].content.append(hex(element.digest))
            self._page.elements.append(element)


def _classify_element(tag: str, attributes: str, in_article: bool) -> str | None:
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return SURROUNDING
    tag_role = tag if tag in (ARTICLE, MAIN) else None
    if not attributes or tag in ("html", "body"):
        return tag_role
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    ):
        return SURROUNDING
    # Ignore heading ids: they are anchors generated from the heading text.
    name_attrs = (
        ("class", "role")
        if re.fullmatch("h[1-6]", tag)
        else ("class", "id", "role", "itemprop")
    )
    raw_names = " ".join(attr_values.get(key, "") for key in name_attrs)
    name_variants = (
        f"{raw_names} {_CAMEL_CASE_BOUNDARY.sub('-', raw_names)}".lower().split()
    )
    names = [name for name in name_variants if not _DESCRIPTIVE_NAME.search(name)]
    words = set(re.findall("[a-z]+", " ".join(names)))
    if (
        words & _BOILERPLATE_KEYWORDS
        or "header" in words
        and not (in_article or _ARTICLE_NAME.search(" ".join(names)))
    ):
        return SURROUNDING
    if tag_role or any(map(_ARTICLE_NAME.fullmatch, names)):
        return tag_role or ARTICLE
    return MAIN if any(map(_MAIN_NAME.fullmatch, names)) else None
