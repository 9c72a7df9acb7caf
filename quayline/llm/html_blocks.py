"""Parse an HTML page into text blocks, recording their enclosing elements and markup-derived features.

Parsing takes linear time even on malformed markup, which ``html.parser`` does not guarantee.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is not parsed as markup, and elements that render no body text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

HEADER = "header"
COMMENTS = "comments"
FURNITURE = "furniture"
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in role, class and id attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = {
    COMMENTS: frozenset(
        "comment comments commentlist discussion disqus replies reply respond responses".split()
    ),
    FURNITURE: frozenset(
        """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
        breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog foot footer form gdpr
        legal login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination
        paywall popup promo promotion recommended related search share sharing side sidebar signup social sponsor
        sponsored subscribe subscription tags toolbar topbar trending widget""".split()
    ),
    HEADER: frozenset(["head", "header"]),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-social describe the article, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_ARTICLE_CLASS = re.compile(r"\b(?:article|entry|post|story)(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of blocks it contains. ``mark`` is its boilerplate category, if any."""

    tag: str
    parent: Element | None
    first: int = 0
    stop: int = 0
    classes: str = ""
    mark: str | None = None
    silent: bool = False
    linked: bool = False
    in_content: bool = False
    holds_content: bool = False

    @property
    def blocks(self) -> range:
        return range(self.first, self.stop)

    @property
    def size(self) -> int:
        return self.stop - self.first


@dataclass
class Block:
    text: str
    link_density: float
    element: Element

    @property
    def own_length(self) -> float:
        """Number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order and the block-level elements in post-order (children first)."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                parser.end(tag)
            elif tag not in _RAW_END_TAG_PATTERNS:
                parser.start(tag, match[3])
            elif not match[3].endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(html, position).start()
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._elements: list[Element] = []
        self._stack = [Element("", None)]
        self._holder = self._stack[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if not raw_text or self._stack[-1].silent:
            return
        text = _decode_char_refs(raw_text) if "&" in raw_text else raw_text
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._stack[-1].linked:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.end(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._holder.tag == "p" or self._holder.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not raw_attributes.endswith("/")
        ):
            self._push(tag, raw_attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag] and (tag in _BLOCK_TAGS or self._ends_inline(tag)):
            while self._pop().tag != tag:
                pass

    def finish(self) -> tuple[list[Block], list[Element]]:
        while self._stack:
            self._pop()
        return self._blocks, self._elements

    def _ends_inline(self, tag: str) -> bool:
        """Return whether an inline end tag should close its element.

        A stray ``</b>`` must not close the enclosing paragraph, but links and buttons can wrap block-level elements.
        """
        return self._stack[-1] is not self._holder or tag == "a" or tag in _SKIPPED_TAGS

    def _push(self, tag: str, raw_attributes: str) -> None:
        parent = self._stack[-1]
        is_block = tag in _BLOCK_TAGS
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        category = (
            _classify_boilerplate(tag, attributes)
            if attributes or tag in _BOILERPLATE_TAGS
            else None
        )
        is_content = not category and (
            tag in ("article", "main") or attributes.get("role") in ("article", "main")
        )
        classes = attributes.get("class", "")
        element = Element(
            tag,
            self._holder,
            first=len(self._blocks),
            classes=classes,
            mark=category,
            silent=parent.silent or tag in _SKIPPED_TAGS or _is_hidden(attributes),
            # Count inline boilerplate as link text to penalize blocks it dominates without leaving gaps in prose.
            linked=parent.linked
            or (tag == "a" and "href" in attributes)
            or (category is not None and not is_block),
            in_content=parent.in_content
            or is_content
            or (tag != "body" and bool(_ARTICLE_CLASS.search(classes))),
            holds_content=is_content,
        )
        self._stack.append(element)
        self._open[tag] += 1
        if is_block:
            self._holder = element

    def _pop(self) -> Element:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element is self._holder:
            self._end_block()
            element.stop = len(self._blocks)
            self._elements.append(element)
            if element.parent:
                self._holder = element.parent
                self._holder.holds_content |= element.holds_content
        return element

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                Block(text, min(self._link_chars / len(text), 1.0), self._holder)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _decode_char_refs(raw_text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the Unicode range, because
    Python rejects integer strings with thousands of digits.
    """
    return unescape(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text)
    )


def _classify_boilerplate(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in ("html", "body", "main", "h1"):
        return None
    # Ignore heading IDs, which are usually slugs of the heading text and do not indicate its role.
    attr_values = " ".join(
        attributes.get(name, "")
        for name in ("role", "class", *["id"] * (tag not in HEADINGS))
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_values))
    }
    if tag in _BOILERPLATE_TAGS:
        words.add(tag)
    return next(
        (
            category
            for category, keywords in _BOILERPLATE_KEYWORDS.items()
            if not keywords.isdisjoint(words)
        ),
        None,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"]) is not None
        )
    )
