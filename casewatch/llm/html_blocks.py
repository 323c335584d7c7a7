"""Segment HTML into text blocks, recording each block's link text length and position in the DOM."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Prefixes showing that a class describes layout or topic rather than boilerplate, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the block indices [`first`, `end`)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    furniture: bool = False
    content: bool = False


@dataclass(slots=True)
class Block:
    """A text block. `link_chars` includes inline boilerplate, and `furniture` is set if the block has no other text.
    `joint` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_chars: int
    element: Element
    joint: int
    furniture: bool = False


@dataclass
class Page:
    """A parsed page. `elements` are in document order, and `language` is the language declared in the markup."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    language: str | None = None


def read_page(html: str) -> Page:
    """Parse any string into a `Page`, tolerating missing or unmatched end tags and truncated markup."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    return parser.finish()


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: Element
    depth: int
    unread: bool = False
    link: bool = False
    furniture: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("html", None, 0)
        self._page = Page(elements=[root])
        self._stack = [_OpenElement("html", root, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._joint = 0
        self._after_break = self._has_own_text = False

    def finish(self) -> Page:
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for unclosed in self._stack:
            unclosed.element.end = len(self._page.blocks)
        return self._page

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in ("html", "head", "body", "meta"):
            self._page.language = self._page.language or _get_declared_language(
                tag, attributes
            )
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].element.tag, ()):
                self.handle_endtag(self._stack[-1].element.tag)
            self._end_block()
            self._push(tag, attributes)
        else:
            if tag == "a":
                self.handle_endtag("a")
            self._push(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            top = self._stack[-1]
            if top.tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag != "a" and not top.unread:
                    return
                self._end_block()
                top.element.end = len(self._page.blocks)
                self._joint = min(self._joint, top.depth - 1)
            self._stack.pop()
            self._open_tags[top.tag] -= 1
            if top.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.unread:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._has_own_text |= not (top.furniture or data.isspace())
            if top.link or top.furniture:
                self._link_chars += len(" ".join(data.split()))

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            return
        top = self._stack[-1]
        is_skipped = top.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        element = top.element
        depth = top.depth
        in_link = top.link
        in_boilerplate = top.furniture
        if tag in _BLOCK_TAGS:
            element = Element(tag, element, len(self._page.blocks))
            depth = depth + 1
            element.furniture, element.content = _is_boilerplate(
                tag, attributes
            ), _is_content(tag, attributes)
            self._page.elements.append(element)
        else:
            in_link = in_link or tag == "a" and "href" in attributes
            in_boilerplate = in_boilerplate or _is_boilerplate(tag, attributes)
        self._stack.append(
            _OpenElement(tag, element, depth, is_skipped, in_link, in_boilerplate)
        )
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            top = self._stack[-1]
            self._page.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    top.element,
                    self._joint,
                    not self._has_own_text,
                )
            )
            self._joint = top.depth
        self._parts, self._link_chars, self._after_break, self._has_own_text = (
            [],
            0,
            False,
            False,
        )


def _get_declared_language(tag: str, attributes: dict[str, str]) -> str | None:
    if tag != "meta":
        declared = attributes.get("lang") or attributes.get("xml:lang", "")
    elif (attributes.get("http-equiv") or attributes.get("property", "")).lower() in (
        "content-language",
        "og:locale",
    ):
        declared = attributes.get("content", "")
    else:
        return None
    return re.match(r"\s*([a-z]*)", declared.lower())[1] or None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_content(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if (
            tag not in HEADING_TAGS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            and _QUALIFIERS.isdisjoint(words[:-1])
        ):
            return True
    return False
