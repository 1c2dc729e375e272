"""Parse an HTML page into a list of text blocks, each with its enclosing elements."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, as defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object option script
    select style svg template textarea title video""".split()
)
# Maps a start tag to (open tags it implicitly closes, ancestor tags that bound the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``names`` holds its class, id, role and itemprop."""

    tag: str
    names: str = ""
    classes: str = ""
    parent: Element | None = None


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between block boundaries. ``unlinked`` is its non-link length."""

    text: str
    unlinked: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` lists parents before their children, starting with the root."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string, closing unclosed elements as browsers do and ignoring stray end tags."""
    parser = _PageParser()
    # HTMLParser fails on unknown marked sections and oversized numeric character references.
    html = _OVERSIZED_CHAR_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!_[")
    )
    # Append a comment to terminate any truncated tag or comment, so it isn't parsed as text.
    parser.feed(html + "<!--'\"-->")
    parser.close()
    parser.end_block()
    return parser.page


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Element
    is_hidden: bool = False
    is_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack = [_OpenElement("", self.page.elements[0])]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head"):
            return
        if tag in BLOCK_TAGS and self._depths.get("p"):
            self._close_to(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            open_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if open_depth > scope_depth:
                self._close_to(open_depth)

        parent = self._stack[-1]
        values = {name: value or "" for name, value in attrs}
        is_hidden = (
            parent.is_hidden
            or tag in NON_PROSE_TAGS
            or bool(values)
            and _is_hidden(values)
        )
        is_link = parent.is_link or tag == "a" and "href" in values
        block = parent.block
        if tag in BLOCK_TAGS:
            names = " ".join(
                values[x] for x in ("class", "id", "role", "itemprop") if x in values
            )
            block = Element(tag, names, values.get("class", ""), parent.block)
            self.page.elements.append(block)
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, is_hidden, is_link))

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(tag)
        crosses_block = self._stack[depth].block is not self._stack[-1].block
        if depth and (
            tag in BLOCK_TAGS or self._stack[depth].is_hidden or not crosses_block
        ):
            self._close_to(depth)
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.tag == "title":
            self.page.title = self.page.title or " ".join(data.split())
        elif not current.is_hidden:
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if current.is_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                block = Block(
                    text, max(len(text) - self._linked, 0), self._stack[-1].block
                )
                self.page.blocks.append(block)
            self._parts, self._linked = [], 0

    def _depth(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
