"""Parse an HTML page into text blocks attached to a tree of block-level elements."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# As in browsers, deeper content is attached to the element at the depth limit. No text is lost.
MAX_DEPTH = 256

# HTML tags grouped by role. All other tags are treated as inline.
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody td tfoot th thead tr ul".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | _PROSE_TAGS
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True, eq=False, slots=True)
class Element:
    """A block-level element with its class attribute and the tokens of its class, id and role."""

    tag: str = ""
    classes: str = ""
    names: frozenset[str] = frozenset()
    parent: Element | None = None


@dataclass(frozen=True, eq=False, slots=True)
class TextBlock:
    """Text between block boundaries. ``linked`` is the fraction inside links (link density)."""

    element: Element
    text: str
    linked: float


def split_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return the visible text blocks and all elements in document order, root element first.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as
    whitespace; two in a row end the block. Missing end tags are inferred and unmatched end tags
    are ignored.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser rejects unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


@dataclass(frozen=True, slots=True)
class _OpenTag:
    tag: str
    element: Element
    unread: bool = False
    linked: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.elements = [Element()]
        self._open = [_OpenTag("", self.elements[0])]
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        if tag in _BLOCK_TAGS:
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
            self.end_block()
        elif tag == "a" and self._open[-1].linked:
            self.handle_endtag(tag)
        parent, attributes = self._open[-1], dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        skipped = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or bool(hidden and tag not in ("html", "body"))
        )
        if len(self._open) < MAX_DEPTH or skipped != parent.unread:
            element = (
                self._new_element(tag, attributes)
                if tag in _BLOCK_TAGS
                else parent.element
            )
            in_link = parent.linked or (tag == "a" and "href" in attributes)
            self._open.append(_OpenTag(tag, element, skipped, in_link))

    def handle_endtag(self, tag: str) -> None:
        """Close ``tag``. Block tags close all descendants; plain inline tags leave them open."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (open_tag := self._open[depth]).tag == tag:
                if not (tag in _BLOCK_TAGS or open_tag.unread or open_tag.linked):
                    del self._open[depth]
                    return
                if self._open[depth - 1].element is not self._open[-1].element:
                    self.end_block()
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if current.linked:
                self._linked_chars += len("".join(data.split()))

    def end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a new block."""
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(TextBlock(self._open[-1].element, text, link_density))
        self._pieces, self._linked_chars = [], 0

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        attr_values = [attributes.get(name) or "" for name in ("class", "id", "role")]
        names = frozenset(
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(" ".join(attr_values))
        )
        self.elements.append(
            Element(tag, attr_values[0], names, self._open[-1].element)
        )
        return self.elements[-1]
