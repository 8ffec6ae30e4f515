"""Parse a web page into blocks of visible text and their enclosing elements.

The parser runs in linear time and accepts any input: unclosed and unmatched tags are handled as in a browser, and an
unterminated comment, script or tag extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from tallyloom.functions.markup import unescape

# Elements whose content is never rendered as text.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|noframes|svg"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""
    ((?:[^<]++|<(?![a-z/!?]))++)                                      # text
    | <!--(?:-?>|.*?(?:-->|\Z))                                       # a comment
    | <({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?                          # a tag
    | <[^>]*+>?                                                       # a declaration
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=/]|$)|\sstyle\s*=\s*+["']?[^"'=]*display\s*:\s*none""",
    re.IGNORECASE,
)
_QUOTED_UNLESS_STYLE = re.compile(
    r"""(\sstyle\s*=\s*(?:"[^"]*"|'[^']*'))|"[^"]*"|'[^']*'""", re.IGNORECASE
)

# Block elements start a new line; void elements have no content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
# Inline elements, which only mark up a span of text.
_INLINE_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong sub sup tt u".split()
)
# Maps each start tag to the open elements it implicitly closes. Block elements also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``parent`` and ``box`` (nearest block ancestor or self) are indices into ``Page.elements``."""

    tag: str
    attributes: str
    parent: int
    box: int
    is_hidden: bool


@dataclass(slots=True)
class Block:
    """A line of text, the innermost element that contains all of it, and the number of characters inside links."""

    text: str
    element: int
    link_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page: elements in start-tag order after a synthetic document root, and blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("", "", 0, 0, False)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into non-empty text blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    for token in _TOKEN.finditer(html):
        text, _, closing, tag, attributes = token.groups()
        if text:
            parser.add_text(text)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.page


class _PageParser:
    """Tracks the open elements and the current text block while a page is parsed."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack = [0]
        self._open: dict[str, list[int]] = defaultdict(list)
        # Closed inline elements that stay on the stack until the block elements inside them are closed too.
        self._ended: set[int] = set()
        self._leaves: list[str] = []
        self._link_chars = 0
        # The lowest common ancestor of the buffered text nodes, and the minimum stack depth since the first of them.
        self._holder = self._low_water = 0

    def add_text(self, raw: str) -> None:
        if self.page.elements[self._stack[-1]].is_hidden:
            return
        text = unescape(raw)
        if not text.strip():
            if self._leaves:
                self._leaves.append(text)
            return
        if not self._leaves:
            self._low_water = len(self._stack)
        self._holder = self._stack[self._low_water - 1]
        self._leaves.append(text)
        if self._open["a"]:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        stack = self._stack
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag != "br" and (
                (block_tag := elements[elements[stack[-1]].box].tag) == "p"
                or block_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(block_tag)
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS:
            return
        parent = elements[stack[-1]]
        is_hidden = parent.is_hidden or (
            tag not in ("html", "body") and _is_hidden(attributes)
        )
        elements.append(
            Element(
                tag,
                attributes,
                stack[-1],
                len(elements) if is_block else parent.box,
                is_hidden,
            )
        )
        stack.append(len(elements) - 1)
        self._open[tag].append(stack[-1])

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. Closing an inline element never ends a block."""
        elements, stack = self.page.elements, self._stack
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self._open[tag]:
            return
        element_index = self._open[tag][-1]
        if tag in _INLINE_TAGS and elements[stack[-1]].box > element_index:
            self._ended.add(self._open[tag].pop())
            return
        while stack[-1] >= element_index or stack[-1] in self._ended:
            closed_index = stack.pop()
            if closed_index not in self._ended:
                self._open[elements[closed_index].tag].pop()
            if elements[closed_index].tag in BLOCK_TAGS:
                self.end_block()
        self._low_water = min(self._low_water, len(stack))

    def end_block(self) -> None:
        if self._leaves:
            text = " ".join("".join(self._leaves).split())
            self.page.blocks.append(
                Block(text, self._holder, min(self._link_chars, len(text)))
            )
            self._leaves, self._link_chars = [], 0


def _is_hidden(attributes: str) -> bool:
    """Return whether the attributes hide an element, ignoring the word "hidden" in a class name or title."""
    return bool(
        _HIDDEN.search(attributes)
        and _HIDDEN.search(_QUOTED_UNLESS_STYLE.sub(r"\1", attributes))
    )
