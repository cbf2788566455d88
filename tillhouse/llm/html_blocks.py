"""Parse possibly malformed HTML into visible text blocks and an element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by parsing and rendering behaviour.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Maps each start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "category-social" do not describe the element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
# Marked sections and oversized numeric character references, which make HTMLParser fail.
_MALFORMED_MARKUP_PATTERN = re.compile(r"<!\[(?!CDATA\[)|&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A node, stored after its parent. `names` holds its class, id, role and itemprop tokens."""

    tag: str
    names: frozenset[str]
    parent: int
    depth: int
    block: int
    hidden: bool
    linked: bool


@dataclass(slots=True)
class Block:
    """A block of visible text. `distance` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: int
    distance: int


def parse_blocks(html: str) -> tuple[list[Block], list[Element], str]:
    """Return the blocks in document order, the elements and the title.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    parser.feed(
        _MALFORMED_MARKUP_PATTERN.sub(
            lambda match: "<! " if match[0] == "<![" else "�", html
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements, " ".join("".join(parser.title).split())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", frozenset(), 0, 0, 0, False, False)]
        self.title: list[str] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._after_break = False
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
        if tag in _VOID_TAGS:
            return

        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        attributes, names = dict(attrs), frozenset()
        hidden = parent.hidden or tag in _NON_TEXT_TAGS
        if attributes and tag not in ("html", "body"):
            labels = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            names = frozenset(
                map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_QUALIFIER_PATTERN.sub("", labels)),
                )
            )
            hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
            hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        block_index = index if tag in _BLOCK_TAGS else parent.block
        in_link = parent.linked or tag == "a" and "href" in attributes
        element = Element(
            tag, names, self._open[-1], len(self._open), block_index, hidden, in_link
        )
        self.elements.append(element)
        self._open.append(index)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._end_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self.elements[self._open[-1]]
        if not element.hidden:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if element.linked else 0
            self._after_break &= data.isspace()
        elif element.tag == "title":
            self.title.append(data)

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            element_index = self.elements[self._open[-1]].block
            depth = self.elements[element_index].depth
            previous_depth = (
                self.elements[self.blocks[-1].element].depth if self.blocks else 0
            )
            distance = previous_depth + depth - 2 * min(self._shallowest, depth)
            link_density = min(1.0, self._link_length / len(text))
            self.blocks.append(Block(text, link_density, element_index, distance))
            self._shallowest = depth
        self._pieces, self._link_length, self._after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single <br> as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        while True:
            block = self.elements[self.elements[self._open[-1]].block]
            if not (
                block.tag == "p"
                or block.tag in HEADING_TAGS
                or block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            while len(self._open) > block.depth:
                self._end_innermost()

    def _end_innermost(self) -> str:
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self._shallowest = min(self._shallowest, element.depth - 1)
        return element.tag
