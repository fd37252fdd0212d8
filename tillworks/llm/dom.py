"""Parse an HTML page into a tree of block elements with visible text nodes as leaves.

The parser is lenient and runs in linear time: missing end tags are implied, unmatched end tags are
ignored, and truncated markup is closed at the end of the page.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"

# Tags grouped by how the HTML standard renders them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_STRUCTURAL_TAGS = frozenset("html head body tbody tfoot thead".split())
_CONTROL_TAGS = frozenset("button label select".split())
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "audio iframe noscript script style svg template textarea title video".split()
}

# Open elements implicitly closed by each start tag, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A text node, or an element with the words from its class, id and role attributes.

    Text nodes with the same ``block`` number are rendered as one paragraph.
    """

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    block: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


def parse(page: str | None) -> list[Node]:
    """Parse a page into its root (parent -1) and all nodes that contain text, in document order."""
    page, builder, pos = page or "", _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag and (tag := tag.lower()) not in _SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, attributes)
        elif tag and not attributes.endswith("/"):
            pos = _SKIPPED_TAG_END_PATTERNS[tag].search(page, pos).end()
    builder.add_text(page[pos:])
    return _drop_empty_nodes(builder.nodes)


def extract_paragraphs(nodes: list[Node]) -> dict[int, str]:
    """Return the nodes' text keyed by block, in document order, with whitespace collapsed."""
    blocks = {}
    for node in nodes:
        if node.pieces:
            blocks.setdefault(node.block, []).extend(node.pieces)
    texts = (
        (block, " ".join("".join(pieces).split())) for block, pieces in blocks.items()
    )
    return {block: text for block, text in texts if text}


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, "html")]
        self._blocks, self._open_blocks = [0], Counter()
        # Stack of open inline elements, as (tag, index of the parent node for its text).
        self._inline, self._open_inline = [], Counter()
        self._block = 0
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        last_node, parent = self.nodes[-1], self._parent()
        if raw_text.isspace() and last_node.block != self._block or not raw_text:
            return
        if (last_node.tag, last_node.parent, last_node.block) != (
            TEXT_TAG,
            parent,
            self._block,
        ):
            self.nodes.append(last_node := Node(parent, TEXT_TAG, block=self._block))
        last_node.pieces.append(text := _decode_entities(raw_text))
        if self._link_depth:
            last_node.link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                open_tag := self.nodes[self._blocks[-1]].tag
            ) in tags_to_close or open_tag in HEADING_TAGS:
                self._close_block()
            self._break()
            self.nodes.append(
                Node(self._parent(), tag, _extract_semantic_names(attributes))
            )
            self._blocks.append(len(self.nodes) - 1)
            self._open_blocks[tag] += 1
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._break()
        elif tag not in _VOID_TAGS and tag not in _STRUCTURAL_TAGS:
            parent = self._parent()
            if (names := _extract_semantic_names(attributes)) or tag in _CONTROL_TAGS:
                self.nodes.append(Node(parent, tag, names, self._block))
                parent = len(self.nodes) - 1
            self._inline.append((tag, parent))
            self._open_inline[tag] += 1
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._blocks)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_blocks.get(tag):
            while self._close_block() != tag:
                pass
        elif self._open_inline.get(tag):
            while self._close_inline() != tag:
                pass

    def _parent(self) -> int:
        return self._inline[-1][1] if self._inline else self._blocks[-1]

    def _break(self) -> None:
        self._block += 1
        self._inline.clear()
        self._open_inline.clear()

    def _close_block(self) -> str:
        self._break()
        tag = self.nodes[self._blocks.pop()].tag
        self._open_blocks[tag] -= 1
        if self._link_depth > len(self._blocks):
            self._link_depth = 0
        return tag

    def _close_inline(self) -> str:
        tag, _ = self._inline.pop()
        self._open_inline[tag] -= 1
        return tag


def _drop_empty_nodes(nodes: list[Node]) -> list[Node]:
    retained_indices = {0}
    for idx in reversed(range(1, len(nodes))):
        if nodes[idx].pieces or idx in retained_indices:
            retained_indices.update((idx, nodes[idx].parent))
    index_map = {old: new for new, old in enumerate(sorted(retained_indices))}
    retained_nodes = [nodes[idx] for idx in index_map]
    for node in retained_nodes[1:]:
        node.parent = index_map[node.parent]
    return retained_nodes


def _extract_semantic_names(attributes: str) -> frozenset[str]:
    """Return the words in class, id, role and itemprop, plus ``hidden`` for invisible elements."""
    names = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            names.update(map(str.lower, _NAME_PART.findall(value)))
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            names.add("hidden")
    return frozenset(names)


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int limit and are invalid anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
