"""Parse HTML into a tree of block elements, and align two trees with simple tree matching (Yang 1991)."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, takewhile
from operator import eq

TEXT_TAG = "#text"

# Deeper blocks are flattened into their ancestor at this depth, so that no page can overflow the call stack.
_MAX_DEPTH = 60

# Element categories from the HTML standard: block elements split the text, and void elements have no end tag.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# The open elements that each start tag implicitly closes. In addition, any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)

# Class names that describe the page or its layout rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")

# A node's label and the shapes of its children. Consecutive children with the same shape collapse into one entry.
Shape = tuple[str, tuple]


@dataclass(slots=True, eq=False)
class Node:
    """A block element or text node. ``furniture`` is true if the markup identifies it as boilerplate."""

    label: str
    furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)
    shape: Shape = (TEXT_TAG, ())

    def runs(self) -> list[list[Node]]:
        """Group consecutive children with the same shape, giving one group per child entry in ``shape``."""
        return [
            list(run) for _, run in groupby(self.children, lambda child: child.shape)
        ]


def get_tag(label: str) -> str:
    """Return the tag from a label, which is a tag followed by the words of its class, id and role."""
    return label.partition(" ")[0]


def parse_html(page: str) -> Node:
    """Parse a page into a tree of the blocks that contain text. Accepts any string, even with unbalanced tags."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(page)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class TreeMatcher:
    """Simple tree matching: finds the largest top-down mapping that preserves labels and sibling order."""

    def __init__(self):
        self._known: dict[tuple[Shape, Shape], tuple[int, dict[int, int]]] = {}

    def match(self, left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        """Return the number of matched nodes and a mapping of child indices from ``left`` to ``right``."""
        if left[0] != right[0]:
            return 0, {}
        cached = self._known.get((left, right))
        if cached is None:
            cached = self._known[left, right] = self._match_children(left[1], right[1])
        return cached

    def place(
        self, node: Node, shape: Shape | None, path: tuple = ()
    ) -> Iterator[tuple[Node, str, tuple]]:
        """Yield each text node under ``node`` in document order, with its parent tag and its path in ``shape``.

        The path of an unmatched text node ends at its deepest matched ancestor.
        """
        mapping = self.match(node.shape, shape)[1] if shape else {}
        tag = get_tag(node.label)
        for index, run in enumerate(node.runs()):
            matched_index = mapping.get(index)
            shape_and_path = (
                (None, path)
                if matched_index is None
                else (shape[1][matched_index], (*path, matched_index))
            )
            for child in run:
                if child.text:
                    yield child, tag, shape_and_path[1]
                else:
                    yield from self.place(child, *shape_and_path)

    def _match_children(self, left: tuple, right: tuple) -> tuple[int, dict[int, int]]:
        """Match the common prefix and suffix directly, which is always optimal, and align only the middle."""
        prefix_len = _common_prefix_length(left, right)
        suffix_len = _common_prefix_length(
            left[prefix_len:][::-1], right[prefix_len:][::-1]
        )
        mapping = {index: index for index in range(prefix_len)}
        mapping |= {
            len(left) - offset: len(right) - offset
            for offset in range(1, suffix_len + 1)
        }
        size, middle = self._align(
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        )
        size += sum(self.match(left[index], left[index])[0] for index in mapping)
        return 1 + size, mapping | {
            prefix_len + i: prefix_len + j for i, j in middle.items()
        }

    def _align(self, left: tuple, right: tuple) -> tuple[int, dict[int, int]]:
        scores = {
            shape: [self.match(shape, candidate)[0] for candidate in right]
            for shape in set(left)
        }
        best = [[0] * (len(right) + 1)]
        for shape in left:
            row = [0]
            for diagonal, above, score in zip(best[-1], best[-1][1:], scores[shape]):
                row.append(max(row[-1], above, diagonal + score))
            best.append(row)
        mapping, i, j = {}, len(left), len(right)
        while i and j:
            if best[i][j] == best[i][j - 1]:
                j -= 1
            elif best[i][j] == best[i - 1][j]:
                i -= 1
            else:
                i, j = i - 1, j - 1
                mapping[i] = j
        return best[-1][-1], mapping


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Each entry is (tag, block node, enclosing boilerplate tag)."""

    def __init__(self):
        self._root = Node("body")
        self._stack: list[tuple[str, Node, str]] = [("", self._root, "")]
        self._blocks, self._open = [""], Counter()
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._flush()
            while self._blocks[-1] == "p" or self._blocks[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self._blocks[-1])
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag == "svg")
        ):
            return
        _, node, boilerplate_tag = self._stack[-1]
        words, hidden = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ([], False)
        )
        boilerplate_tag = (
            self._furniture_around(tag, words, boilerplate_tag)
            if not hidden
            else "aside"
        )
        if is_block:
            self._blocks.append(tag)
            if len(self._blocks) <= _MAX_DEPTH:
                node = Node(" ".join([tag, *words]), bool(boilerplate_tag))
        self._stack.append((tag, node, boilerplate_tag))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag cannot close a block."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._flush()
        while self._open[tag] and (is_block or self._stack[-1][0] not in _BLOCK_TAGS):
            if self._pop() == tag:
                break

    def add_text(self, text: str) -> None:
        _, node, boilerplate_tag = self._stack[-1]
        if node.furniture or not boilerplate_tag:
            self._parts.append(html.unescape(text))
            self._link_chars += len(self._parts[-1]) if self._open["a"] else 0

    def finish(self) -> Node:
        self._flush()
        while len(self._stack) > 1:
            self._pop()
        return _assign_shape(self._root)

    def _furniture_around(self, tag: str, words: list[str], inherited_tag: str) -> str:
        """Return the boilerplate tag that applies to an element, or an empty string for content.

        Forms and headers are special cases: a form may wrap the whole page, and an article's header holds its title.
        """
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words):
            return "aside"
        if tag == "main" or (tag == "article" and inherited_tag == "form"):
            return ""
        if (
            tag in HEADING_TAGS
            and inherited_tag == "header"
            and (self._open["article"] or self._open["main"])
        ):
            return ""
        return inherited_tag or (
            "header"
            if tag == "header" or "header" in words
            else "form" if tag == "form" else ""
        )

    def _pop(self) -> str:
        tag, node, _ = self._stack.pop()
        self._open[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._blocks.pop()
            if node.children and node is not self._stack[-1][1]:
                self._stack[-1][1].children.append(_assign_shape(node))
        return tag

    def _flush(self) -> None:
        if self._parts:
            node = self._stack[-1][1]
            text = " ".join("".join(self._parts).split())
            if text:
                node.children.append(
                    Node(
                        TEXT_TAG, node.furniture, text, min(self._link_chars, len(text))
                    )
                )
            self._parts, self._link_chars = [], 0


def _common_prefix_length(left: tuple, right: tuple) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _assign_shape(node: Node) -> Node:
    node.shape = node.label, tuple(
        shape for shape, _ in groupby(child.shape for child in node.children)
    )
    return node


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    label_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        sorted(set(re.findall("[a-z]+", label_text))),
        hidden or values.get("aria-hidden") == "true",
    )
