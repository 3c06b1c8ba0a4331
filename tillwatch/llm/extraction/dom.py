"""Parse HTML pages into trees of block elements with text blocks as leaves.

The parser runs in linear time and, like a browser, tolerates malformed HTML such as missing end
tags. Nodes from multiple pages share the same arrays in document order, so each subtree is a
contiguous index range.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tillwatch.llm.extraction import markup

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])([^>]*+)>?", re.IGNORECASE)
    for tag in markup.RAW_TEXT_TAGS | markup.EMBEDDED_TAGS
}
# Truncate long numeric references: eight significant digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CLICKABLE_TAGS = ("a", "label")
_VOID_TAGS = ("img", "input", "link", "meta", "source", "wbr", "area", "embed", "col")
_ROOT_GROUP = markup.GROUP_OF_TAG["div"]


class Forest:
    """DOM trees for a batch of pages, stored as parallel arrays with one entry per node.

    A root's ``parent`` is its own index, and ``end`` is the exclusive end of a node's subtree. A
    leaf has its text in ``texts``, the ``group`` of its parent element, and counts of ``chars``,
    ``link_chars``, ``inline_tags`` and punctuation ``marks``. Element nodes have empty text.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        rows: list[list[int]] = []
        for page in pages:
            _PageParser(rows, self.texts).read(page)
        columns = np.array(rows, np.int64).reshape(-1, 7).T.copy()
        self.end, self.parent, self.depth, self.group, self.hints = columns[:5]
        self.link_chars, self.inline_tags = columns[5:]
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self.marks = np.array(
            [text.count(".") + text.count(",") for text in self.texts], np.int64
        )
        self.index = np.arange(len(self.texts))
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = self.index.copy()
        for level in self.levels[1:]:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def inherited(self, bits: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of ``bits`` over each node and its ancestors."""
        bits = bits.copy()
        for level in self.levels[1:]:
            bits[level] |= bits[self.parent[level]]
        return bits

    def in_group(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes in any of the named tag groups."""
        return np.isin(
            self.group, [list(markup.TAG_GROUPS).index(name) for name in names]
        )

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text from the leaves selected by ``mask``, one leaf per line."""
        blocks: list[list[str]] = [[] for _ in self.roots]
        leaves = np.flatnonzero(mask & (self.chars > 0))
        for leaf, page in zip(leaves.tolist(), self.page[leaves].tolist()):
            blocks[page].append(self.texts[leaf])
        return ["\n".join(lines) for lines in blocks]


def _find_raw_text_end(page: str, tag: str, position: int, self_closing: bool) -> int:
    """Return the end offset of a raw text element.

    Self-closing syntax is honoured only if the element has no end tag.
    """
    for match in _TAG_PATTERNS[tag].finditer(page, position):
        if match[1]:
            return match.end()
        if self_closing:
            break
    return position if self_closing else len(page)


def _find_element_ends(page: str, tag: str) -> dict[int, int]:
    """Map the start offset of each ``tag`` element to its end offset.

    Unclosed elements are omitted, so the parser treats them as empty.
    """
    ends, starts = {}, []
    for match in _TAG_PATTERNS[tag].finditer(page):
        if match[1] and starts:
            ends[starts.pop()] = match.end()
        elif not match[1] and not match[2].endswith("/"):
            starts.append(match.start())
    return ends


class _PageParser:
    """Parser that appends one page's nodes to ``rows`` and ``texts``.

    Inline elements create no nodes; they only affect the leaf that contains them.
    """

    def __init__(self, rows: list[list[int]], texts: list[str]) -> None:
        self.rows, self.texts = rows, texts
        self.open = [("", len(rows))]
        self.open_tags: Counter[str] = Counter()
        rows.append([0, len(rows), 0, _ROOT_GROUP, 0, 0, 0])
        texts.append("")
        self.pieces: list[str] = []
        self.hints = self.link_chars = self.inline_tags = 0
        self.in_link = False
        # The tag hiding the current text, if any, and the stack depth at which it was opened.
        self.hidden_by: tuple[str, int] | None = None
        self.nested_in_hiding = 0
        self.element_ends: dict[str, dict[int, int]] = {}

    def read(self, page: str) -> None:
        position = 0
        while match := _MARKUP.search(page, position):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in markup.RAW_TEXT_TAGS:
                position = _find_raw_text_end(
                    page, tag, position, attributes.endswith("/")
                )
            elif tag in markup.EMBEDDED_TAGS:
                if tag not in self.element_ends:
                    self.element_ends[tag] = _find_element_ends(page, tag)
                position = max(position, self.element_ends[tag].get(match.start(), 0))
            elif tag and tag not in ("html", "head", "body", *_VOID_TAGS):
                self._start_tag(tag, attributes)
        self._text(page[position:])
        self._end_leaf()
        while self.open:
            self._close()

    def _text(self, raw: str) -> None:
        if self.hidden_by or (not self.pieces and raw.isspace()):
            return
        text = (
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_leaf()
            return
        hints, hidden = markup.read_tag(tag, attributes)
        if tag in markup.GROUP_OF_TAG:
            self._end_leaf()
            while self.open[-1][0] in ("p", *markup.IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            self._add(markup.GROUP_OF_TAG[tag], hints, "")
            self.open.append((tag, len(self.rows) - 1))
            self.open_tags[tag] += 1
        else:
            self.inline_tags += 1
            self.in_link |= tag in _CLICKABLE_TAGS
            self.hints |= 0 if self.pieces or hidden or self.hidden_by else hints
        if self.hidden_by:
            self.nested_in_hiding += self.hidden_by[0] == tag
        elif hidden:
            self.hidden_by, self.nested_in_hiding = (tag, len(self.open)), 1

    def _end_tag(self, tag: str) -> None:
        if tag in markup.GROUP_OF_TAG:
            self._end_leaf()
            open_count = self.open_tags[tag]
            while open_count and self.open_tags[tag] == open_count:
                self._close()
            return
        self.in_link &= tag not in _CLICKABLE_TAGS
        if self.hidden_by and self.hidden_by[0] == tag:
            self.nested_in_hiding -= 1
            self.hidden_by = self.hidden_by if self.nested_in_hiding else None

    def _close(self) -> None:
        tag, node = self.open.pop()
        self.open_tags[tag] -= 1
        self.rows[node][0] = len(self.rows)
        self.in_link = False
        if self.hidden_by and self.hidden_by[1] > len(self.open):
            self.hidden_by = None

    def _end_leaf(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self._add(self.rows[self.open[-1][1]][3], self.hints, text)
        self.pieces.clear()
        self.hints = self.link_chars = self.inline_tags = 0

    def _add(self, group: int, hints: int, text: str) -> None:
        counts = min(self.link_chars, len(text)), self.inline_tags
        end = len(self.rows) + 1
        parent = self.open[-1][1]
        depth = len(self.open)
        self.rows.append([end, parent, depth, group, hints, *counts])
        self.texts.append(text)
