"""Parse HTML into a tree of block elements and text blocks in a single pass, with browser-like error recovery."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Standard HTML tags, grouped by how they affect text extraction. Any other tag starts a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["tr", "tbody", "tfoot"], {"td", "th", "tr"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --> | \Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+) (?: \s*=\s* ("[^"]*" | '[^']*' | \S*) )?""", re.VERBOSE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to nine digits: int() rejects thousands of digits, and nine already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _is_hidden(raw_attributes: str) -> bool:
    if "hidden" not in (lowered := raw_attributes.lower()) and "none" not in lowered:
        return False
    attributes = parse_attributes(raw_attributes)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class Node(NamedTuple):
    """A block element, or a text run between block boundaries when ``tag`` is :data:`TEXT`."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    linked_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_block: bool
    silent: bool


@dataclass
class _TreeBuilder:
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, 0, "body")])
    stack: list[_OpenElement] = field(
        default_factory=lambda: [_OpenElement("body", 0, True, False)]
    )
    open_tags: Counter = field(default_factory=Counter)
    run: list[str] = field(default_factory=list)
    linked_chars: int = 0

    def add_text(self, raw: str) -> None:
        if not self.stack[-1].silent:
            self.run.append(
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            if self.open_tags["a"]:
                self.linked_chars += len(self.run[-1].strip())

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self._add_node(TEXT, "", text, min(self.linked_chars, len(text)))
        self.run, self.linked_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self.end_run()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        while is_block and (
            (parent_tag := self.nodes[self.stack[-1].block].tag) == "p"
            or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            if self.stack[-1].silent and not self.stack[-1].is_block:
                break
            self._close(parent_tag)
        is_block = is_block and not self.stack[-1].silent
        if is_block:
            self.end_run()
        block_idx = (
            self._add_node(tag, attributes) if is_block else self.stack[-1].block
        )
        skip_text = (
            self.stack[-1].silent or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        self.stack.append(_OpenElement(tag, block_idx, is_block, skip_text))
        self.open_tags[tag] += 1
        if skip_text and attributes.endswith("/"):
            self._close(tag)

    def end(self, tag: str) -> None:
        # The end tag of a misnested inline element must not close a block opened inside it.
        if self.open_tags[tag] and not (
            tag in _INLINE_TAGS and self.stack[-1].is_block
        ):
            self._close(tag)

    def _add_node(self, tag: str, *node_fields: str | int) -> int:
        parent = self.stack[-1].block
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tag, *node_fields))
        return len(self.nodes) - 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self.stack[-1].is_block:
                self.end_run()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1


def read_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first, skipping content a browser would not render as text."""
    builder = _TreeBuilder()
    position = int(html.startswith("﻿"))
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup[1]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, markup[3])
        elif not markup[3].endswith("/"):
            position = (
                end_tag.end()
                if (end_tag := _RAW_TEXT_END_PATTERNS[tag].search(html, position))
                else len(html)
            )
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes
