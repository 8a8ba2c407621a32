"""Extract node features for the tree model from markup, text statistics and position in the page."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from covermill.llm.html.dom import TEXT, Node, parse_attributes
from covermill.llm.html.tree_model import FEATURE_COUNT, Forest, group_nodes_by_depth

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# The lowest feature IDs are reserved for binned features, each with _GRADES bins per node type (element or text).
_MEASURE_FEATURES, _GRADES = 1_024, 16


def extract_name_tokens(attributes: str) -> set[str]:
    """Return the lowercase tokens in an element's naming attributes, such as ``class`` and ``id``."""
    values = parse_attributes(attributes)
    return {
        token.lower()
        for name in _NAMING_ATTRIBUTES
        for token in _NAME_TOKEN_PATTERN.findall(values.get(name, ""))
    }


@lru_cache(maxsize=4_096)
def _hash_markup_features(tag: str, attributes: str) -> tuple[int, ...]:
    names = [f"<{tag}>", *sorted(extract_name_tokens(attributes))]
    return tuple(
        _MEASURE_FEATURES
        + zlib.crc32(name.encode()) % (FEATURE_COUNT - _MEASURE_FEATURES)
        for name in names
    )


class PageBatch:
    """Nodes from multiple pages, flattened and indexed consecutively."""

    def __init__(self, pages: Sequence[list[Node]]):
        sizes = np.array([len(page) for page in pages])
        parents, depths, self._tags, self._attributes, self.texts, linked_chars = zip(
            *chain.from_iterable(pages)
        )
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self._root = (np.cumsum(sizes) - sizes)[self.page]
        self._parent = self._root + np.maximum(parents, 0)
        self._depth = np.array(depths)
        self._levels = group_nodes_by_depth(self._depth)
        self._linked = np.array(linked_chars)
        self.is_text = self._tagged(TEXT)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        totals = values.astype(np.int64)
        for nodes in reversed(self._levels):
            np.add.at(totals, self._parent[nodes], totals[nodes])
        return totals

    def _above(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(np.int64)
        for nodes in self._levels:
            totals[nodes] += totals[self._parent[nodes]]
        return totals

    def _tagged(self, *tags: str) -> np.ndarray:
        return np.fromiter((tag in tags for tag in self._tags), bool, len(self._tags))

    def _relation(self, mask: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the nodes matching ``mask``.

        1: at or inside a match, 2: contains a match, 3: after the first match, 4: before it, 0: no match on the page.
        """
        counts = self.below(mask)
        cumulative = np.cumsum(mask)
        conditions = [
            self._above(mask) > 0,
            counts > 0,
            cumulative > cumulative[self._root],
            counts[self._root] > 0,
        ]
        return np.select(conditions, [1, 2, 3, 4])

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.below(mask) == 1)

    def _richest(self, prose_chars: np.ndarray) -> np.ndarray:
        """Flag the element on each page whose direct child paragraphs contain the most text."""
        scores = np.bincount(
            self._parent[self._parent], prose_chars * self.is_text, len(prose_chars)
        )
        return (scores > 0) & (
            scores
            == np.maximum.reduceat(scores, np.flatnonzero(self._depth == 0))[self.page]
        )

    def _measures(self) -> list[np.ndarray]:
        total_chars = self.below(
            np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        )
        linked_chars = self.below(self._linked)
        block_counts = self.below(self.is_text)
        is_headline = self._tagged("h1")
        prose_chars = total_chars - linked_chars
        is_landmark = self._tagged("article", "main")
        has_headline = self.below(is_headline) > 0
        # Heuristics for locating the article matter less on pages with more semantic markup, so use separate bins.
        bin_offset = (
            5 * np.where(self.below(is_landmark) > 0, 2, has_headline)[self._root]
        )
        return [
            np.log2(1 + total_chars / np.maximum(block_counts, 1)).clip(0, 8),
            np.ceil(4 * linked_chars / np.maximum(total_chars, 1)),
            5 * prose_chars // np.maximum(prose_chars[self._root], 1),
            np.minimum(self.below(self._tagged("p")), 2),
            np.minimum(self.below(self._tagged("form")), 1),
            self._relation(is_headline),
            self._relation(is_landmark),
            self._relation(self._tagged("article") & has_headline),
            self._relation(self._innermost(has_headline & (block_counts > 1)))
            + bin_offset,
            self._relation(
                self._innermost(
                    has_headline & (4 * prose_chars > prose_chars[self._root])
                )
            )
            + bin_offset,
            self._relation(self._richest(prose_chars)) + bin_offset,
        ]

    def forest(self) -> Forest:
        """Build the model input for this batch. The edge kind indicates whether the child is a text node."""
        nodes = np.arange(len(self.texts))
        kinds = self.is_text.astype(np.int64)
        binned_ids = [
            (2 * i + kinds) * _GRADES + bins.astype(np.int64)
            for i, bins in enumerate(self._measures())
        ]
        markup_ids = list(map(_hash_markup_features, self._tags, self._attributes))
        node_indices = np.concatenate(
            [
                np.tile(nodes, len(binned_ids)),
                np.repeat(nodes, list(map(len, markup_ids))),
            ]
        )
        feature_ids = np.concatenate(
            [*binned_ids, np.fromiter(chain.from_iterable(markup_ids), np.int64)]
        )
        return Forest(self._parent, self._depth, kinds, node_indices, feature_ids)
