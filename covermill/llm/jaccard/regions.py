"""Partition a region of sets around pivots, so that every similar pair is either emitted or shares a subregion.

Jaccard distance is a metric, and two sets are linked if their distance is at most the radius r. A region has *inner*
members and a *window* of other sets, and is responsible for all pairs that include an inner member. Some inner members
become pivots and are compared with all members. Each remaining inner member is assigned to the Voronoi cell of its
nearest pivot, or to the outlier region if no pivot is within r. By the triangle inequality, any set linked to a member
of a cell lies within 2r of its pivot, so only those sets are replicated into the cell's window (see Jacox and Samet,
"Metric Space Similarity Joins", 2008).

All members of a cell are linked to its pivot. If only connected components are needed, the cell is therefore marked
as connected (``united``): its internal pairs are skipped, a set needs only one link to it, and the cells of linked
pivots are merged. This keeps the cost linear for very large groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from covermill.llm.tasks import group_bounds, concat_ranges

NUM_PIVOTS = 16


class Region(NamedTuple):
    """Row indices of a region's members, and whether the inner members are known to be in one component."""

    inner: np.ndarray
    window: np.ndarray
    united: bool

    @property
    def has_open_pairs(self) -> bool:
        """Whether any pairs remain to be compared."""
        return len(self.inner) > 0 and (
            len(self.window) > 0 or (len(self.inner) > 1 and not self.united)
        )


class SetBatch:
    """A batch of sets, each with its ``size`` and the ``bundles`` and ``weights`` of its shared shingles."""

    def __init__(self, batch: pa.RecordBatch, percent: int, all_links: bool):
        self._percent = percent
        self._all_links = all_links
        self._sizes = batch["size"].to_numpy()
        self._lengths = (
            pc.list_value_length(batch["bundles"]).to_numpy().astype(np.int64)
        )
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bundles = (
            pc.list_flatten(batch["bundles"]).dictionary_encode().indices.to_numpy()
        )
        self._weights = pc.list_flatten(batch["weights"]).to_numpy()
        self._pivot_weights = np.zeros(len(self._bundles), np.int64)

    def _overlaps(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        lengths = self._lengths[rows]
        bundles = self._bundles[concat_ranges(self._starts[rows], lengths)]
        offsets = np.cumsum(lengths) - lengths
        overlaps = np.empty((len(rows), len(pivots)), np.int64)
        for column, pivot in enumerate(pivots):
            pivot_slice = slice(
                self._starts[pivot], self._starts[pivot] + self._lengths[pivot]
            )
            self._pivot_weights[self._bundles[pivot_slice]] = self._weights[pivot_slice]
            overlaps[:, column] = np.add.reduceat(self._pivot_weights[bundles], offsets)
            self._pivot_weights[self._bundles[pivot_slice]] = 0
        return overlaps

    def split(
        self, pivots: np.ndarray, rest: Region
    ) -> tuple[np.ndarray, list[Region]]:
        """Return the pivot links as a 2 x N array of row indices, and the cells followed by the outlier region."""
        n_pivots = len(pivots)
        rows = np.concatenate([pivots, rest.inner, rest.window])
        inner = slice(n_pivots, n_pivots + len(rest.inner))
        window = slice(n_pivots + len(rest.inner), None)
        overlap = self._overlaps(rows, pivots)
        union = self._sizes[rows, None] + self._sizes[pivots] - overlap
        linked = 100 * overlap >= self._percent * union
        in_window = 100 * overlap >= (2 * self._percent - 100) * union
        cell_ids = np.where(
            linked[inner].any(axis=1),
            (overlap[inner] / union[inner]).argmax(axis=1),
            n_pivots,
        )
        outlier_window = rest.window

        if not self._all_links:
            connected = np.linalg.matrix_power(
                linked[:n_pivots] | rest.united, n_pivots
            )
            roots = np.append(connected.argmax(axis=1), n_pivots)
            cell_ids = roots[cell_ids]
            in_window = (in_window & ~(linked @ connected)) @ (
                roots[:n_pivots, None] == np.arange(n_pivots)
            )
            linked[n_pivots:] &= ~(linked[n_pivots:] @ np.triu(connected, 1))
        # A pair that spans two cells only needs to be compared in one of them.
        in_window[:n_pivots], in_window[inner] = False, in_window[inner] & (
            np.arange(n_pivots) < cell_ids[:, None]
        )
        linked[:n_pivots] = np.triu(linked[:n_pivots], 1)
        if rest.united:
            linked[: window.start] = in_window[inner] = False
            outlier_window = rest.window[~linked[window].any(axis=1)]

        cells = [
            Region(
                rest.inner[cell_ids == i], rows[in_window[:, i]], not self._all_links
            )
            for i in range(n_pivots)
        ]
        members, columns = np.nonzero(linked)
        outliers = Region(rest.inner[cell_ids == n_pivots], outlier_window, rest.united)
        return np.stack([rows[members], pivots[columns]]), [*cells, outliers]

    def join(self, region: Region) -> Iterator[np.ndarray]:
        """Yield the links a region is responsible for. Each split removes its pivots, so the recursion terminates."""
        stack = [region]
        while stack:
            if (region := stack.pop()).has_open_pairs:
                links, subregions = self.split(
                    region.inner[:NUM_PIVOTS],
                    region._replace(inner=region.inner[NUM_PIVOTS:]),
                )
                stack += subregions
                yield links


def _iter_regions(batch: pa.RecordBatch, key: str) -> Iterator[Region]:
    """Yield regions with members sorted by descending centrality, since central pivots link to the most sets."""
    is_inner, is_connected, centrality = (
        np.asarray(batch[name]) for name in ("inner", "united", "centrality")
    )
    for start, end in group_bounds(batch, key):
        rows = start + np.argsort(-centrality[start:end], kind="stable")
        yield Region(
            rows[is_inner[rows]], rows[~is_inner[rows]], bool(is_connected[start])
        )


def join_regions(
    batch: pa.RecordBatch, percent: int, all_links: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the links ``a``, ``b`` found in a batch of complete regions."""
    sets, buffer, count = SetBatch(batch, percent, all_links), [], 0
    for region in _iter_regions(batch, "region"):
        for links in sets.join(region):
            buffer.append(links)
            if (count := count + links.shape[1]) > len(batch):
                yield pa.record_batch(
                    [batch["node"].take(indices) for indices in np.hstack(buffer)],
                    ["a", "b"],
                )
                buffer, count = [], 0
    if buffer:
        yield pa.record_batch(
            [batch["node"].take(indices) for indices in np.hstack(buffer)], ["a", "b"]
        )


def split_slices(
    batch: pa.RecordBatch, percent: int, all_links: bool
) -> Iterator[pa.RecordBatch]:
    """Split slices of oversized regions. Each slice must include its region's pivots.

    Yields member rows with either their assigned ``cell`` or a linked pivot as ``partner``.
    """
    sets = SetBatch(batch, percent, all_links)
    rank = batch["pivot_rank"].to_numpy()

    def build_batch(
        members: np.ndarray, **overrides: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        defaults = {
            "cell": pa.nulls(len(members), pa.int64()),
            "partner": pa.nulls(len(members), batch["node"].type),
        }
        return pa.record_batch(
            dict(zip(batch.schema.names, batch.take(members).columns))
            | defaults
            | overrides
        )

    for region in _iter_regions(batch, "slice"):
        pivots = region.inner[rank[region.inner] > 0]
        rest = region._replace(inner=region.inner[rank[region.inner] == 0])
        (members, linked_pivots), cells = sets.split(
            pivots[np.argsort(rank[pivots])], rest
        )
        yield build_batch(members, partner=batch["node"].take(linked_pivots))
        for cell_id, cell in enumerate(cells):
            if count := len(members := np.concatenate([cell.inner, cell.window])):
                inner = np.arange(count) < len(cell.inner)
                yield build_batch(
                    members,
                    inner=inner,
                    united=np.full(count, cell.united),
                    cell=np.full(count, cell_id),
                )
