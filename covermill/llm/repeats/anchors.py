"""Split texts into overlapping segments so that identical windows always fall into segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Schleimer et al., "Winnowing",
2003). Adjacent windows usually share an anchor, and a segment is a run of windows that do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SEGMENT_COLUMNS = {
    "anchor": pa.int64(),
    "digest": pa.binary(),
    "start": pa.int32(),
    "length": pa.int32(),
    "anchor_at": pa.int32(),
    "copies": pa.int32(),
}

_HASH_MULTIPLIER = 0x9E3779B1
_WINDOWS_PER_BLOCK = 1 << 16
_ROWS_PER_BATCH = 1 << 15


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one item to ``width`` items by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor offset of each run of windows that share an anchor."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(anchor_length):
        hashes = (
            hashes[:-step] * np.uint32(pow(_HASH_MULTIPLIER, 2 * step + 1, 1 << 32))
            + hashes[step:]
        )
    sort_keys = np.empty((len(hashes), 2), "<u4")
    sort_keys[:, 0], sort_keys[:, 1] = np.arange(
        len(hashes), dtype=np.uint32
    ), hashes * np.uint32(_HASH_MULTIPLIER)
    minimizers = sort_keys.view("<i8").ravel()
    for step in _doubling_steps(window - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    return run_starts, minimizers[run_starts] & 0xFFFFFFFF


def _iter_segment_bounds(
    text: memoryview, window: int, anchor_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, anchor offset and end of each segment. Long texts are processed in blocks."""
    data, num_windows, start = np.frombuffer(text, np.uint8), len(text) - window + 1, 0
    while start < num_windows:
        stop = min(start + _WINDOWS_PER_BLOCK + window, num_windows)
        block = data[start : stop + window - 1]
        run_starts, anchor_offsets = (
            start + offsets
            for offsets in _find_anchor_runs(block, window, anchor_length)
        )
        # The last run may continue past the block boundary, so the next block starts with it.
        bounds = run_starts.tolist() + [num_windows] * (stop == num_windows)
        yield from zip(
            bounds,
            anchor_offsets.tolist(),
            [bound + window - 1 for bound in bounds[1:]],
        )
        start = bounds[-1]


def _pieces(texts: pa.Array, window: int, anchor_length: int) -> Iterator[tuple]:
    """Yield segment rows. Consecutive duplicates, as in periodic text, become one row with a ``copies`` count."""
    for row_index, scalar in enumerate(texts):
        text = memoryview(scalar.as_buffer())
        segment_bounds = _iter_segment_bounds(text, window, anchor_length)
        for digest, group in groupby(
            segment_bounds, lambda bounds: xxh3_128_digest(text[bounds[0] : bounds[2]])
        ):
            start, anchor_offset, end = next(group)
            anchor = (
                xxh3_64_intdigest(text[anchor_offset : anchor_offset + anchor_length])
                >> 1
            )
            yield row_index, anchor, digest, start, end - start, anchor_offset - start, 1 + sum(
                1 for _ in group
            )


def cut_pieces(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with :data:`SEGMENT_COLUMNS`, one row per segment. Emits hashes and offsets, but no text."""
    segments = _pieces(batch["text"], window, anchor_length)
    passthrough = batch.drop_columns("text")
    while rows := list(islice(segments, _ROWS_PER_BATCH)):
        row_indices, *columns = zip(*rows)
        arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(columns, SEGMENT_COLUMNS.values())
        ]
        yield pa.record_batch(
            [*passthrough.take(pa.array(row_indices)).columns, *arrays],
            [*passthrough.schema.names, *SEGMENT_COLUMNS],
        )
