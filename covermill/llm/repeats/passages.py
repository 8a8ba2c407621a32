"""Adapt the byte-level repeat search to find passages by word count, regardless of word length.

Each word is replaced with a fixed-width code, so a word count corresponds to a fixed byte length. Matches in the
encoded text are then mapped back to byte offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from covermill.llm.tasks import unflatten_bytes
from covermill.llm.words import hash_words, word_bounds

CODE_BYTES = 4
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Only a code's first byte has its high bit set, so matching byte sequences always have the same word boundaries.
_HASH_BITS, _FIRST_BYTE_MARK = 0x7F7F7F7F, 0x80


def word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its fixed-width word codes."""
    hashes, counts = hash_words(texts)
    codes = (hashes & _HASH_BITS | _FIRST_BYTE_MARK).astype("<u4")
    return unflatten_bytes(codes, CODE_BYTES * np.append(0, np.cumsum(counts))).cast(
        pa.binary()
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def add_passages(texts: pa.Array, spans: pa.Array, passages: pa.Array) -> pa.Array:
    """Merge each text's ``spans`` with the byte ranges of the words whose codes lie entirely within ``passages``."""
    merged = []
    for text, byte_spans, code_spans in zip(
        texts, spans.to_pylist(), passages.to_pylist()
    ):
        byte_ranges = [(span["start"], span["end"]) for span in byte_spans or ()]
        if code_spans:
            starts, ends = word_bounds(text.as_py())
            word_ranges = (
                (-(-span["start"] // CODE_BYTES), span["end"] // CODE_BYTES)
                for span in code_spans
            )
            byte_ranges += [
                (int(starts[start]), int(ends[end - 1]))
                for start, end in word_ranges
                if start < end
            ]
        merged.append(_merge_spans(byte_ranges))
    return pa.array(merged, SPANS_TYPE)
