"""Executor-side helpers that split texts into words on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from covermill.llm.tasks import unflatten_bytes, flatten_bytes


def hash_words(
    texts: pa.Array, lower_case: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's word count, optionally ASCII-lowercasing first."""
    # Arrow's ascii_lower mishandles sliced arrays, so rebuild the array with offsets starting at zero.
    strings = unflatten_bytes(*flatten_bytes(texts)).view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_case else strings
    )
    words = pc.list_flatten(word_lists).view(pa.large_binary())
    dict_encoded = words.dictionary_encode()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    hashes = np.fromiter(
        map(xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty], minlength=len(texts)
    )
    return hashes[dict_encoded.indices.to_numpy()[is_nonempty]], word_counts


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in ``text``."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
