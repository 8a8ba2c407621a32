"""Encode each distinct word once. Most words in a corpus are duplicates, which Arrow deduplicates in native code."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from covermill.llm.tasks import unflatten_bytes, flatten_bytes

# Token ids are packed into byte strings as little-endian uint32, the format that training data loaders read.
TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_WORD_BYTES = 48


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets, including text boundaries, that no pre-token of the standard byte-level pattern spans.

    Splits occur before a space or line feed not preceded by whitespace, and between an ASCII letter and punctuation.
    """
    after_space = np.zeros(len(data), bool)
    after_space[1:] = data[:-1] <= 0x20
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    after_space[2:] |= data[:-2] == 0xC2
    after_space[3:] |= data[:-3] - np.uint8(0xE1) < 3
    is_start = np.append(((data == 0x20) | (data == 0x0A)) & ~after_space, True)
    is_start[1:-1] |= ((data[:-1] | 0x20) - np.uint8(ord("a")) < 26) & (
        data[1:] - np.uint8(ord("!")) < 15
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Caches the token ids of up to ``capacity`` short words. When full, evicts the newer (typically rarer) half."""

    def __init__(self, capacity: int = 1_000_000):
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Encode each text as packed token ids, calling ``encode_words`` for cache misses."""
        data, text_offsets = flatten_bytes(texts)
        starts = _word_starts(data, text_offsets)
        words = unflatten_bytes(data, starts).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_offsets = flatten_bytes(
            self._look_up(distinct_words, encode_words).take(words.indices)
        )
        return unflatten_bytes(ids, word_offsets[np.searchsorted(starts, text_offsets)])

    def _look_up(
        self, words: list[bytes], encode_words: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        if len(self._ids) > self._capacity:
            self._ids = dict(islice(self._ids.items(), self._capacity // 2))
        packed_ids = list(map(self._ids.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        for index, word, ids in zip(
            miss_indices, uncached_words, encode_words(uncached_words), strict=True
        ):
            packed_ids[index] = ids
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._ids[word] = ids
        return pa.array(packed_ids, pa.large_binary())
