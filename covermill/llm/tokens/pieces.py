"""Tokenize documents with a ``tokenizers`` file and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from covermill.llm.tasks import (
    byte_slices,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    concat_ranges,
    utf8,
)
from covermill.llm.tokens.word_cache import TOKEN_ID, WordCache

# With this pre-tokenizer, encoding a text is equivalent to encoding each word and concatenating the ids.
_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORDS_PER_CALL = 2_000


class FileTokenizer:
    """Wraps a ``tokenizers`` file. Adds no special tokens and encodes special-token strings as ordinary text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = (
            not config.get("normalizer")
            and _PLAIN_BYTE_LEVEL.items() <= (config.get("pre_tokenizer") or {}).items()
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        self._cache = WordCache()

    def __getstate__(self) -> dict:
        # Pickling a tokenizer loses its special-token setting, so each worker builds its own.
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        packed_ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            words = [
                text.decode("utf-8", "replace")
                for text in texts[start : start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
                * TOKEN_ID.itemsize
            )
            ids = unflatten_bytes(np.array(encoding.ids, TOKEN_ID), offsets)
            packed_ids += ids.to_numpy(zero_copy_only=False).tolist()
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each byte string as packed token ids."""
        if self._by_word:
            return self._cache.encode(texts, self._encode_each)
        return pa.array(self._encode_each(texts.to_pylist()), pa.binary())


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, eos_id: int, capacity: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(encoded)
    offsets = offsets // TOKEN_ID.itemsize
    ids = np.insert(data.view(TOKEN_ID), offsets[1:], eos_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    packed_ids = unflatten_bytes(
        ids, np.append(0, np.cumsum(ends - starts)) * TOKEN_ID.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(
    docs: DataFrame, tokenizer: FileTokenizer, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and the packed ``ids``. Only a document's first
    piece can be shorter than ``capacity``. A null or empty text yields one piece containing only ``eos_id``. Each
    row is treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in byte_slices(batch["text"]):
            yield _split_into_pieces(
                batch["doc_id"][row_slice],
                broadcast_tokenizer.value.encode(batch["text"][row_slice]),
                eos_id,
                capacity,
            )

    texts = docs.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    return map_batches(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )
