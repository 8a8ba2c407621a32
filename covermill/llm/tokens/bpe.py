"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Each takes one pass over the texts with no shuffle. Only the vocabulary is broadcast, and its size is independent
of the corpus.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from covermill.llm.tasks import unflatten_bytes, flatten_bytes, make_text_udf, utf8
from covermill.llm.tokens.word_cache import TOKEN_ID, WordCache

# Pre-tokenization pattern of the public byte-level vocabularies; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCAB_SIZE = 1 << 21
_BIT_MASKS = [1 << bit for bit in range(64)]


class RankQueue:
    """Applies BPE merges to a pre-token in near-linear time, always merging the leftmost lowest-rank pair first.

    Tokens form a linked list over byte positions. Each rank has a bucket holding the start positions of its pairs,
    and a three-level bitmap tracks the non-empty buckets: one bit per rank, one per leaf word and one per branch
    word. Deletion is lazy: an entry whose pair has changed stays queued and is skipped when popped.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._leaves = [0] * (max(self._lengths) // 64 + 1)
        self._branches = [0] * (len(self._leaves) // 64 + 1)

    def merge(self, pre_token: bytes) -> list[int]:
        """Return the token ids of one pre-token."""
        get_rank = self._ranks.get
        leaves = self._leaves
        branches = self._branches
        size = len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return [token_id]
        # Nodes removed by a merge point to this past-the-end sentinel, as does the end position.
        sentinel = size + 1
        next_pos = [*range(1, size + 2), sentinel]
        prev_pos = list(range(-1, size))
        buckets: dict[int, list[int]] = {}
        unsorted_ranks: set[int] = set()
        root = 0
        new_pairs = range(size - 1)
        while True:
            for start in new_pairs:
                end = next_pos[next_pos[start]]
                if end == sentinel or (rank := get_rank(pre_token[start:end])) is None:
                    continue
                if rank in buckets:
                    buckets[rank].append(start)
                    unsorted_ranks.add(rank)
                else:
                    buckets[rank] = [start]
                    leaves[rank >> 6] |= _BIT_MASKS[rank & 63]
                    branches[rank >> 12] |= _BIT_MASKS[rank >> 6 & 63]
                    root |= 1 << (rank >> 12)
            if not root:
                break

            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = branch * 64 + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = leaf * 64 + (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            if rank in unsorted_ranks:
                unsorted_ranks.remove(rank)
                bucket.sort(reverse=True)
            start = bucket.pop()
            if not bucket:
                del buckets[rank]
                leaves[leaf] = leaf_bits = leaf_bits & (leaf_bits - 1)
                if not leaf_bits:
                    branches[branch] = branch_bits = branch_bits & (branch_bits - 1)
                    if not branch_bits:
                        root &= root - 1

            right_start = next_pos[start]
            end = next_pos[right_start]
            if end != sentinel and end - start == self._lengths[rank]:
                next_pos[start], prev_pos[end], next_pos[right_start] = (
                    end,
                    start,
                    sentinel,
                )
                new_pairs = (prev_pos[start], start) if start else (start,)
            else:
                new_pairs = ()

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : next_pos[start]]))
            start = next_pos[start]
        return ids


class Vocabulary:
    """BPE merge ranks, which are also the token ids, and the pattern that splits a text into pre-tokens.

    Workers reuse their broadcast copy across tasks, so its cache of encoded words is reused too.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank < _MAX_VOCAB_SIZE for rank in ranks.values()
        ):
            raise ValueError(
                f"ranks must be different numbers from 0 to below {_MAX_VOCAB_SIZE}"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self._cache = WordCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.large_binary(),
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        merge = self._queue.merge
        pre_tokenize = self.pattern.finditer
        packed_ids = []
        for text in texts:
            ids = []
            for match in pre_tokenize(text.decode("utf-8", "surrogateescape")):
                ids += merge(match[0].encode("utf-8", "surrogateescape"))
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each byte string as packed token ids."""
        if self.pattern.pattern == SPLIT_PATTERN:
            return self._cache.encode(texts, self._encode_each).cast(pa.binary())
        return pa.array(self._encode_each(texts.to_pylist()), pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each string of packed token ids to bytes."""
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError("packed ids must be a multiple of four bytes long")
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID), len(self._tokens) - 1)
        )
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        text, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(text, token_offsets[offsets // TOKEN_ID.itemsize]).cast(
            pa.binary()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary ``ids`` column with the token ids of the full ``text``, packed as little-endian uint32.

    There are no special tokens. A null text is treated as empty and produces no ids. All rows, including
    duplicates, and all columns are preserved, except that an existing ``ids`` column is replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_vocab.value.encode(texts), "binary"
    )
    return docs.withColumn("ids", encode_udf(utf8("text")))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids`` (empty for null). An unknown id raises an error."""
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_text_udf(
        encoded_df.sparkSession, lambda ids: broadcast_vocab.value.decode(ids), "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one Python worker, to check that a vocabulary is lossless."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
        )

    result = make_text_udf(
        docs.sparkSession, encode_and_decode, "ids binary, decoded binary"
    )(utf8("text"))
    return docs.withColumn("ids", result).withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )
