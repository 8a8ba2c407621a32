from __future__ import annotations

import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.llm import queries
from covermill.llm.tokens.bpe import (
    SPLIT_PATTERN,
    RankQueue,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from covermill.llm.tokens.word_cache import WordCache, vocabulary_path
from tests.helpers import assert_rows, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    sample_rows,
    with_conflicting_columns,
)

VOCABULARY = Vocabulary.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "expected",
    pat_str=SPLIT_PATTERN,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)


def expected_ids(text: str | None) -> bytes:
    ids = REFERENCE_ENCODING.encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_encodes(texts: list[str]) -> None:
    encoded = VOCABULARY.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [
        text
        for text, ids in zip(texts, encoded.to_pylist())
        if ids != expected_ids(text)
    ] == []
    assert VOCABULARY.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ast'. \n\t1é中\x1c\x85\xa0 　-", max_size=14), min_size=1, max_size=8
    )
)
def test_word_and_whitespace_splitting_matches_tiktoken(texts):
    assert_encodes(texts)


def test_encodes_characters_from_all_scripts():
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    assert_encodes(
        [
            f"a{character} {character}'s"
            for character in assigned_chars[:0x3100] + assigned_chars[0x3100::23]
        ]
    )


def test_encodes_very_long_pre_tokens():
    assert_encodes(
        [
            "a" * 30_001,
            " " * 5_000,
            "".join(random.Random(1).choices("aeinst", k=30_000)),
        ]
    )


@pytest.mark.parametrize("seed", range(20))
def test_rank_queue_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {
            b"a",
            b"b",
            *(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)),
        }
    )
    ranks = dict(zip(tokens, rng.sample(range(300_000), len(tokens))))
    pre_token = bytes(rng.choices(b"ab", k=200))
    parts = [bytes([value]) for value in pre_token]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert RankQueue(ranks).merge(pre_token) == [ranks[part] for part in parts]


def test_word_cache_encodes_correctly_at_capacity():
    cache = WordCache(capacity=2)
    for text in [b"a b c d", b"d c e", b"a b"]:
        assert (
            cache.encode(
                pa.array([text]), lambda words: [word.upper() for word in words]
            )[0].as_py()
            == text.upper()
        )


def test_decode_rejects_unknown_token_id():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        VOCABULARY.decode(pa.array([struct.pack("<I", 99_999)]))


def test_round_trip_preserves_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "a", "word " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    expected = [(text, expected_ids(text), (text or "").encode()) for text in texts]
    for result in (
        decode(encode(docs, VOCABULARY), VOCABULARY),
        round_trip(docs, VOCABULARY),
    ):
        assert_rows(result.select("text", "ids", "decoded"), expected)
        assert preserves_conflicting_columns(result)
    assert_rows(round_trip(documents(spark, []), VOCABULARY), [])


def test_query_matches_tiktoken(spark):
    def build_expected_row(doc_id, text, **_):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = queries.document_token_digests(spark, sample_tables("sf0.001"))
    assert_rows(actual, [build_expected_row(**row) for row in sample_rows("documents")])
