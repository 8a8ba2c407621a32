from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from covermill.llm import queries
from covermill.llm.tokens.packing import (
    PackingTreeConfig,
    assemble_sequences,
    best_fit,
    pack,
)
from covermill.llm.tokens.pieces import FileTokenizer, token_pieces
from covermill.llm.tokens.word_cache import vocabulary_path
from tests.helpers import assert_rows, fail_first_attempt, frame, rows, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

TOKENIZER = FileTokenizer(vocabulary_path("byte_bpe_50k.json"))
REFERENCE_TOKENIZER = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
REFERENCE_TOKENIZER.encode_special_tokens = True


def packed(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def expected_pieces(doc_id, text, capacity):
    token_ids = [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        2,
    ]
    boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
    return [
        (doc_id, index, start, end - start, packed(token_ids[start:end]))
        for index, (start, end) in enumerate(pairwise(boundaries))
    ]


def count_valid_sequences(layout, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(layout.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([5, 7, 3, 5, 10], 10) == (
        [0, 1, 1, 0, 2],
        [0, 0, 7, 5, 0],
        [10, 10, 10],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ast'. \n\t1é中\x1c\x85\xa0 -", max_size=14), min_size=1, max_size=8
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = TOKENIZER.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [
        packed(REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["Hello,  World's\nend", "", "É"]
    actual = (
        FileTokenizer(path)
        .encode(pa.array([text.encode() for text in texts]))
        .to_pylist()
    )
    assert actual == [
        packed(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_only_first_piece_can_be_below_capacity(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a",
        *(" a" * count for count in (7, 8, 15)),
        generate_text(1, 5_000),
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids), "piece", "ids")
    expected = [
        piece
        for doc_id, text in zip(doc_ids, texts)
        for piece in expected_pieces(doc_id, text, 8)
    ]
    assert_rows(token_pieces(docs, TOKENIZER, 2, 8), expected)


def test_merging_residuals_reduces_sequence_count(spark, any_size):
    rng = random.Random(5)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 25))) for _ in range(1_000)]
    pieces = fail_first_attempt(
        frame(spark, "length long", [(length,) for length in lengths])
    )
    merged_count = count_valid_sequences(
        pack(pieces, 100, PackingTreeConfig(node_items=24)), 100
    )
    unmerged_count = count_valid_sequences(
        pack(pieces, 100, PackingTreeConfig(node_items=24, full_share=0)), 100
    )
    assert merged_count < unmerged_count and merged_count <= 1.04 * sum(lengths) / 100


@pytest.mark.parametrize(("length", "sequences"), [(60, 200), (100, 200), (1, 2)])
def test_packs_equal_length_pieces(spark, length, sequences):
    layout = pack(
        frame(spark, "length long", [(length,)] * 200),
        100,
        PackingTreeConfig(node_items=16),
    )
    assert (
        layout.count() == 200
        and sequences <= count_valid_sequences(layout, 100) <= sequences + 1
    )


def test_invalid_lengths_get_null_offsets(spark):
    pieces = with_conflicting_columns(
        frame(spark, "length long", [(None,), (-1,), (11,), (10,), (0,)]), "offset"
    )
    layout = pack(pieces, 10)
    assert_rows(
        layout.select("length", "offset"),
        [(None, None), (-1, None), (11, None), (10, 0), (0, 10)],
    )
    assert preserves_conflicting_columns(layout, "length")


def test_assembled_sequences_contain_piece_tokens_at_assigned_offsets(spark):
    layout = pack(
        token_pieces(
            documents(spark, [generate_text(n, n) for n in range(20)]), TOKENIZER, 2, 16
        ),
        16,
    )
    sequences = dict(rows(assemble_sequences(layout).select("sequence_id", "ids")))
    for sequence_id, offset, token_ids in rows(
        layout.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_empty_input_returns_no_rows(spark):
    assert_rows(queries.sequence_layout(documents(spark, [])), [])


def test_query_packs_all_pieces_near_optimally(spark):
    layout = queries.packed_documents(spark, sample_tables("sf0.01"))
    docs = sample_rows("documents", "sf0.01")
    pieces = [
        piece
        for row in docs
        for piece in expected_pieces(row["doc_id"], row["text"], 1024)
    ]
    assert_rows(
        layout.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_valid_sequences(layout, 1024)
        <= 1.005 * sum(piece[3] for piece in pieces) / 1024
    )
