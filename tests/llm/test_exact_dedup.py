from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import col

from covermill.llm import equivalent_sql, queries
from covermill.llm.exact_dedup import ChunkingConfig, exact_duplicates
from tests.helpers import assert_rows, rows, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    with_conflicting_columns,
    words,
)

CLAUSES = ". ".join(words(1, 400))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    CLAUSES,
    CLAUSES + " ",
    CLAUSES,
    "A" + CLAUSES[1:],
    "a.b.",
    "b.a.",
    "a.b.a.b.",
    "A",
]
LONG_TEXTS = [
    "x" * 300_000,
    "x" * 300_000,
    "x" * 299_999 + "y",
    "." * 5_000,
    "😀" * 5_000,
]


def brute_force_dedup(texts):
    texts = [text or "" for text in texts]
    for doc_id, text in enumerate(texts):
        matching_ids = [
            other_id for other_id, other_text in enumerate(texts) if other_text == text
        ]
        yield doc_id, matching_ids[-1], len(matching_ids), doc_id == matching_ids[
            -1
        ], hashlib.sha256(text.encode()).hexdigest()


def get_chunks_by_text(spark, texts, chunking):
    return dict(
        rows(documents(spark, texts).select("text", chunking.chunks(col("text"))))
    )


def test_chunks_concatenate_to_original_text(spark):
    chunks_by_text = get_chunks_by_text(
        spark,
        [text for text in TEXTS + LONG_TEXTS if text is not None],
        ChunkingConfig(4, 8),
    )
    assert all(
        "".join(chunks) == text and all(chunks)
        for text, chunks in chunks_by_text.items()
    )
    assert max(map(len, chunks_by_text["." * 5_000])) <= 8


def test_insertion_changes_only_nearby_chunks(spark):
    before, after = get_chunks_by_text(
        spark, [CLAUSES, "new. start. " + CLAUSES], ChunkingConfig(4)
    ).values()
    assert len(before) > 50 and len(set(before) ^ set(after)) <= 4


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(2, 4, hash_bits=1)],
    ids=["plain", "colliding hashes"],
)
def test_duplicate_groups_match_brute_force(spark, any_size, chunking):
    docs = with_conflicting_columns(
        documents(spark, TEXTS + LONG_TEXTS), "recipe", "kept"
    )
    assert_rows(exact_duplicates(docs, chunking), brute_force_dedup(TEXTS + LONG_TEXTS))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    docs = documents(spark, ["a", "a", "a", "b", "c"], [7, 7, None, None, 7])
    expected = [
        (7, 7, 3, True),
        (7, 7, 3, False),
        (None, 7, 3, False),
        (None, None, 1, True),
        (7, 7, 1, True),
    ]
    assert_rows(exact_duplicates(docs).drop("text_sha256"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(exact_duplicates(documents(spark, [])), [])


def test_query_matches_equivalent_sql(spark):
    tables_dir = sample_tables("sf0.01")
    actual = queries.exact_duplicate_documents(spark, tables_dir)
    assert_matches_corpus_sql(
        actual, equivalent_sql.EXACT_DUPLICATE_DOCUMENTS, tables_dir, "documents"
    )
