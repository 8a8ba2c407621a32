from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.llm import equivalent_sql, queries
from covermill.llm.top_k import TilingConfig, top_k
from tests.helpers import assert_rows, frame, sample_tables
from tests.llm.corpus import assert_matches_corpus_sql, with_conflicting_columns


def make_vectors_df(spark, vectors, element_type="long"):
    return with_conflicting_columns(
        frame(spark, f"vec_id long, embedding array<{element_type}>", vectors),
        "score",
        "shard",
    )


def brute_force_top_k(query_vectors, candidates, k):
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        )


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(side_bytes=900, fan_in=2)], ids=str
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, tiling
):
    rng = random.Random(2)
    vectors = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 4, 4]))])
        for vec_id in range(200)
    ]
    vectors += vectors[:10]
    result = top_k(
        make_vectors_df(spark, vectors[::5]),
        make_vectors_df(spark, vectors),
        5,
        tiling=tiling,
    )
    assert_rows(result, brute_force_top_k(vectors[::5], vectors, 5))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert_rows(
        top_k(make_vectors_df(spark, vectors), make_vectors_df(spark, vectors), 5),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_top_k_ignores_invalid_vectors(spark):
    vectors = [
        (1, [0.5]),
        (2, [-3.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, vectors, "float")
    assert_rows(top_k(vectors_df, vectors_df, 5), [(1, 1, 2, -1.5), (2, 1, 1, -1.5)])
    assert_rows(
        top_k(vectors_df, vectors_df, 1, skip_own_id=False),
        [(1, 1, 1, 0.25), (2, 1, 2, 9.0)],
    )


def test_top_k_handles_empty_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for query_vectors, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert_rows(top_k(query_vectors, candidates, 3), [])


def test_nearest_embeddings_matches_equivalent_sql(spark, tmp_path):
    edge_cases = [
        [0.5, -0.001],
        [math.nan, 1],
        None,
        [None, 1],
        [-math.inf, 0],
        [0.25, 0.5],
        [0.25, 0.5],
    ]
    table = pa.table(
        {
            "vec_id": [0, 50, 100, 150, 200, 250, 7],
            "embedding": pa.array(edge_cases, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    for tables_dir in (sample_tables("sf0.1"), str(tmp_path)):
        result = queries.nearest_embeddings(spark, tables_dir)
        assert_matches_corpus_sql(
            result, equivalent_sql.NEAREST_EMBEDDINGS, tables_dir, "embeddings"
        )
