"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size, so neither side is broadcast
or has to fit in memory. Each (block, shard) tile selects its top candidates without a full sort, and the per-tile
results are merged for each query by tree reduction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    forall,
    isnotnull,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import IntegralType

from covermill.llm.tasks import ship_library
from covermill.operators.ranking import top_per_group
from covermill.workspace import materialize_with_metrics

_RESULT_COLUMNS = ["row", "query_id", "vec_id", "score", "shard"]
_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Target block and shard size (``side_bytes``) and top-k lists per merge (``fan_in``). Neither affects results."""

    side_bytes: int = 32 << 20
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.side_bytes < 1 or self.fan_in < 2:
            raise ValueError("side_bytes must be positive and fan_in at least 2")


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    vectors = pc.list_slice(vectors, 0, max(width, 1))
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _iter_inner_products(
    queries: np.ndarray, shard: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and scores of each batch of queries. Scores of integer vectors are exact."""
    left = queries.astype(np.float64)
    right = shard.astype(np.float64)
    may_lose_precision = (
        queries.dtype.kind == "i"
        and np.abs(left).sum(axis=1).max() * np.abs(right).max() >= 2**53
    )
    if may_lose_precision:
        left = queries.astype(object)
        right = shard.astype(object)
    batch_size = max(1, _SCORES_PER_BATCH // len(shard))
    for start in range(0, len(left), batch_size):
        scores = left[start : start + batch_size] @ right.T
        yield start, (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            if may_lose_precision
            else scores
        ).astype(queries.dtype)


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` eligible scores, breaking ties by lowest column."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(
        np.where(is_eligible, scores, scores.min()), kth_index, axis=1
    )[:, [kth_index]]
    is_above = is_eligible & (scores > threshold)
    is_tied = is_eligible & (scores == threshold)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    if not (len(queries) and len(shard)):
        return
    shard = shard.sort_by("vec_id")
    width = min(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, shard)
    )
    query_rows = queries["row"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    for start, scores in _iter_inner_products(
        _to_matrix(queries["embedding"], width), _to_matrix(shard["embedding"], width)
    ):
        is_self_match = query_ids[start : start + len(scores), None] == candidate_ids
        rows, columns = _select_top_k(scores, ~(is_self_match & skip_own_id), k)
        result_arrays = [
            query_rows[start + rows],
            query_ids[start + rows],
            candidate_ids[columns],
            scores[rows, columns],
        ]
        yield pa.record_batch(
            [*result_arrays, shard["shard"].to_numpy()[columns]], _RESULT_COLUMNS
        )


def _materialize_valid_vectors(
    vectors: DataFrame, element_type: str
) -> tuple[DataFrame, int]:
    """Materialize rows with an id and only finite components. Return them with a ``row`` id, and their size in bytes."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = vectors.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("bigint"),
        col("embedding").cast(f"array<{element_type}>"),
        monotonically_increasing_id().alias("row"),
    )
    materialized_df, metrics = materialize_with_metrics(
        valid_df, words=F.sum(size("embedding") + 4)
    )
    return materialized_df, 8 * (metrics["words"] or 0)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, breaking ties by lowest id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. If both inputs have integer vectors, the score is exact and clamped to the
    int64 range; otherwise it is a double. Rows with a null id, a null vector or a null or non-finite component are
    excluded. Shorter vectors are zero-padded. Inputs are not deduplicated: each duplicate query gets its own
    results, and each duplicate candidate can take its own rank.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = queries.sparkSession
    ship_library(spark)
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(input_type, IntegralType) for input_type in input_types
    )
    element_type, score_type = (
        ("bigint", pa.int64()) if is_integral else ("double", pa.float64())
    )
    (queries, query_bytes), (candidates, candidate_bytes) = _materialize_valid_vectors(
        queries, element_type
    ), _materialize_valid_vectors(candidates, element_type)
    num_blocks = max(1, math.ceil(query_bytes / tiling.side_bytes))
    num_shards = math.ceil(
        max(
            candidate_bytes / tiling.side_bytes,
            spark.sparkContext.defaultParallelism / num_blocks,
        )
    )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(row), {num_partitions}) AS {partition_col}",
            f"explode(sequence(0L, {num_replicas - 1}L)) AS {replica_col}",
        )
        return df.selectExpr("*", *tile_exprs).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        column_types = dict.fromkeys(_RESULT_COLUMNS, pa.int64()) | {
            "score": score_type
        }
        return pa.Table.from_batches(
            _search_tile(block, shard, k, skip_own_id), pa.schema(column_types)
        )

    query_blocks = group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    tiles = query_blocks.cogroup(
        group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    )
    top_k_df = tiles.applyInArrow(
        search,
        f"row long, query_id long, vec_id long, score {element_type}, shard long",
    )
    while True:
        regrouped_df = top_k_df.withColumn("shard", expr(f"shard DIV {tiling.fan_in}"))
        top_k_df = top_per_group(
            regrouped_df, ["row", "shard"], [desc("score"), "vec_id"], k, "rank"
        )
        if (num_shards := math.ceil(num_shards / tiling.fan_in)) == 1:
            return top_k_df.select("query_id", "rank", "vec_id", "score")
