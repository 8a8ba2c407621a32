"""Compare sparse vectors with cluster centroids within each partition, so that only partial sums are shuffled.

A vector is a row with the arrays ``indices`` and ``values``. It has at least one entry, and all values are positive.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covermill.workspace import materialize

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block fits in the CPU cache.
_PRODUCTS_PER_BLOCK = 1 << 16


def _flatten_sparse_vectors(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated indices and values of all vectors, and each vector's length."""
    indices = batch["indices"]
    values = batch["values"]
    return (
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
        indices.value_lengths().to_numpy(),
    )


def _iter_blocks(lengths: np.ndarray, num_centroids: int) -> Iterator[np.ndarray]:
    """Yield row indices in blocks of equal-length vectors, for batched multiplication with the centroids."""
    order = np.argsort(lengths, kind="stable")
    for bucket in filter(
        len, np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    ):
        block_size = max(
            1, _PRODUCTS_PER_BLOCK // (num_centroids * int(lengths[bucket[0]]))
        )
        yield from np.split(bucket, range(block_size, len(bucket), block_size))


def _argmax_dot_product(
    centroids: np.ndarray, indices: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's best-scoring column of ``centroids`` and its dot product. Ties go to the first column."""
    offsets = np.cumsum(lengths) - lengths
    nearest = np.zeros(len(lengths), np.int64)
    max_products = np.zeros(len(lengths))
    for block in _iter_blocks(lengths, centroids.shape[1]):
        positions = offsets[block, None] + np.arange(lengths[block[0]])
        products = (
            values[positions][:, None] @ centroids.take(indices[positions], axis=0)
        )[:, 0]
        nearest[block], max_products[block] = products.round(12).argmax(
            axis=1
        ), products.max(axis=1)
    return nearest, max_products


def assign_nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return a materialized table of each ``document``, its nearest ``centre`` (1-based) and their ``similarity``.

    ``centre`` is null for a document that shares no features with any centroid.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        centroids.T.copy()
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, similarity = _argmax_dot_product(
                broadcast_centroids.value, *_flatten_sparse_vectors(batch)
            )
            centroid_ids = pa.array(nearest + 1, mask=similarity == 0)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "centre": centroid_ids,
                    "similarity": similarity,
                }
            )

    schema = (
        StructType([vectors.schema["document"]])
        .add("centre", "long")
        .add("similarity", "double")
    )
    assignments = materialize(vectors.mapInArrow(assign_partition, schema))
    broadcast_centroids.destroy()
    return assignments


def run_kmeans_step(
    vectors: DataFrame, column_map: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one iteration of spherical k-means within each ``group`` (0-based) of ``vectors``.

    A cluster's sum for a feature is ``sums[cluster, column_map[group, index]]``, and no two groups share a column.
    Features that a group does not use map to -1. Each vector is assigned to the most similar cluster in its group,
    or to cluster 0 if it shares no features with any. Returns the updated sums, and the sizes by cluster and group.
    """
    centroids = np.zeros(sums.T.shape)
    for group_columns in column_map:
        used_columns = group_columns[group_columns >= 0]
        norms = np.linalg.norm(sums[:, used_columns], axis=1, keepdims=True)
        centroids[used_columns] = (
            sums[:, used_columns] / np.where(norms > 0, norms, 1)
        ).T
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (column_map, centroids)
    )
    # Accumulate cluster sizes alongside the sums, in one extra column per group.
    num_features = sums.shape[1]
    shape = len(sums), num_features + len(column_map)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (local_column_map, local_centroids), totals = (
            broadcast_model.value,
            np.zeros(shape).ravel(),
        )
        for batch in batches:
            indices, values, lengths = _flatten_sparse_vectors(batch)
            groups = batch["group"].to_numpy()
            column_indices = local_column_map[np.repeat(groups, lengths), indices]
            row_offsets = (
                _argmax_dot_product(local_centroids, column_indices, values, lengths)[0]
                * shape[1]
            )
            np.add.at(totals, np.repeat(row_offsets, lengths) + column_indices, values)
            np.add.at(totals, row_offsets + num_features + groups, 1.0)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals[cells]})

    partials = vectors.select("group", "indices", "values").mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    cell_totals = partials.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    broadcast_model.destroy()
    totals = np.zeros(shape)
    totals.put(cell_totals["cell"].to_numpy(), cell_totals["total"].to_numpy())
    return totals[:, :num_features], totals[:, num_features:]
