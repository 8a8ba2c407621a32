from __future__ import annotations

import numpy as np

from covermill.operators.centres import assign_nearest_centroids, run_kmeans_step
from tests.helpers import assert_rows, fail_first_attempt, frame

VECTOR_SCHEMA = "indices array<int>, values array<double>"


def test_ties_use_first_centroid_and_orthogonal_vectors_are_unassigned(spark):
    vectors = [
        ("tie", [1], [1.0]),
        ("second", [1, 2], [0.6, 0.8]),
        ("stranger", [3], [1.0]),
        (None, [0], [1.0]),
    ]
    centroids = np.array([[0.8, 0.6, 0, 0], [0, 0.6, 0.8, 0]])
    result = assign_nearest_centroids(
        frame(spark, f"document string, {VECTOR_SCHEMA}", vectors), centroids
    )
    assert_rows(
        result,
        [("tie", 1, 0.6), ("second", 2, 1.0), ("stranger", None, 0.0), (None, 1, 0.8)],
    )


def test_grouped_kmeans_step_matches_dense_reference_with_task_retries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.random((3_000, 40)) * (rng.random((3_000, 40)) < 0.2)
    vectors[:, 0], groups = 1, rng.integers(3, size=3_000)
    sums = rng.random((33, 120)) * (rng.random((33, 120)) < 0.1)
    columns = np.arange(120).reshape(3, 40)
    expected_sums = np.zeros_like(sums)
    expected_sizes = np.zeros((33, 3))
    for group, vector in zip(groups, vectors):
        group_sums = sums[:, columns[group]]
        cluster = (
            (group_sums @ vector / np.linalg.norm(group_sums, axis=1).clip(1e-9))
            .round(12)
            .argmax()
        )
        expected_sums[cluster, columns[group]] += vector
        expected_sizes[cluster, group] += 1

    sparse_rows = [
        (group, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for group, row in zip(groups, vectors)
    ]
    actual_sums, actual_sizes = run_kmeans_step(
        fail_first_attempt(frame(spark, f"group long, {VECTOR_SCHEMA}", sparse_rows)),
        columns,
        sums,
    )
    np.testing.assert_allclose(actual_sums, expected_sums)
    np.testing.assert_array_equal(actual_sizes, expected_sizes)
