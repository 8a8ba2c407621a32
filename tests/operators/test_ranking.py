from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from covermill.operators import ranking
from tests.helpers import (
    assert_rows,
    largest_partition_share,
    physical_plan,
    rows,
    session_settings,
)


def _make_grouped_ids(spark, num_rows=3_000):
    """Build a DataFrame of IDs in three groups, one of which has a null key."""
    return spark.range(0, num_rows, 1, 5).selectExpr(
        "nullif(id % 3, 0) AS bucket", "id"
    )


def test_row_numbers_are_assigned_per_group(spark, any_size, fixed_partitions):
    numbered = ranking.add_group_row_numbers(
        _make_grouped_ids(spark), ["bucket"], [desc("id")]
    )
    assert_rows(numbered, [(i % 3 or None, i, 1_000 - i // 3) for i in range(3_000)])


def test_row_numbering_spreads_large_group_across_partitions(
    spark, nothing_is_small, fixed_partitions
):
    assert (
        largest_partition_share(
            ranking.add_group_row_numbers(_make_grouped_ids(spark), ["bucket"], ["id"])
        )
        < 0.25
    )


def test_row_numbers_are_consecutive_across_empty_partitions(spark, fixed_partitions):
    sorted_df = ranking.sort_and_checkpoint(spark.range(1_000), ["id"]).filter(
        "id < 100 OR id >= 900"
    )
    assert_rows(
        ranking.add_row_numbers(sorted_df),
        zip([*range(100), *range(900, 1_000)], range(1, 201)),
    )


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_per_group_with_and_without_window_group_limit(spark, threshold):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = ranking.top_per_group(_make_grouped_ids(spark), ["bucket"], ["id"], 2)
        assert_rows(top_df, [(i % 3 or None, i, 1 + i // 3) for i in range(6)])


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert "2, Partial" in physical_plan(
        ranking.top_per_group(_make_grouped_ids(spark), ["bucket"], ["id"], 2)
    )
    top_df = ranking.top_rows(_make_grouped_ids(spark), [desc("id")], 2)
    assert "TakeOrderedAndProject" in physical_plan(top_df)
    assert_rows(top_df, [(1, 2, 2_999), (2, 1, 2_998)])


def test_sample_per_group_depends_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return rows(ranking.sample_per_group(df, ["bucket"], "id", 20, seed, "size"))

    population = _make_grouped_ids(spark).filter("bucket IS DISTINCT FROM 2 OR id < 15")
    sample = collect_sample(population, 1)
    assert Counter((bucket, size) for bucket, _, size in sample) == {
        (None, 1_000): 20,
        (1, 1_000): 20,
        (2, 5): 5,
    }
    assert sample == collect_sample(
        population.repartition(3).sortWithinPartitions(desc("id")), 1
    )
    assert sample != collect_sample(population, 2)
