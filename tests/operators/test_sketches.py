from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, expr

from covermill.operators.sketches import approx_distinct, frequent_items
from tests.helpers import assert_rows, frame


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "if(id % 10 = 0, 'tenth', if(id % 25 = 1, 'few', if(id % 100 = 2, 'rare', string(id))))"
    result = frequent_items(
        spark.range(0, 200_000, 1, 8), expr(item_expr), min_share=0.03, max_error=0.01
    ).collect()
    assert {row.item: row.estimate for row in result} == pytest.approx(
        {"tenth": 20_000, "few": 8_000}, abs=2_000
    )
    assert {row.total for row in result} == {200_000}


def test_frequent_items_handles_empty_partitions_and_empty_input(
    spark, fixed_partitions
):
    assert_rows(frequent_items(spark.range(0, 1, 1, 8), "id", 0.5, 0.1), [(0, 1, 1)])
    assert_rows(frequent_items(spark.range(8).filter("id < 0"), "id", 0.5, 0.1), [])


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    df = frame(
        spark,
        "key int, value string",
        [(1, ""), (1, "a"), (1, "a"), (1, None), (2, None)],
    )
    assert_rows(approx_distinct(df, ["key"], "value"), [(1, 4, 2), (2, 1, 0)])


def test_approx_distinct_is_independent_of_order_duplicates_and_partitioning(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr("1 AS key", "id")
    layouts = [df, df.sortWithinPartitions(desc("id")), df.union(df).repartition(7)]
    (estimate,) = {
        approx_distinct(layout, ["key"], "id").first().different for layout in layouts
    }
    assert estimate == pytest.approx(100_000, rel=0.03)
