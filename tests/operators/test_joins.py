from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, size

from covermill.operators.joins import lookup_join, weighted_join
from covermill.operators.skew import MAX_KEY_ROWS_SETTING, HotKeys
from covermill.sizing import BROADCAST_LIMIT_SETTING
from tests.helpers import (
    assert_rows,
    frame,
    largest_partition_share,
    physical_plan,
    rows,
    session_settings,
)


def _make_skewed_df(spark, hot_key="0L", num_rows=24_000):
    """Build a DataFrame where a third of the rows share one hot key and the rest have unique keys."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    facts = frame(
        spark,
        "key bigint, fact int",
        [(1, 0)] * 200 + [(2, 1), (2, 2), (3, 3), (4, 4), (None, 5)],
    )
    lookup = frame(
        spark,
        "key int, detail string",
        [(1, "a"), (1, "b"), (3, None), (None, "n")] + [(2, "c")] * 200,
    )
    assert_rows(
        lookup_join(facts, lookup, ["key"], how), rows(facts.join(lookup, ["key"], how))
    )


def test_lookup_join_supports_hot_struct_key_with_non_nullable_field(
    spark, nothing_is_small
):
    facts = spark.range(1_000).selectExpr("struct(1 AS feed) AS key")
    assert lookup_join(facts, facts.distinct(), ["key"]).count() == 1_000


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_hot_fact_key_is_spread_across_partitions(
    spark, nothing_is_small, fixed_partitions, hot_key
):
    joined = lookup_join(
        _make_skewed_df(spark, hot_key),
        spark.range(24_000).toDF("key"),
        ["key"],
        "left",
    )
    assert largest_partition_share(joined) < 0.2


def test_duplicate_facts_with_hot_key_are_spread_across_partitions(
    spark, nothing_is_small, fixed_partitions
):
    facts = spark.range(0, 24_000, 1, 32).selectExpr("if(id % 3 = 0, 0L, id) AS key")
    assert (
        largest_partition_share(
            lookup_join(facts, spark.range(24_000).toDF("key"), ["key"])
        )
        < 0.2
    )


def test_hot_lookup_key_is_spread_across_partitions(
    spark, nothing_is_small, fixed_partitions
):
    joined = lookup_join(
        spark.range(24_000).toDF("key"),
        _make_skewed_df(spark).select("key"),
        ["key"],
        "left",
    )
    assert largest_partition_share(joined) < 0.2


def test_salting_applies_only_to_hot_keys_and_scales_with_row_count(spark):
    facts = spark.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, if(id % 9 = 1, -2, id)) AS key", "id"
    )
    salt_counts = facts.select(
        "key", size(HotKeys.find(facts, ["key"]).all_salts()).alias("salts")
    ).filter("salts > 1")
    salt_counts = dict(rows(salt_counts.distinct()))
    assert set(salt_counts) == {-1, -2} and salt_counts[-1] == pytest.approx(
        3 * salt_counts[-2], abs=2
    )
    assert not HotKeys.find(facts, ["id"])


def test_lookup_is_broadcast_based_on_measured_size(spark):
    facts = _make_skewed_df(spark)
    large_df = spark.range(100_000)
    tiny_aggregate = large_df.groupBy((col("id") % 5).alias("key")).count()
    compressible = large_df.selectExpr("id % 50 AS key", "repeat('x', 50) AS detail")
    with session_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(facts, tiny_aggregate, ["key"])
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(facts, compressible, ["key"])
        )


@pytest.mark.parametrize("keys", [3, 50_000])
def test_small_file_with_large_uncompressed_size_is_not_broadcast(
    spark, tmp_path, keys
):
    lookup = spark.range(0, 100_000, 1, 1).selectExpr(
        f"id % {keys} AS key", "repeat('x', 500) AS detail"
    )
    lookup.write.parquet(f"{tmp_path}/lookup")
    lookup = spark.read.parquet(f"{tmp_path}/lookup")
    facts = _make_skewed_df(spark).withColumn("weight", lit(1))
    for join_fn in (lookup_join, weighted_join):
        join_strategies = re.findall(
            r"(\w+Join) .*(?:Inner|LeftOuter)",
            physical_plan(join_fn(facts, lookup, ["key"], "left")),
        )
        assert join_strategies and "BroadcastHashJoin" not in join_strategies


def test_shuffle_join_computes_costly_facts_once(spark, nothing_is_small):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    facts = _make_skewed_df(spark).mapInArrow(count_rows, "key long, id long")
    rows(
        lookup_join(
            facts,
            _make_skewed_df(spark, "-1L").select("key"),
            ["key"],
            costly_facts=True,
        )
    )
    assert rows_computed.value == 24_000


def test_key_above_row_limit_is_hot_regardless_of_share(spark):
    facts = spark.range(2_000_000).selectExpr("if(id % 2000 = 0, -1, id DIV 50) AS key")
    assert not HotKeys.find(facts, ["key"])
    with session_settings(spark, {MAX_KEY_ROWS_SETTING: "500"}):
        hot_keys = HotKeys.find(facts, ["key"])
    [(key, num_salts)] = rows(
        facts.filter(hot_keys.is_hot())
        .select("key", size(hot_keys.all_salts()))
        .distinct()
    )
    assert key == -1 and num_salts >= 4


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_weighted_join_preserves_total_weight_per_match(spark, any_size):
    facts = frame(
        spark, "key int, weight bigint", [(1, 1), (1, 1), (1, 3), (2, 1), (None, 7)]
    )
    lookup = frame(spark, "key int, detail string", [(1, "a"), (1, "b")])
    joined = weighted_join(facts, lookup, ["key"], "left")
    assert_rows(joined.groupBy("detail").sum("weight"), [("a", 5), ("b", 5), (None, 8)])
