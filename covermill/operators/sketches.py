"""Approximate counts in fixed memory, using Spark's mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from covermill.sizing import limit_fan_in

# The error of a frequent-items sketch with m counters is less than 4 / m of its input row count.
_COUNTERS_PER_ERROR = 4
# Sketches are merged in two stages, so that no task receives one from every input partition.
_MERGE_GROUPS = 512


def frequent_items(
    df: DataFrame,
    item: Column | str,
    min_share: float,
    max_error: float,
    or_total: bool = False,
) -> DataFrame:
    """Return the values of ``item`` whose estimated count is at least ``min_share`` of its non-null count.

    Returns ``item``, ``estimate`` and the exact ``total``. The estimation error is at most ``max_error``
    times the total. Only sketches are shuffled, regardless of cardinality. If ``or_total`` is set and there
    are non-null values but none is frequent, returns a single row with only ``total`` populated.
    """
    num_candidates = math.ceil(2 / min_share)
    num_counters = max(math.ceil(_COUNTERS_PER_ERROR / max_error), num_candidates)
    items = df.select(item).toDF("item").filter("item IS NOT NULL")
    sketches = (
        items.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
            expr("count(*) AS seen"),
        )
    )
    # Without a grouping key, a task with no rows would emit an untyped sketch that Spark cannot serialize.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(seen) AS total"),
    )
    frequent_sql = f"filter(approx_top_k_estimate(sketch, {num_candidates}), top -> top.count >= total * {min_share}D)"
    estimates = merged.selectExpr(
        f"{'inline_outer' if or_total else 'inline'}({frequent_sql})", "total"
    )
    return estimates.toDF("item", "estimate", "total")


def approx_distinct(
    df: DataFrame, by: Sequence[str], value: str, precision: int = 12
) -> DataFrame:
    """Return each group's exact row count (``rows``) and approximate non-null distinct count (``different``).

    A theta sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that many values; above that,
    the standard error is 1.6% at the default precision. The estimate depends only on the set of values, not on
    ordering, duplicates or partitioning.
    """
    # Hash the values first, because the sketch skips empty strings.
    hashed = when(isnotnull(value), xxhash64(value))
    estimate = theta_sketch_estimate(theta_sketch_agg(hashed, precision))
    return (
        limit_fan_in(df)
        .groupBy(*by)
        .agg(count("*").alias("rows"), estimate.alias("different"))
    )
