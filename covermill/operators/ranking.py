"""Number, rank and sample rows without sorting a large group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from covermill.operators.joins import lookup_join
from covermill.sizing import is_small, limit_fan_in
from covermill.workspace import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def _row_number(by: Sequence[str], order_by: Order) -> Column:
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "seq_num",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Each task keeps only its local top rows per group before the shuffle, so groups may be very large. Spark does
    this automatically up to ``windowGroupLimitThreshold``; above it, an explicit per-partition limit is applied first.
    """
    within_limit = col(output_col) <= n
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sliced = df.withColumn("_slice", spark_partition_id())
        df = (
            sliced.withColumn(output_col, _row_number([*by, "_slice"], order_by))
            .filter(within_limit)
            .drop("_slice", output_col)
        )
    return df.withColumn(output_col, _row_number(by, order_by)).filter(within_limit)


def top_rows(
    df: DataFrame, order_by: Order, n: int, output_col: str = "seq_num"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task keeps a heap, which avoids a global sort."""
    return (
        limit_fan_in(df)
        .orderBy(*order_by)
        .limit(n)
        .select(_row_number([], order_by).alias(output_col), *df.columns)
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], id_col: str, n: int, seed: int, count_as: str
) -> DataFrame:
    """Sample ``n`` rows uniformly per group, including null groups, and add the group size as ``count_as``.

    Selects the rows with the smallest hashes of seed and id, so the result is independent of row order.
    Rows are pre-filtered with a hash threshold derived from the group size, so only a few are sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    # With this many candidates expected, the probability of getting fewer than ``n`` is below e ** -50.
    expected_candidates = n + 50 + math.sqrt(2_500 + 100 * n)
    group_sizes = (
        df.groupBy(*by)
        .count()
        .select(struct(*by).alias("_group"), col("count").alias(count_as))
    )
    with_group_size = lookup_join(
        df.withColumn("_group", struct(*by)), group_sizes, ["_group"]
    )
    row_hash = xxhash64(lit(seed), id_col)
    candidates = with_group_size.filter(
        row_hash / 2.0**64 + 0.5 <= expected_candidates / col(count_as)
    )
    return top_per_group(candidates, by, [row_hash, id_col], n).select(
        *df.columns, count_as
    )


def sort_and_checkpoint(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally and checkpoint, because range partition boundaries differ between evaluations."""
    return checkpoint(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))


def add_row_numbers(sorted_df: DataFrame, output_col: str = "seq_num") -> DataFrame:
    """Number all rows from 1 in their current order, without repartitioning.

    ``sorted_df`` is evaluated twice, so it must come from a checkpoint (see :func:`sort_and_checkpoint`)
    with no subsequent shuffle. Only one count per partition is collected to the driver.
    """
    sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(
        f"array({', '.join(f'{start}L' for start in offsets)})[spark_partition_id()]"
    )
    return sorted_df.withColumn(
        output_col,
        offset + monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
    )


def add_group_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Order, output_col: str = "seq_num"
) -> DataFrame:
    """Number the rows of each group from 1, including groups with null keys.

    A window sorts a whole group in one task, so it is used for small tables only. Larger tables are
    range-partitioned, sorted and numbered globally, and each group's offset is then subtracted.
    """
    if is_small(df):
        return df.withColumn(output_col, _row_number(by, order_by).cast("bigint"))
    numbered = add_row_numbers(
        sort_and_checkpoint(df, [*by, *order_by]), output_col
    ).withColumn("_group", struct(*by))
    group_offsets = numbered.groupBy("_group").agg(F.min(output_col).alias("_start"))
    joined = lookup_join(numbered, group_offsets, ["_group"])
    return joined.select(
        *df.columns, (col(output_col) - col("_start") + 1).alias(output_col)
    )
