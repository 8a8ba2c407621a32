"""Data profiling: null counts, value statistics, percentiles, partition skew and file digests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    substring,
    when,
)

from covermill.operators.ranking import add_group_row_numbers

# A SHA-256 digest is summed as four numbers of fifteen hexadecimal digits.
_DIGEST_PARTS, _DIGITS_PER_PART = 4, 15


def null_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Report the impact of dropping rows with a null in ``fields``, as one row per field, in a single pass.

    ``null_records`` counts rows where the field is null, and ``sole_cause`` those where it is the only
    null field. ``records_before`` and ``records_after`` are the row counts before and after the drop.
    """
    with_null_count = df.withColumn(
        "_nulls", expr(" + ".join(f"int(`{name}` IS NULL)" for name in fields))
    )
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            expr(f"count_if(`{name}` IS NULL) AS null_records"),
            expr(f"count_if(`{name}` IS NULL AND _nulls = 1) AS sole_cause"),
        )
        for name in fields
    ]
    totals = with_null_count.agg(
        array(*field_stats).alias("per_field"),
        expr("count(*) AS records_before"),
        expr("count_if(_nulls = 0) AS records_after"),
    )
    return totals.select(inline("per_field"), "records_before", "records_after")


def text_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Report each text field's null, empty and space-padded row counts, cardinality, maximum length and mode.

    All fields are profiled in one pass. Values are counted first, so each distinct value is examined once.
    """
    counts = (
        df.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    profile = counts.groupBy("field_name").agg(
        expr("sum(if(value IS NULL, count, 0)) AS null_records"),
        expr("sum(if(value = '', count, 0)) AS empty_records"),
        expr("sum(if(value <> trim(value), count, 0)) AS padded_records"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return profile.selectExpr(
        "* EXCEPT (top)",
        "top.value AS commonest_value",
        "-top.rank AS commonest_records",
    )


def partition_profile(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count the rows per partition that ``df.repartition(num_partitions, key)`` would produce for each of ``keys``.

    ``load`` is a partition's row count relative to a uniform distribution; empty partitions are omitted.
    All keys are evaluated in one pass, and only counts are shuffled.
    """
    partition_ids = df.select(
        *(pmod(F.hash(key), num_partitions).alias(key) for key in keys)
    )
    partition_sizes = (
        partition_ids.unpivot([], list(keys), "partition_key", "partition_no")
        .groupBy("partition_key", "partition_no")
        .agg(count("*").alias("records"))
    )
    total_records = F.sum("records").over(Window.partitionBy("partition_key"))
    return partition_sizes.withColumn(
        "load", col("records") / total_records * num_partitions
    )


def histogram_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact percentiles per group, from one row per group and ``value`` with its ``weight``.

    Each column named in ``percents`` is the smallest value whose cumulative weight reaches that percentage
    of the total; null values are ignored. ``extra_aggs`` adds other aggregates. The window processes only
    distinct values, so this suits low-cardinality columns, such as days or ages, in groups of
    any size.
    """
    window = Window.partitionBy(*by)
    weight_sum = F.sum(when(isnotnull(value), col(weight)))
    cumulative = histogram.withColumns(
        {
            "_reached": weight_sum.over(window.orderBy(value)),
            "_total": weight_sum.over(window),
        }
    )
    percentiles = [
        expr(
            f"min(`{value}`) FILTER (WHERE _reached * 100 >= _total * {percent}) AS `{name}`"
        )
        for name, percent in percents.items()
    ]
    return cumulative.groupBy(*by).agg(*extra_aggs, *percentiles)


def file_digests(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Compute a ``digest`` per file that is equal for files with the same lines in the same order.

    Each line is hashed with SHA-256 together with its line number, and the hashes are summed.
    Summation is order-independent, so even a single large file can be processed in parallel.
    """
    numbered = add_group_row_numbers(
        lines.select(*file_key, "line_id", "raw_line"), file_key, ["line_id"], "place"
    )
    hashed = numbered.withColumn(
        "hash", expr("sha2(concat(string(place), ':', raw_line), 256)")
    )
    parts = [
        substring("hash", 1 + part * _DIGITS_PER_PART, _DIGITS_PER_PART)
        for part in range(_DIGEST_PARTS)
    ]
    sums = [F.sum(conv(digits, 16, 10).cast("decimal(28)")) for digits in parts]
    return hashed.groupBy(*file_key).agg(concat_ws("-", *sums).alias("digest"))
