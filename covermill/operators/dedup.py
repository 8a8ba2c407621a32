"""Count duplicates and deduplicate rows by key.

These operators use aggregations instead of windows to handle skew. Partial aggregation runs before the
shuffle, so even a key that covers a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *count_aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(*columns, *([count_as] if count_as else []))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls first. ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, keys, order_by, min_by, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``. ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, keys, order_by, max_by, count_as)


def count_duplicates(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``records``, ``distinct_records``, redundant ``duplicates`` and ``max_copies`` per ``by`` group.

    Rows are duplicates if all ``fields`` match under null-safe equality. ``by`` must be a subset of ``fields``.
    """
    record_counts = df.groupBy(*fields).agg(expr("count(*) AS _copies"))
    return record_counts.groupBy(*by).agg(
        expr("coalesce(sum(_copies), 0) AS records"),
        expr("count(*) AS distinct_records"),
        expr("coalesce(sum(_copies - 1), 0) AS duplicates"),
        expr("coalesce(max(_copies), 0) AS max_copies"),
    )
