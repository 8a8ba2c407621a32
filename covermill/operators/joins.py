"""Join a large, skewed fact table to a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, monotonically_increasing_id

from covermill.operators.skew import HotKeys, deterministic_row_hash
from covermill.session import run_concurrently
from covermill.sizing import (
    SizedDataFrame,
    is_small,
    weigh,
    measure_size_without_materializing,
)
from covermill.workspace import materialize

_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_FILTERING_JOINS)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    spread: Column | None = None,
) -> DataFrame:
    """Shuffle join on the key columns of ``hot_keys``, salting each hot key across multiple partitions.

    Only lookup rows with hot keys are replicated. Each fact row's salt is derived from ``spread``, which
    defaults to :func:`deterministic_row_hash`.
    """
    keys = hot_keys.key_columns.fieldNames()
    if not hot_keys:
        return facts.join(lookup, keys, how)
    salted = facts.withColumn(
        "_salt",
        hot_keys.own_salt(deterministic_row_hash(facts) if spread is None else spread),
    )
    replicated = lookup.withColumn("_salt", explode(hot_keys.all_salts()))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _shuffle_join(
    facts: DataFrame, lookup: SizedDataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with salting for hot keys in the facts, swapping the join sides for hot keys in the lookup.

    Every join has a hint; otherwise Spark could still broadcast a side based on its file size.
    """
    fact_skew, lookup_skew = run_concurrently(
        facts.sparkSession,
        lambda: HotKeys.find(facts, keys),
        lambda: HotKeys.find(lookup.rows, keys),
    )
    if not lookup_skew:
        return salted_join(
            facts, lookup.rows.hint(lookup.shuffle_join_hint), fact_skew, how
        )

    hot_rows = lookup.rows.filter(lookup_skew.is_hot())
    other_rows = lookup.rows.filter(~lookup_skew.is_hot())
    # Safe to broadcast: one row per hot key, each representing about a task's worth of rows.
    hot_keys = broadcast(hot_rows.select(*keys).distinct())
    regular = salted_join(
        facts.join(hot_keys, keys, "left_anti"),
        other_rows.hint(lookup.shuffle_join_hint),
        fact_skew,
        how,
    )
    # Scan order is deterministic, so it is safe to derive the salt from the row position.
    position_hash = F.hash(monotonically_increasing_id())
    skewed = salted_join(
        hot_rows,
        facts.join(hot_keys, keys, "left_semi").hint("merge"),
        lookup_skew,
        spread=position_hash,
    )
    return regular.unionByName(skewed)


def _can_broadcast(lookup: DataFrame) -> bool:
    return (
        is_small(lookup) and measure_size_without_materializing(lookup).fits_broadcast
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly_facts: bool = False,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, handling any size of ``lookup`` and hot keys on either side.

    The lookup is measured first and broadcast if it fits the limit, which avoids shuffling the facts.
    Otherwise hot keys are detected with a sketch and salted. That reads the facts twice, so set ``costly_facts``
    to materialize them first if they are expensive to recompute, such as freshly parsed lines.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    projected_lookup = lookup.select(*keys) if how in _FILTERING_JOINS else lookup
    if _can_broadcast(projected_lookup):
        return facts.join(broadcast(projected_lookup), keys, how)

    projected_lookup = (
        projected_lookup.distinct() if how in _FILTERING_JOINS else projected_lookup
    )
    sized_lookup = weigh(
        projected_lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    )
    if sized_lookup.fits_broadcast:
        return facts.join(broadcast(sized_lookup.rows), keys, how)
    return _shuffle_join(
        materialize(facts) if costly_facts else facts, sized_lookup, keys, how
    )


def weighted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts for a downstream aggregation; each fact's ``weight`` is the number of rows it represents.

    The lookup is broadcast if its measured size allows. Otherwise identical facts are pre-aggregated by
    summing their weights, which reduces a hot key to a few rows without a sketch or salting.
    """
    if _can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    group_cols = [name for name in facts.columns if name != "weight"]
    return (
        facts.groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"))
        .join(lookup.hint("merge"), list(keys), how)
    )
