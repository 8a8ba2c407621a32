"""Mine frequent item pairs from baskets, such as keywords that co-occur in messages.

``basket_items`` has one row per basket and item: ``basket``, ``basket_size``, the basket's ``weight`` and ``item``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
)

from covermill.operators.joins import lookup_join
from covermill.operators.ranking import top_per_group
from covermill.session import get_shuffle_partitions
from covermill.workspace import materialize, materialize_with_metrics

# Baskets with more items than this are split into blocks to distribute pair generation across tasks.
BLOCK_SIZE = 128
# Where possible, baskets with more items than this are only probed for candidate pairs from other baskets.
LARGE_BASKET_SIZE = 1_024

_PAIR_COLUMNS = ["item_a", "item_b"]


def _tile_baskets(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Group items into tiles: one row per basket and block pair, with the item arrays ``left`` and ``right``."""
    with_block_count = basket_items.withColumn(
        "blocks", expr(f"int(ceil(basket_size / {block_size}))")
    )
    replicated = with_block_count.selectExpr(
        "basket",
        "weight",
        "item",
        "pmod(hash(item), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    # An explicit partition count stops AQE from coalescing tiles that are small in bytes but expensive to process.
    return (
        replicated.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high", "weight")
        .agg(
            expr("collect_list(if(own = low, item, NULL)) AS `left`"),
            expr("collect_list(if(own = low, NULL, item)) AS `right`"),
        )
    )


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count weighted co-occurrences per item pair, with partial aggregation before the shuffle."""
    partners_sql = "if(low = high, slice(`left`, pos + 2, size(`left`)), `right`)"
    items = _tile_baskets(basket_items, block_size).select("*", posexplode("left"))
    pairs = items.selectExpr(
        "col AS item", f"explode({partners_sql}) AS partner", "weight"
    )
    pair_key = [
        least("item", "partner").alias("item_a"),
        greatest("item", "partner").alias("item_b"),
    ]
    return pairs.groupBy(*pair_key).agg(F.sum("weight").alias("together"))


def _count_cooccurrences_pruned(
    basket_items: DataFrame, min_support: int, block_size: int, large_size: int
) -> DataFrame:
    """Count co-occurrences with prefix filtering, matching :func:`_count_cooccurrences` for every frequent pair.

    Each item is pruned from its largest baskets above ``large_size`` while their cumulative weight stays below
    ``min_support``. Every frequent pair is still generated from its smallest basket (the prefix filter of Chaudhuri
    et al., "A Primitive Operator for Similarity Joins", 2006). Its count is then completed by probing the few
    baskets that its items were pruned from.
    """
    is_large = col("basket_size") > large_size
    large_baskets = materialize(basket_items.filter(is_large))
    largest_per_item = top_per_group(
        large_baskets, ["item"], [desc("basket_size"), "basket"], min_support - 1
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("seq_num")
    )
    pruned = largest_per_item.withColumn("so_far", cumulative_weight).filter(
        col("so_far") < min_support
    )
    pruned = materialize(pruned.select("item", "basket", "weight"))

    retained = basket_items.filter(~is_large).unionByName(
        large_baskets.join(pruned, ["basket", "item"], "left_anti")
    )
    counts = materialize(_count_cooccurrences(retained, block_size))
    probes_a, probes_b = (
        lookup_join(
            counts.select(*_PAIR_COLUMNS), pruned.withColumnRenamed("item", key), [key]
        ).withColumn("item", col(other))
        for key, other in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    matched = lookup_join(
        probes_a.unionByName(probes_b), large_baskets, ["basket", "item"], "left_semi"
    )
    missing_counts = (
        matched.drop("item")
        .distinct()
        .select(*_PAIR_COLUMNS, col("weight").alias("together"))
    )
    return (
        counts.unionByName(missing_counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    large_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` baskets, with exact counts.

    ``baskets`` has ``items``, a non-empty array of distinct items, and ``weight``, the number of
    baskets that the row represents. Returns ``item_a`` < ``item_b``, their co-occurrence count
    ``together``, and their ``lift``: the ratio of that count to the count expected under independence.

    Baskets are never truncated. Instead, infrequent items are filtered out first, baskets above ``block_size``
    are tiled across tasks, and baskets above ``large_size`` skip pair generation where possible.
    """
    baskets, metrics = materialize_with_metrics(
        baskets.withColumn("basket", monotonically_increasing_id()),
        total=expr("coalesce(sum(weight), 0)"),
        largest=expr("coalesce(max(size(items)), 0)"),
    )
    basket_items = baskets.selectExpr(
        "basket", "weight", "size(items) AS basket_size", "explode(items) AS item"
    )
    item_support = basket_items.groupBy("item").agg(F.sum("weight").alias("support"))
    frequent_items = materialize(item_support.filter(col("support") >= min_support))

    basket_items = lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    if metrics["largest"] > large_size:
        pair_counts = _count_cooccurrences_pruned(
            basket_items, min_support, block_size, large_size
        )
    else:
        pair_counts = _count_cooccurrences(basket_items, block_size)

    pairs = materialize(pair_counts.filter(col("together") >= min_support))
    pairs = lookup_join(pairs, frequent_items.toDF("item_a", "support_a"), ["item_a"])
    pairs = lookup_join(pairs, frequent_items.toDF("item_b", "support_b"), ["item_b"])
    lift = (
        col("together")
        * float(metrics["total"])
        / expr("double(support_a) * support_b")
    )
    return pairs.select(*_PAIR_COLUMNS, "together", lift.alias("lift"))
