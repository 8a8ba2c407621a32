from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from covermill.operators.associations import frequent_pairs
from tests.helpers import assert_rows, frame

BASKET_SCHEMA = "items array<int>, weight bigint"


def _brute_force_pairs(baskets, min_support):
    item_support, pair_support = Counter(), Counter()
    for items, weight in baskets:
        item_support.update(dict.fromkeys(items, weight))
        pair_support.update(dict.fromkeys(combinations(sorted(items), 2), weight))
    total = sum(weight for _, weight in baskets)
    return [
        (a, b, n, n * total / (item_support[a] * item_support[b]))
        for (a, b), n in pair_support.items()
        if n >= min_support
    ]


@pytest.mark.parametrize(
    ("min_support", "block_size", "giant_size"),
    [(5, 128, 1_024), (5, 4, 1_024), (5, 4, 10), (1, 4, 10)],
)
def test_frequent_pairs_match_brute_force_regardless_of_tiling_or_pruning(
    spark, min_support, block_size, giant_size
):
    rng = Random(2)
    sizes = [1, 2, 3, 5, 8, 12, 20, 45] * 6
    baskets = [
        (rng.sample(range(60), size), rng.choice([1, 1, 1, 2, 6])) for size in sizes
    ]
    result = frequent_pairs(
        frame(spark, BASKET_SCHEMA, baskets), min_support, block_size, giant_size
    )
    assert_rows(result, _brute_force_pairs(baskets, min_support))


def test_large_basket_of_frequent_items_avoids_pair_explosion(spark):
    num_items = 60_000
    baskets = [([item, item + 1], 4) for item in range(0, num_items, 2)] + [
        (list(range(num_items)), 1)
    ]
    result = frequent_pairs(frame(spark, BASKET_SCHEMA, baskets), min_support=5)
    assert_rows(
        result.drop("lift"), [(item, item + 1, 5) for item in range(0, num_items, 2)]
    )
