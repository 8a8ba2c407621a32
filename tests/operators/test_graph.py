from __future__ import annotations

from collections import Counter
from random import Random

from covermill.operators.graph import connected_components, weighted_pagerank
from tests.helpers import assert_rows, frame


def _reference_components(edges):
    component_by_node = {
        node: {node} for edge in edges for node in edge if node is not None
    }
    for src, dst in (edge for edge in edges if None not in edge):
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in component_by_node.items()]


def test_connected_components_on_chain_star_and_sparse_random_graphs(spark):
    rng = Random(3)
    shuffled = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2_500, leaf) for leaf in range(2_000, 2_400)),
        *(
            (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400))
            for _ in range(250)
        ),
        *[(-1, -1), (-2, None), (None, -3), (None, None)],
    ]
    assert_rows(
        connected_components(frame(spark, "a int, b int", edges)),
        _reference_components(edges),
    )


def _reference_pagerank(edges, iterations):
    weights = Counter(
        edge for src, dst in edges if src != dst for edge in [(src, dst), (dst, src)]
    )
    weighted_degree = Counter()
    degree = Counter(node for node, _ in weights)
    for (node, _), weight in weights.items():
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(
            weighted_degree, 0.15 / len(weighted_degree)
        )
        for (node, dst), weight in weights.items():
            scores[dst] += 0.85 * previous_scores[node] * weight / weighted_degree[node]
    return [(node, degree[node], score) for node, score in scores.items()]


def test_pagerank_with_hub_node_matches_reference(spark, any_size):
    rng = Random(5)
    edges = [
        (rng.choice(["hub", str(rng.randrange(400))]), str(rng.randrange(400)))
        for _ in range(800)
    ]
    edges += [("alone", "alone"), ("1", "2"), ("2", "1")]
    assert_rows(
        weighted_pagerank(frame(spark, "a string, b string", edges), iterations=7),
        _reference_pagerank(edges, 7),
    )
