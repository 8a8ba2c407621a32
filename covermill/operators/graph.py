"""Graph algorithms built from iterative joins and aggregations. No task collects a node's adjacency list."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from covermill.operators.joins import lookup_join, salted_join
from covermill.operators.skew import HotKeys
from covermill.sizing import SizedDataFrame, weigh, measure_size_with_metrics
from covermill.workspace import checkpoint, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def _with_min_parent(links: SizedDataFrame, of: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the endpoint named by ``of`` (``node`` or ``parent``).

    The lookup has no more rows than ``links``, so it can be broadcast whenever ``links`` can.
    """
    min_parents = links.rows.groupBy("node").agg(F.min("parent")).toDF(of, "lowest")
    if links.fits_broadcast:
        return links.rows.join(broadcast(min_parents), of, "left")
    return lookup_join(links.rows, min_parents, [of], "left")


def _large_star(links: SizedDataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(links, of="parent")
    return joined.selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: SizedDataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return _with_min_parent(links, of="node").selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "parent <> lowest AS moved",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the two-column ``edges`` with ``component``, its minimum reachable node.

    Edges are undirected, and null endpoints create no connection. Uses the alternating large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each pair of steps
    halves the length of a path without adding edges. Runs until convergence, with no iteration limit.
    """
    pairs = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    sized_pairs = weigh(pairs.filter("node IS NOT NULL").distinct())

    pairs = sized_pairs.rows
    links = replace(sized_pairs, rows=sized_pairs.rows.filter("node <> parent"))
    step, next_step = _large_star, _small_star
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            step(links).groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
        )
        links, metrics = measure_size_with_metrics(
            updated_links, moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step, next_step = next_step, step

    self_loops = pairs.selectExpr("explode(array(node, parent)) AS node").withColumn(
        "parent", col("node")
    )
    return (
        links.rows.drop("moved")
        .unionByName(self_loops)
        .groupBy("node")
        .agg(F.min("parent").alias("component"))
    )


def _build_indexed_graph(edges: DataFrame) -> tuple[SizedDataFrame, DataFrame]:
    """Return the nodes with a numeric ``id``, and edges from ``id`` to ``target`` with normalized weight ``share``."""
    pairs = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    weights = pairs.groupBy("a", "b").agg(count("*").alias("weight"))
    links = materialize(
        weights.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    )
    degrees = links.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = weigh(degrees.withColumn("id", monotonically_increasing_id()))

    links = lookup_join(links, nodes.rows, ["node"]).selectExpr(
        "id", "neighbour", "weight / strength AS share"
    )
    links = lookup_join(
        links, nodes.rows.selectExpr("node AS neighbour", "id AS target"), ["neighbour"]
    )
    return nodes, materialize(links.drop("neighbour"))


def weighted_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on an undirected graph; each row of the two-column ``edges`` adds 1 to an edge's weight.

    Returns ``node``, its number of ``neighbours`` and its ``score``; scores sum to 1. Self-loops are ignored.
    High-degree nodes are salted, and iterations between checkpoints reuse one shuffle of the edges.
    """
    nodes, links = _build_indexed_graph(edges)
    hot_keys = HotKeys.find(links, ["id"])
    uniform_score = 1 / max(nodes.row_count, 1)
    next_score = expr("sum(score * share)") * damping + (1 - damping) * uniform_score

    scores = nodes.rows.select("id", lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        contributions = salted_join(
            links,
            scores.hint(nodes.shuffle_join_hint),
            hot_keys,
            spread=F.hash("target"),
        )
        scores = contributions.groupBy(col("target").alias("id")).agg(
            next_score.alias("score")
        )
    return nodes.rows.join(scores, "id").select("node", "neighbours", "score")
