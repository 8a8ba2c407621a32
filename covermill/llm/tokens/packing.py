"""Hierarchical residual bin packing of pieces into fixed-capacity sequences.

Pieces are hash-partitioned across the leaves of a tree. Each node packs its items using best-fit decreasing and
closes the bins that are nearly full. The remaining bins are promoted to the parent as items and packed with those
of sibling nodes. Only lengths are shuffled through the tree, and the number of items per node is bounded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from covermill.llm.staging import unpack_documents, join_by_size, materialize_stage
from covermill.llm.tasks import group_bounds, map_groups
from covermill.sizing import weigh
from covermill.workspace import materialize, materialize_with_metrics

_PLACEMENT_SCHEMA = "item long, bin long, offset long, node long, residual long"


@dataclass(frozen=True)
class PackingTreeConfig:
    """Each node packs about ``node_items`` items, has ``fan_in`` children and closes bins at fill ratio ``full_share``."""

    node_items: int = 65_536
    fan_in: int = 4
    full_share: float = 0.995

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.node_items:
            raise ValueError("fan_in must be at least 2 and at most node_items")


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Assign items in order to the fullest bin they fit. Return each item's bin and offset, and each bin's load."""
    bins, offsets, bin_loads = [], [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_bitmap = 0
    for size in sizes:
        if candidate_bits := free_space_bitmap >> size:
            free_space = size + (candidate_bits & -candidate_bits).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitmap ^= 1 << free_space
        else:
            free_space, bin_index = capacity, len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_index)
        offsets.append(bin_loads[bin_index])
        bin_loads[bin_index] += size
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_bitmap |= 1 << (free_space - size)
    return bins, offsets, bin_loads


def _pack_nodes(
    batch: pa.RecordBatch, capacity: int, tree: PackingTreeConfig
) -> Iterator[pa.RecordBatch]:
    """Pack each node's items into bins, using the id of a bin's first item as the bin id.

    If a bin is promoted to the parent, its first item's row holds the bin's load in ``residual``. Each child has an
    equal quota of promotions. If more bins are underfilled, the emptiest are promoted and the rest are closed as is.
    """
    for start, end in group_bounds(batch, "node"):
        items = batch[start:end].sort_by(
            [("size", "descending"), ("item", "ascending")]
        )
        bins, offsets, bin_loads = map(
            np.array, best_fit(items["size"].to_numpy().tolist(), capacity)
        )
        first_item_indices = np.unique(bins, return_index=True)[1]
        emptiest_bins = np.argsort(bin_loads, kind="stable")[
            : tree.node_items // tree.fan_in
        ]
        is_promoted = np.zeros(len(items), bool)
        is_promoted[first_item_indices[emptiest_bins]] = (
            bin_loads[emptiest_bins] < tree.full_share * capacity
        )
        residual = pa.array(bin_loads[bins], mask=~is_promoted)
        columns = [
            items["item"],
            items["item"].take(first_item_indices[bins]),
            offsets,
            items["node"],
            residual,
        ]
        yield pa.record_batch(columns, ["item", "bin", "offset", "node", "residual"])


def _place(
    items: DataFrame, num_nodes: int, capacity: int, tree: PackingTreeConfig
) -> DataFrame:
    """Recursively compute the final ``bin`` and ``offset`` of each ``item`` on a tree level of ``num_nodes`` nodes."""
    placements = map_groups(
        items,
        "node",
        partial(_pack_nodes, capacity=capacity, tree=tree),
        _PLACEMENT_SCHEMA,
    )
    if num_nodes == 1:
        return placements.select("item", "bin", "offset")
    placements = materialize(placements)
    residuals = placements.filter("residual IS NOT NULL").selectExpr(
        "bin AS item", "residual AS size", f"node DIV {tree.fan_in} AS node"
    )
    parent_placements = _place(
        residuals, math.ceil(num_nodes / tree.fan_in), capacity, tree
    ).toDF("bin", "outer_bin", "shift")
    return join_by_size(placements, weigh(parent_placements), "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack(
    pieces: DataFrame, capacity: int, tree: PackingTreeConfig = PackingTreeConfig()
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces in a sequence are contiguous from offset 0. Every row, including duplicates, is placed exactly once and
    keeps its other columns. Both columns are null for a row whose length is null, negative or above ``capacity``.
    """
    size = when(col("length").between(0, capacity), col("length").cast("bigint"))
    indexed_df = pieces.select(struct("*"), size, monotonically_increasing_id()).toDF(
        "doc", "size", "item"
    )
    materialized_df, metrics = materialize_with_metrics(indexed_df, items=count("size"))
    num_leaves = max(1, math.ceil(metrics["items"] / tree.node_items))
    items = materialized_df.filter("size IS NOT NULL").selectExpr(
        "item", "size", f"pmod(xxhash64(item), {num_leaves}) AS node"
    )
    placements = materialize_stage(
        pieces.sparkSession, lambda: _place(items, num_leaves, capacity, tree)
    )
    return unpack_documents(
        join_by_size(materialized_df, placements, "item", "left"),
        sequence_id=col("bin"),
        offset=col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, and ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
