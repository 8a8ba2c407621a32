"""Find and group near-duplicate documents with an exact Jaccard similarity self-join on their shingle sets.

Two sets are *linked* if their similarity meets the threshold.

1. Deduplicate documents by shingle set.
2. Count about a third of the shingles. This prunes most sets, which have too many unique shingles to match any other.
3. Encode each remaining set as its bundles of shared shingles, using a single shuffle of packed hashes.
4. Assign initial regions by prefix filtering. Random pivots would not partition a corpus at all, because unrelated
   texts are at distance 1 from every pivot. Instead, each bundle uses one of the sets containing it as its pivot, and
   a set is assigned to the regions of its rarest bundles' pivots. The first bundle that two linked sets share is in
   the prefix of both, so they have a region in common.
5. Recursively split regions into Voronoi cells with windows: across tasks while they are too large for one task,
   then locally. Every link is emitted by one of these splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from covermill.llm.jaccard.regions import NUM_PIVOTS, join_regions, split_slices
from covermill.llm.jaccard.shingles import (
    BUNDLE_MEMBERSHIP_SCHEMA,
    POSTINGS_SCHEMA,
    BucketRouting,
    partition_postings,
    describe_sets,
    find_bundles,
)
from covermill.llm.staging import (
    unpack_documents,
    join_without_broadcast,
    join_by_size,
    keyed_texts,
    materialize_stage,
    join_decisions,
)
from covermill.llm.tasks import map_batches, map_groups, utf8
from covermill.operators.graph import connected_components
from covermill.session import get_shuffle_partitions
from covermill.sizing import weigh
from covermill.workspace import materialize, materialize_with_metrics

# Graph node for a document. Field order makes a group's minimum node the one with the smallest id, nulls last.
_NODE = "struct<nameless: boolean, doc_id: bigint, text_hash: bigint>"
_MEMBER = ["node", "size", "bundles", "weights", "centrality", "inner", "united"]

# Size limits for the two broadcast hot-key lists. Keys beyond the limits use default routing, with the same result.
_MOST_HOT_SHINGLES = 1 << 20
_MOST_HOT_SETS = 1 << 16
# Skew thresholds: the expected sample count of a hot shingle, and the minimum number of copies of a hot set.
_HOT_DRAWS, _HOT_COPIES = 16, 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: ``words`` is the shingle width and ``percent`` the minimum Jaccard similarity.

    A task sorts about ``task_shingles`` shingles at once, and locally joins regions of up to ``task_sets`` sets and
    ``task_bundles`` bundles. These three are tuning parameters and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    task_shingles: int = 4_000_000
    task_sets: int = 256
    task_bundles: int = 250_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")

    @property
    def screen_share(self) -> float:
        """The fraction of shingles counted by the prefilter, well above that by which linked sets may differ."""
        return min(1.0, 0.05 + 1.5 * (100 - self.percent) / 100)


def _routing(sets: DataFrame) -> BucketRouting:
    samples = sets.select(explode("sample").alias("shingle"), "label").groupBy(
        "shingle"
    )
    hot = samples.agg(count("*").alias("draws"), F.min("label").alias("pivot")).filter(
        col("draws") >= _HOT_DRAWS / 2
    )
    hot = (
        hot.orderBy(desc("draws"), "shingle")
        .limit(_MOST_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot_sets = (
        sets.filter(col("copies") >= _HOT_COPIES)
        .orderBy(desc("copies"), "set_id")
        .limit(_MOST_HOT_SETS)
    )
    representatives = {
        bytes(set_id): doc_id
        for set_id, doc_id in hot_sets.select("set_id", "node.doc_id").collect()
    }
    return BucketRouting(
        hot["shingle"].to_numpy(), hot["pivot"].to_numpy(), representatives
    )


def _assign_initial_regions(
    memberships: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Assign each set to the regions of the pivots of its prefix bundles.

    A bundle is in the prefix if it and the more frequent bundles together could meet the threshold. The smaller set
    of a linked pair shares a larger fraction of its shingles, and a set is an inner member only in regions where it
    could be the smaller one.
    """
    by_frequency_desc = Window.partitionBy("set_id").orderBy(desc("holders"), "bundle")
    frequency_score = expr("sum(weight * bigint(64 * ln(holders))) AS commonness")
    set_bundles = (
        memberships.repartition("set_id")
        .groupBy("set_id", "bundle", "holders", "pivot")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reach", F.sum("weight").over(by_frequency_desc))
        .groupBy("set_id")
        .agg(
            collect_list(struct("bundle", "weight", "pivot", "reach")).alias("held"),
            frequency_score,
        )
        .join(sets.select("set_id", "node", "size").hint("merge"), "set_id")
    )
    members = set_bundles.selectExpr(
        "node",
        "size",
        "commonness / size AS centrality",
        "held.bundle AS bundles",
        "held.weight AS weights",
        f"array_distinct(filter(held, each -> {100 + percent} * each.reach >= {2 * percent} * size).pivot) AS homes",
        f"filter(held, each -> 100 * each.reach >= {percent} * size).pivot AS visits",
    ).withColumn("region", explode(array_distinct("visits")))
    members = members.withColumns(
        {"inner": array_contains("homes", col("region")), "united": lit(False)}
    )
    root_parent = (
        "struct(region, double('inf') AS pairs, double('inf') AS sets) AS parent"
    )
    return members.selectExpr("region", *_MEMBER, root_parent)


def _find_oversized_regions(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the regions too large for one task, with their partition counts and a ``worth_splitting`` flag.

    The flag is false if few pairs remain to compare. It is also false if the parent split failed to halve the pairs
    or more than doubled the sets, which means that distances separate those sets poorly.
    """
    load = f"greatest((size(bundles) + 8D) / {similarity.task_bundles}, 1D / {similarity.task_sets})"
    with_load = members.selectExpr(
        "*", f"least({load}, 1D) AS load", "NOT (inner AND united) AS probes"
    )
    region_stats = with_load.groupBy("region", "parent").agg(
        expr("double(count(*)) AS sets"),
        expr("double(count_if(inner)) * count_if(probes) AS pairs"),
        expr("1 + floor(sum(load)) AS slices"),
        expr("1 + floor(sum(if(inner, load, 0))) AS inner_parts"),
        expr("1 + floor(sum(if(probes, load, 0))) AS probing_parts"),
    )
    worth_splitting = expr(
        f"pairs > {4 * NUM_PIVOTS} * sets AND 2 * sum(pairs) OVER (PARTITION BY parent) <= parent.pairs"
        " AND sum(sets * sign(pairs)) OVER (PARTITION BY parent) <= 2 * parent.sets"
    )
    return (
        region_stats.filter("slices > 1")
        .withColumn("worth_splitting", worth_splitting)
        .drop("parent")
    )


def _tile_regions(members: DataFrame) -> DataFrame:
    """Tile regions for a block nested loop join, pairing blocks of inner members with blocks of probe members."""
    row, column = (
        pmod(xxhash64("node"), parts) for parts in ("inner_parts", "probing_parts")
    )
    inner = members.filter("inner").selectExpr(
        "*", "explode(sequence(0, probing_parts - 1)) AS other"
    )
    probes = members.filter("NOT (inner AND united)").selectExpr(
        "*", "explode(sequence(0, inner_parts - 1)) AS other"
    )
    probes = probes.filter(~col("inner") | (col("other") < row))
    probes = probes.withColumns(
        {"region": xxhash64("region", "other", column), "inner": lit(False)}
    )
    return (
        inner.withColumn("region", xxhash64("region", row, "other"))
        .unionByName(probes)
        .drop("other")
    )


def _split(
    members: DataFrame, percent: int, all_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Split regions slice by slice, returning the links to their pivots and the members of the subregions.

    Inner members are hashed into one bucket per pivot. Half the buckets use their most central member as the pivot,
    and the rest use a pseudorandom member.
    """
    member_hash = xxhash64("region", "node")
    bucketed = members.filter("inner").withColumn(
        "pivot_rank", 1 + pmod(member_hash, NUM_PIVOTS)
    )
    priority = struct(
        when(col("pivot_rank") <= NUM_PIVOTS / 2, col("centrality")), member_hash
    )
    pivots = bucketed.groupBy("region", "pivot_rank").agg(
        max_by(struct(*bucketed.columns), priority).alias("pivot")
    )
    replicas = pivots.select("pivot.*").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    slices = members.withColumns(
        {"pivot_rank": lit(0), "slice": pmod(member_hash, "slices")}
    ).unionByName(replicas)
    slices = slices.withColumn("slice", xxhash64("region", "slice"))
    split_fn = partial(split_slices, percent=percent, all_links=all_links)
    assigned = materialize(
        map_groups(
            slices,
            "slice",
            split_fn,
            f"{slices.schema.toDDL()}, cell long, partner {_NODE}",
        )
    )
    subregions = assigned.filter("cell IS NOT NULL").selectExpr(
        "xxhash64(region, cell) AS region",
        *_MEMBER,
        "struct(region, pairs, sets) AS parent",
    )
    return (
        assigned.filter("node <> partner").selectExpr("node AS a", "partner AS b"),
        subregions,
    )


def _join_regions(
    members: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Return the links ``a``, ``b`` in materialized regions of any size. The result may contain duplicates.

    Oversized regions are split while splitting is effective and then tiled, so no task exceeds its size limits.
    """
    links, leaves = [], []
    while True:
        oversized = weigh(_find_oversized_regions(members, similarity))
        sized = join_by_size(members, oversized, "region", "left")
        leaves += [
            sized.filter("slices IS NULL"),
            _tile_regions(sized.filter("pairs > 0 AND NOT worth_splitting")),
        ]
        if (
            not oversized.row_count
            or oversized.rows.filter("worth_splitting").isEmpty()
        ):
            break
        pivot_links, members = _split(
            sized.filter("worth_splitting"), similarity.percent, all_links
        )
        links.append(pivot_links)
    join_fn = partial(join_regions, percent=similarity.percent, all_links=all_links)
    leaf_members = reduce(DataFrame.unionByName, leaves).select("region", *_MEMBER)
    return reduce(
        DataFrame.unionByName,
        [*links, map_groups(leaf_members, "region", join_fn, f"a {_NODE}, b {_NODE}")],
    )


def _as_nodes(keyed_docs: DataFrame) -> DataFrame:
    node = struct(isnull("key.doc_id"), "key.doc_id", "key.text_hash").cast(_NODE)
    return keyed_docs.select(node.alias("node"), utf8("text").alias("text"))


class _Corpus:
    """Materialized ``documents`` with their set ids, and distinct ``sets``, each represented by its minimum node."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._spark = docs.sparkSession
        self._texts = keyed_texts(docs)
        self._similarity = similarity
        hot_threshold = similarity.task_shingles / 4
        fractions = {
            "screen_share": similarity.screen_share,
            "sample_share": _HOT_DRAWS / hot_threshold,
        }
        schema = f"node {_NODE}, set_id binary, label long, size long, screened long, sample array<long>"
        describe_fn = partial(describe_sets, width=similarity.words, **fractions)
        self.documents = materialize(
            map_batches(_as_nodes(self._texts), describe_fn, schema)
        )
        sets = self.documents.filter("size > 0").groupBy(
            "set_id", "label", "size", "screened", "sample"
        )
        sets = sets.agg(F.min("node").alias("node"), count("*").alias("copies"))
        self.sets, metrics = materialize_with_metrics(sets, screened=F.sum("screened"))
        self._screened = metrics["screened"] or 0
        self._routing = self._spark.sparkContext.broadcast(_routing(self.sets))

    def _holdings(
        self, texts: DataFrame, fraction: float, shingle_count: int
    ) -> DataFrame:
        """Return the bundle memberships of the texts' sets, computed over the given fraction of all shingles."""
        width = self._similarity.words
        routing = self._routing
        num_buckets = max(
            get_shuffle_partitions(self._spark),
            math.ceil(shingle_count / self._similarity.task_shingles),
        )
        postings = map_batches(
            _as_nodes(texts),
            lambda batch: partition_postings(
                batch, width, fraction, num_buckets, routing.value
            ),
            POSTINGS_SCHEMA,
        )
        return map_groups(
            postings,
            "bucket",
            lambda batch: find_bundles(batch, routing.value),
            BUNDLE_MEMBERSHIP_SCHEMA,
            num_buckets,
        )

    def _candidates(self) -> DataFrame:
        """Return the sets that could still meet the threshold after excluding shingles known to be unique to them."""
        memberships = self._holdings(
            self._texts, self._similarity.screen_share, self._screened
        )
        shared_counts = memberships.groupBy("set_id").agg(
            F.sum("weight").alias("shared")
        )
        set_stats = self.sets.join(shared_counts.hint("merge"), "set_id", "left")
        is_candidate = f"100 * (size - screened + nvl(shared, 0)) >= {self._similarity.percent} * size"
        return set_stats.filter(is_candidate).select("set_id", "node", "size")

    def links(self, all_links: bool) -> DataFrame:
        """Return every link between sets if ``all_links``, otherwise enough to preserve the connected components."""
        candidates = materialize_stage(self._spark, self._candidates).rows
        keys = weigh(
            candidates.select(struct("node.doc_id", "node.text_hash").alias("key"))
        )
        shingle_count = candidates.agg(F.sum("size")).first()[0] or 0
        memberships = self._holdings(
            join_without_broadcast(self._texts, keys, "key", "left_semi"),
            1.0,
            shingle_count,
        )
        members = materialize(
            _assign_initial_regions(memberships, candidates, self._similarity.percent)
        )
        return _join_regions(members, self._similarity, all_links)

    def grouped(self) -> DataFrame:
        """Return each document's ``node`` and ``size``, with the minimum nodes of its set and its ``component``."""
        components = weigh(connected_components(self.links(all_links=False)))
        duplicates = join_by_size(self.sets, components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        duplicates = duplicates.selectExpr(
            "set_id", "node AS original", "coalesce(component, node) AS component"
        )
        return join_by_size(
            self.documents, weigh(duplicates), "set_id", "left"
        ).selectExpr(
            "node",
            "size",
            "coalesce(original, node) AS original",
            "coalesce(component, node) AS component",
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest id with
    an identical shingle set. Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by
    64-bit hash. Null texts and texts without words match nothing. Null ids sort last, and duplicate rows are each
    reported. Other columns are ignored.
    """
    return materialize_stage(
        docs.sparkSession, lambda: _Corpus(docs, similarity).grouped()
    ).rows.selectExpr(
        "node.doc_id",
        "size AS n_shingles",
        "component.doc_id AS component_id",
        "original.doc_id AS representative_id",
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct sets once, as the ``doc_id`` and ``other_id`` of their representatives."""

    def build_pairs() -> DataFrame:
        links = _Corpus(docs, similarity).links(all_links=True)
        return links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    return materialize_stage(docs.sparkSession, build_pairs).rows.selectExpr(
        "a.doc_id", "b.doc_id AS other_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`near_duplicate_groups` group, preserving all columns."""

    def find_duplicate_keys() -> DataFrame:
        key = struct("node.doc_id", "node.text_hash").alias("key")
        counts = (
            _Corpus(docs, similarity)
            .grouped()
            .groupBy(key, expr("node = component AS leads"))
            .count()
        )
        return counts.filter("NOT leads OR count > 1").drop("count")

    decisions = materialize_stage(docs.sparkSession, find_duplicate_keys)
    flagged = join_decisions(docs, decisions)
    deduplicated = flagged.filter("leads IS NULL")
    if not decisions.rows.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["key"])
        )
    return unpack_documents(deduplicated)
