"""Cluster documents by topic without specifying the number of topics in advance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_distinct,
    desc,
    expr,
    lit,
    log1p,
    log2,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from covermill.operators.centres import assign_nearest_centroids, run_kmeans_step
from covermill.operators.joins import lookup_join
from covermill.operators.ranking import top_per_group
from covermill.sizing import limit_fan_in
from covermill.workspace import materialize, materialize_with_metrics, scratch_folder

# Topic ID for documents that share no term with any topic.
NO_TOPIC = 0

_TERMS_PER_LABEL = 8

_ENTRIES = "inline(arrays_zip(indices, values)) AS (dimension, weight)"

# ID of a topic's residual subcluster, which holds the documents not assigned to any other subcluster.
_REST = 0

# Topics are split in batches of about this many active dimensions in total. With 33 subclusters, that is 70 MB.
_DIMENSIONS_PER_BUNCH = 1 << 18


@dataclass(frozen=True)
class TopicDiscoveryConfig:
    """Hyperparameters for topic discovery.

    Terms in at least two documents are hashed into ``dimensions`` features. Each pass runs ``iterations`` of k-means
    with ``clusters`` centroids, then merges clusters whose similarity reaches ``same_topic``. The next pass clusters
    the outliers: documents whose similarity to their topic is below ``misfit`` times the mean. A topic needs at least
    ``min_documents``, regardless of corpus size. A small cluster with more than ``phrase_share`` of its weight in
    three terms is treated as boilerplate. Topics are subclustered for as long as that yields more topics, so
    ``clusters`` is not an upper bound on the topic count.
    """

    dimensions: int = 1 << 15
    clusters: int = 32
    iterations: int = 6
    same_topic: float = 0.5
    misfit: float = 0.4
    min_documents: int = 8
    phrase_share: float = 0.7


def _compute_tfidf_weights(
    term_counts: DataFrame, search: TopicDiscoveryConfig
) -> DataFrame:
    """Add the TF-IDF ``weight`` and hashed ``dimension``, keeping only terms found in multiple documents."""
    doc_freqs = (
        term_counts.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )
    shared_terms, metrics = materialize_with_metrics(
        doc_freqs.filter("documents > 1"), documents=F.max("documents")
    )
    # Dampen the IDF, or names and typos that a few documents share by chance would outweigh topical terms.
    weight = (1 + log2("count")) * sqrt(
        log1p(lit(metrics["documents"]) / col("documents"))
    )
    dimension = pmod(F.hash("term"), search.dimensions)
    return lookup_join(term_counts, shared_terms, ["term"]).withColumns(
        {"weight": weight, "dimension": dimension}
    )


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Build a sparse unit vector per document. Summing per dimension first bounds the size of any vector."""
    sums = weights.groupBy("document", "dimension").agg(F.sum("weight").alias("weight"))
    entries = sums.groupBy("document").agg(
        expr("sort_array(collect_list(struct(dimension, weight))) AS entries"),
        expr("sqrt(sum(weight * weight)) AS length"),
    )
    return entries.selectExpr(
        "document",
        "entries.dimension AS indices",
        "transform(entries.weight, each -> each / length) AS values",
    )


def _run_spherical_kmeans(
    vectors: DataFrame, documents: int, search: TopicDiscoveryConfig, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the vector sum and size of each cluster.

    Over-clustering is deliberate: it separates topics reliably, whereas setting k to the true count often does not.
    """
    # MLlib has no function to build a sparse vector from two arrays, so write its storage format directly.
    vector_expr = (
        f"struct(0Y AS type, {search.dimensions} AS size, indices, values) AS features"
    )
    path = f"{scratch_folder(vectors.sparkSession).location}/vectors"
    vectors.sortWithinPartitions("document").selectExpr(vector_expr).write.parquet(path)
    features = vectors.sparkSession.read.schema(
        StructType([StructField("features", VectorUDT())])
    ).parquet(path)
    num_clusters = max(2, min(search.clusters, documents // search.min_documents))
    kmeans = KMeans(
        k=num_clusters, maxIter=search.iterations, distanceMeasure="cosine", seed=seed
    )
    clustered = (
        kmeans.fit(limit_fan_in(features))
        .transform(limit_fan_in(features))
        .groupBy("prediction")
    )
    stats = (
        clustered.agg(Summarizer.sum(col("features")), F.count("*"))
        .orderBy("prediction")
        .collect()
    )
    return np.array([total.toArray() for _, total, _ in stats]), np.array(
        [size for *_, size in stats], dtype=float
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_coherence(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each cluster's mean pairwise cosine similarity. Centroid similarity would favour small clusters."""
    mean_similarity = ((sums**2).sum(axis=1) - sizes) / np.maximum(
        sizes * (sizes - 1), 1
    )
    return np.where(sizes > 1, mean_similarity.clip(1e-9), 1)


def _merge_clusters(
    sums: np.ndarray, sizes: np.ndarray, search: TopicDiscoveryConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge clusters whose inter-cluster similarity approaches their intra-cluster similarity, closest pair first."""
    dot_products = sums @ sums.T
    remaining = np.arange(len(sizes))
    scales = sizes * np.sqrt(_compute_coherence(sums, sizes))
    while len(remaining) > 1:
        similarity = np.tril(
            dot_products[np.ix_(remaining, remaining)]
            / np.outer(scales[remaining], scales[remaining]),
            -1,
        )
        if similarity.max() < search.same_topic:
            break
        source, target = remaining[
            list(np.unravel_index(similarity.argmax(), similarity.shape))
        ]
        for totals in (sums, sizes, dot_products, dot_products.T):
            totals[target] += totals[source]
        scales[target] = sizes[target] * np.sqrt(
            _compute_coherence(sums[[target]], sizes[[target]])[0]
        )
        remaining = remaining[remaining != source]
    return sums[remaining], sizes[remaining]


def _is_valid_topic(
    sums: np.ndarray, sizes: np.ndarray, search: TopicDiscoveryConfig
) -> np.ndarray:
    top_three_share = np.sort(_l2_normalize(sums) ** 2)[:, -3:].sum(axis=1)
    return (sizes >= search.min_documents) & (top_three_share <= search.phrase_share)


def _init_subcluster_sums(
    members: DataFrame, search: TopicDiscoveryConfig, seed: int
) -> DataFrame:
    """Seed single-document subclusters and a residual; return ``total`` per ``centre``, ``part`` and ``dimension``."""
    sampled = top_per_group(
        members.select("centre", "document"),
        ["centre"],
        [xxhash64(lit(seed), "document")],
        search.clusters,
    )
    seed_docs = lookup_join(sampled, members.groupBy("centre").count(), ["centre"])
    seed_docs = seed_docs.filter(
        f"seq_num <= count DIV {search.min_documents}"
    ).selectExpr("document", "seq_num AS part")
    assignments = lookup_join(members, seed_docs, ["document"], "left").fillna(
        {"part": _REST}
    )
    entries = assignments.selectExpr("centre", "part", _ENTRIES)
    return materialize(
        entries.groupBy("centre", "part", "dimension").agg(
            F.sum("weight").alias("total")
        )
    )


def _batch_centres(initial_sums: DataFrame) -> list[np.ndarray]:
    """Split the sorted centroid IDs into batches that exceed ``_DIMENSIONS_PER_BUNCH`` by at most one topic."""
    rows = initial_sums.groupBy("centre").agg(count_distinct("dimension")).collect()
    centres, dimension_counts = np.array(sorted(rows)).T
    batch_ids = (
        np.cumsum(dimension_counts) - dimension_counts
    ) // _DIMENSIONS_PER_BUNCH
    return np.split(centres, np.flatnonzero(np.diff(batch_ids)) + 1)


def _subcluster_batch(
    members: DataFrame, initial_sums: pa.Table, search: TopicDiscoveryConfig, peel: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Process one batch of :func:`_subcluster_topics`, whose subclusters fit in a task's memory together."""
    centre, subcluster, dimension, total = (
        initial_sums[name].to_numpy()
        for name in ("centre", "part", "dimension", "total")
    )
    group = centre - centre.min()
    members = members.withColumn("group", col("centre") - int(centre.min()))
    active_mask = np.zeros((group.max() + 1, search.dimensions), bool)
    active_mask[group, dimension] = True
    column_indices = np.where(
        active_mask, active_mask.cumsum().reshape(active_mask.shape) - 1, -1
    )
    sums = np.zeros((subcluster.max() + 1, active_mask.sum()))
    sums[subcluster, column_indices[group, dimension]] = total
    if not peel:
        sums[_REST] = 0
    for _ in range(search.iterations):
        sums, sizes = run_kmeans_step(members, column_indices, sums)
    for topic in np.unique(group):
        non_empty = np.flatnonzero(sizes[:, topic])
        yield np.where(
            active_mask[topic], sums[np.ix_(non_empty, column_indices[topic])], 0
        ), sizes[non_empty, topic]


def _subcluster_topics(
    members: DataFrame, search: TopicDiscoveryConfig, seed: int, peel: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector sums and sizes of each topic's subclusters, running spherical k-means on batches of topics.

    Subclusters are seeded with single documents. With ``peel``, all other documents seed a residual subcluster. It
    absorbs subtopics that have no seed, which would otherwise spread across all subclusters and make them similar.
    """
    initial_sums = _init_subcluster_sums(members, search, seed)
    batches = _batch_centres(initial_sums)
    for batch in batches:
        in_batch = col("centre").between(int(batch[0]), int(batch[-1]))
        batch_members = (
            members if len(batches) == 1 else materialize(members.filter(in_batch))
        )
        yield from _subcluster_batch(
            batch_members, initial_sums.filter(in_batch).toArrow(), search, peel
        )


def _select_subtopics(
    sums: np.ndarray, sizes: np.ndarray, search: TopicDiscoveryConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge similar subclusters and return the valid ones, or the whole topic if fewer than two are valid."""
    sums, sizes = _merge_clusters(sums, sizes, search)
    is_valid = _is_valid_topic(sums, sizes, search)
    if is_valid.sum() > 1:
        return sums[is_valid], sizes[is_valid]
    return sums.sum(axis=0, keepdims=True), sizes.sum(keepdims=True)


def _split(
    vectors: DataFrame,
    centres: np.ndarray,
    nearest: DataFrame,
    search: TopicDiscoveryConfig,
    seed: int,
) -> tuple[np.ndarray, DataFrame]:
    """Split mixed topics until neither initialization strategy increases the topic count."""
    max_topic_count = len(centres)
    stalled_attempts = 0
    members = None
    for attempt in count():
        if stalled_attempts == 2:
            return centres, nearest
        if members is None:
            assignments = nearest.select("document", "centre").dropna()
            members = materialize(vectors.join(assignments.hint("merge"), "document"))
        subcluster_stats = _subcluster_topics(
            members, search, seed + attempt, peel=attempt % 2 == 1
        )
        topics = [_select_subtopics(*stats, search) for stats in subcluster_stats]
        sums, sizes = map(np.concatenate, zip(*topics))
        if len(sizes) > len(topics):
            # Merge duplicates, since the same subtopic may have been split out of several topics.
            centres = _l2_normalize(_merge_clusters(sums, sizes, search)[0])
            nearest = assign_nearest_centroids(vectors, centres)
            members = None
        max_topic_count, stalled_attempts = (
            (len(centres), 0)
            if len(centres) > max_topic_count
            else (max_topic_count, stalled_attempts + 1)
        )


def _add_missed_topics(
    vectors: DataFrame,
    centres: np.ndarray,
    nearest: DataFrame,
    search: TopicDiscoveryConfig,
    seed: int,
    usual_coherence: float,
) -> tuple[np.ndarray, DataFrame]:
    """Add topics by reclustering outlier documents. A small topic missed in one pass is easier to find in the next."""
    doc_count, mean_similarity = nearest.agg(F.count("*"), avg("similarity")).first()
    while True:
        outliers = nearest.filter(col("similarity") < search.misfit * mean_similarity)
        doc_count, previous_count = outliers.count(), doc_count
        if not search.min_documents <= doc_count < previous_count:
            return centres, nearest
        outlier_vectors = vectors.join(outliers.hint("merge"), "document", "left_semi")
        sums, sizes = _merge_clusters(
            *_run_spherical_kmeans(outlier_vectors, doc_count, search, seed), search
        )
        # Outliers always form clusters, so keep only those with coherence comparable to the existing topics.
        candidates = _l2_normalize(
            sums[
                _is_valid_topic(sums, sizes, search)
                & (_compute_coherence(sums, sizes) >= usual_coherence / 2)
            ]
        )
        new_centres = candidates[
            (candidates @ centres.T < search.same_topic).all(axis=1)
        ]
        if not len(new_centres):
            return centres, nearest
        centres = np.vstack([centres, new_centres])
        nearest = assign_nearest_centroids(vectors, centres)


def _fit_topics(
    vectors: DataFrame, documents: int, search: TopicDiscoveryConfig, seed: int
) -> DataFrame:
    """Alternately split and add topics while their count grows; return the last :func:`assign_nearest_centroids` result."""
    sums, sizes = _merge_clusters(
        *_run_spherical_kmeans(vectors, documents, search, seed), search
    )
    add_missed = partial(
        _add_missed_topics,
        usual_coherence=np.average(_compute_coherence(sums, sizes), weights=sizes),
    )
    centres = _l2_normalize(
        sums[_is_valid_topic(sums, sizes, search) | (sizes >= sizes.mean())]
    )
    centres, nearest = add_missed(
        vectors, centres, assign_nearest_centroids(vectors, centres), search, seed
    )
    for step in cycle([_split, add_missed]):
        previous_count = len(centres)
        centres, nearest = step(vectors, centres, nearest, search, seed)
        if len(centres) <= previous_count:
            return nearest


def _describe_topics(nearest: DataFrame, weights: DataFrame) -> DataFrame:
    """Label each ``centre`` with a ``topic_id``, ranked by descending size, and its top-weighted ``topic_keywords``."""
    members = nearest.filter("centre IS NOT NULL").select("document", "centre")
    term_weights = (
        lookup_join(weights, members, ["document"])
        .groupBy("centre", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    top_terms = top_per_group(
        term_weights,
        ["centre"],
        [F.round("weight", 6).desc(), "term"],
        _TERMS_PER_LABEL,
    )
    keywords = expr(
        "array_join(sort_array(collect_list(struct(seq_num, term))).term, ' ') AS topic_keywords"
    )
    centres_by_size = [
        row.centre
        for row in members.groupBy("centre")
        .count()
        .orderBy(desc("count"), "centre")
        .collect()
    ]
    topic_id = array_position(
        lit(centres_by_size).cast("array<bigint>"), col("centre")
    ).cast("int")
    return materialize(
        top_terms.groupBy("centre").agg(keywords).withColumn("topic_id", topic_id)
    )


def discover_topics(
    occurrences: DataFrame,
    seed: int,
    search: TopicDiscoveryConfig = TopicDiscoveryConfig(),
) -> DataFrame:
    """Assign every document to a topic, given one (document, term) row per occurrence.

    Returns ``document``, ``topic_id`` (starting at 1 for the largest topic), the top-weighted ``topic_keywords``
    and the document's cosine ``similarity`` to the topic. A row with a null term only ensures that its
    document appears in the output. Terms that occur in a single document are ignored.
    """
    term_counts = materialize(
        occurrences.toDF("document", "term").groupBy("document", "term").count()
    )
    weights = _compute_tfidf_weights(term_counts, search)
    documents = term_counts.select("document").distinct()
    vectors, metrics = materialize_with_metrics(
        _build_unit_vectors(weights), documents=F.count("*")
    )
    if not metrics["documents"]:
        return documents.selectExpr(
            "*", f"{NO_TOPIC} AS topic_id", "'' AS topic_keywords", "0D AS similarity"
        )

    nearest = _fit_topics(vectors, metrics["documents"], search, seed)
    assignments = lookup_join(nearest, _describe_topics(nearest, weights), ["centre"])
    return documents.join(assignments.hint("merge"), "document", "left").selectExpr(
        "document",
        f"nvl(topic_id, {NO_TOPIC}) AS topic_id",
        "nvl(topic_keywords, '') AS topic_keywords",
        "round(nvl(similarity, 0), 6) AS similarity",
    )
