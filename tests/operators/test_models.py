from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from covermill.operators import topics
from covermill.operators.classification import impute_labels
from covermill.operators.topics import NO_TOPIC, TopicDiscoveryConfig, discover_topics
from tests.helpers import assert_rows, frame, jobs_started, rows

EXAMPLE_SCHEMA = "id int, terms array<string>, label string"


def _run_fill_labels(spark, examples, default=None):
    return impute_labels(
        frame(spark, EXAMPLE_SCHEMA, examples), "id", col("terms"), default
    )


def test_held_out_labels_are_evaluated_but_excluded_from_training(spark):
    training = [(1, ["red"], "warm"), (2, ["red"], "warm"), (3, ["blue"], "cold")]
    held_out = [
        (5, ["blue"], "cold"),
        (10, ["blue"], "icy"),
        (15, ["blue"], "icy"),
        (-5, ["red"], "warm"),
    ]
    result = _run_fill_labels(
        spark, [*training, *held_out, (20, ["unseen"], None), (21, [], None)]
    )
    expected = [
        (5, True, "cold"),
        (10, True, "cold"),
        (15, True, "cold"),
        (-5, True, "warm"),
    ]
    assert_rows(
        result.predictions, [*expected, (20, False, "warm"), (21, False, "warm")]
    )
    assert (result.held_out_rows, result.accuracy, result.baseline_accuracy) == (
        4,
        0.5,
        0.25,
    )


def test_impute_labels_handles_single_class_or_no_labels(spark):
    assert_rows(
        _run_fill_labels(spark, [(1, ["a"], "only"), (2, ["b"], None)]).predictions,
        [(2, False, "only")],
    )
    assert_rows(
        _run_fill_labels(spark, [(2, ["b"], None)], default="guess").predictions,
        [(2, False, "guess")],
    )


def test_impute_labels_is_robust_to_rare_noisy_labels(spark):
    colours = {"red": "warm", "blue": "cold", "grey": "dull"}
    clean = [([colour, "paint"], label) for colour, label in colours.items()] * 100
    noisy = [(["red", "paint"], f"warm{i}") for i in range(150)]
    unlabelled = [([colour, "paint", "unseen"], None) for colour in colours]
    result = _run_fill_labels(
        spark,
        [
            (5 * i + 1, *example)
            for i, example in enumerate([*unlabelled, *clean, *noisy])
        ],
    )
    assert_rows(
        result.predictions,
        [(1, False, "warm"), (6, False, "cold"), (11, False, "dull")],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_discovers_rare_topic_with_large_vocabulary(spark, seed):
    rng = Random(seed)
    true_topics = [
        "rare" if doc_id % 100 == 0 else "abcd"[doc_id % 4] for doc_id in range(6_000)
    ]
    occurrences = [
        (
            doc_id,
            (
                f"{true_topic}{rng.randrange(150)}"
                if pos < 20
                else f"noise{rng.randrange(12_000)}"
            ),
        )
        for doc_id, true_topic in enumerate(true_topics)
        for pos in range(40)
    ]
    assert len({term for _, term in occurrences}) > 10_000
    result = rows(
        discover_topics(frame(spark, "id int, term string", occurrences), seed)
    )
    [(topic, label)] = {
        (topic, label)
        for doc_id, topic, label, _ in result
        if true_topics[doc_id] == "rare"
    }
    assert sum(row[1] == topic for row in result) == 60 and all(
        word.startswith("rare") for word in label.split()
    )


def test_recovers_true_topics_without_known_topic_count(spark):
    rng = Random(4)
    true_topics = dict(enumerate(rng.choices("abc", [5, 3, 2], k=300)))
    occurrences = [
        (doc_id, f"{true_topic if rng.random() < 0.8 else 'common'}{rng.randrange(10)}")
        for doc_id, true_topic in true_topics.items()
        for _ in range(15)
    ]
    result = rows(
        discover_topics(
            frame(
                spark, "id int, term string", [*occurrences, (-1, None), (-2, "once")]
            ),
            seed=1,
        )
    )

    assert sorted(doc_id for doc_id, *_ in result) == list(range(-2, 300))
    topic_pairs = Counter(
        (true_topics.get(doc_id), topic) for doc_id, topic, *_ in result
    )
    assert set(topic_pairs) == {("a", 1), ("b", 2), ("c", 3), (None, NO_TOPIC)}
    assert all(
        word[0] == true_topics[doc_id]
        for doc_id, _, label, _ in result
        for word in label.split()
    )


def test_recovers_all_topics_when_topic_count_exceeds_cluster_count(spark):
    rng = Random(1)
    occurrences = [
        (
            doc_id,
            f"{doc_id % 64 if rng.random() < 0.8 else 'common'}_{rng.randrange(30)}",
        )
        for doc_id in range(64 * 25)
        for _ in range(20)
    ]
    result = rows(
        discover_topics(frame(spark, "id int, term string", occurrences), seed=1)
    )
    topic_pairs = {(doc_id % 64, topic) for doc_id, topic, *_ in result}
    assert sorted(topic for _, topic in topic_pairs) == list(range(1, 65))


def test_identical_documents_form_single_topic(spark):
    occurrences = frame(
        spark, "id int, term string", [(doc_id, "same") for doc_id in range(4)]
    )
    assert_rows(
        discover_topics(occurrences, seed=1),
        [(doc_id, 1, "same", 1.0) for doc_id in range(4)],
    )


def _make_topic_documents(spark, num_topics):
    """Build term occurrences for 40 documents per topic, each containing all 10 of that topic's terms."""
    occurrences = [
        (doc_id, f"{doc_id % num_topics}_{term_id}")
        for doc_id in range(40 * num_topics)
        for term_id in range(10)
    ]
    return frame(spark, "id int, term string", occurrences)


def test_job_count_per_split_iteration_is_bounded(spark):
    def count_jobs(iterations):
        jobs_before = jobs_started(spark)
        discover_topics(
            _make_topic_documents(spark, 2),
            1,
            TopicDiscoveryConfig(clusters=2, iterations=iterations),
        )
        return jobs_started(spark) - jobs_before

    extra_iterations, attempts = 4, 2
    assert (
        count_jobs(1 + extra_iterations) - count_jobs(1)
        < 3 * extra_iterations * attempts
    )


def test_topics_exceeding_memory_limit_are_split_in_batches(spark, monkeypatch):
    monkeypatch.setattr(topics, "_DIMENSIONS_PER_BUNCH", 1)
    result = rows(
        discover_topics(
            _make_topic_documents(spark, 3),
            1,
            TopicDiscoveryConfig(clusters=2, iterations=1),
        )
    )
    assert sorted(
        topic for _, topic in {(doc_id % 3, topic) for doc_id, topic, *_ in result}
    ) == [1, 2, 3]
