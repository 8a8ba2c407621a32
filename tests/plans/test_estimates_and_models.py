"""Test queries with no SQL equivalent against exact counts, written output and held-out labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from covermill.plans.chats import queries as chats
from covermill.plans.records import queries as records
from covermill.plans.sql_parts import MESSAGE_TOKENS
from covermill.sources.tables import read_table
from tests.helpers import assert_rows, rows, sample_tables, sql_rows


@pytest.fixture(params=["sample", "awkward"])
def tables(request, awkward_tables):
    return sample_tables("sf0.01") if request.param == "sample" else awkward_tables


def test_approx_customers_per_issuer_is_within_tolerance(spark, tables):
    sql = "SELECT issuerid, count(*), count(DISTINCT custnum) FROM insurance_records GROUP BY 1"
    exact = {
        issuer: counts
        for issuer, *counts in sql_rows(sql, tables)
        if issuer is not None
    }
    estimates = {
        issuer: counts
        for issuer, *counts in rows(records.approx_customers_per_issuer(spark, tables))
    }
    assert estimates == {
        issuer: [count, pytest.approx(distinct_count, rel=0.05, abs=2)]
        for issuer, (count, distinct_count) in exact.items()
    }


def test_approx_frequent_keywords_has_full_recall_and_bounded_error(spark, tables):
    exact = dict(
        sql_rows(
            f"WITH {MESSAGE_TOKENS} SELECT keyword, count(*) FROM keywords GROUP BY 1",
            tables,
        )
    )
    total = sum(exact.values())
    estimates = rows(chats.approx_frequent_keywords(spark, tables))
    assert {keyword for keyword, count in exact.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for keyword, estimate, reported_total in estimates:
        assert (
            exact[keyword] >= 0.001 * total
            and abs(estimate - exact[keyword]) <= 0.001 * total
        )
        assert reported_total == total


def test_review_sample_has_expected_size_per_state_and_is_uniform(spark, tables):
    sql = "SELECT record_id, statecode, networkname, networkurl FROM insurance_records"
    rows_by_state = defaultdict(list)
    for row in sorted(sql_rows(sql, tables)):
        rows_by_state[row[1]].append(row)
    sample = rows(records.state_review_sample(spark, tables))

    assert Counter(row[1] for row in set(sample)) == {
        state: min(20, len(group)) for state, group in rows_by_state.items()
    }
    assert all(row[4] == len(rows_by_state[row[1]]) for row in sample)
    percentile_ranks = [
        (rows_by_state[row[1]].index(row[:4]) + 0.5) / row[4] for row in sample
    ]
    assert mean(percentile_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )


def test_balanced_export_distributes_all_records_evenly_across_shards(
    spark, tables, output
):
    shard_sizes = Counter(
        shard for *_, shard in rows(records.balanced_export(spark, tables, output))
    )
    source_rows = rows(read_table(spark, tables, "insurance_records"))
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), len(source_rows) / 8), rel=0.1, abs=100
    )
    assert_rows(spark.read.parquet(output).drop("shard"), source_rows)


def test_partition_profile_detects_customer_key_skew(spark, tables):
    profile = records.record_partition_profile(spark, tables).groupBy("partition_key")
    total = read_table(spark, tables, "insurance_records").count()
    assert {count for _, count in rows(profile.sum("records"))} == {total}
    max_load = dict(rows(profile.max("load")))
    assert max_load["record_id"] < 1.3 < max_load["custnum"]


def _check_gain_over_majority_baseline(predictions, labels):
    """Validate predicted IDs, holdout flags and classes; return the holdout accuracy gain over the majority class."""
    train_counts = Counter(
        label for row_id, label in labels.items() if label is not None and row_id % 5
    )
    expected = [
        (row_id, label is not None)
        for row_id, label in labels.items()
        if label is None or row_id % 5 == 0
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert {predicted for *_, predicted in predictions} <= set(train_counts)
    majority_label = max(train_counts, key=train_counts.get)
    held_out = [
        (labels[row_id], predicted)
        for row_id, is_held_out, predicted in predictions
        if is_held_out
    ]
    return mean(
        (actual == predicted) - (actual == majority_label)
        for actual, predicted in held_out
    )


def test_market_coverage_model_beats_majority_baseline(spark, tables, awkward_tables):
    labels = dict(
        sql_rows("SELECT record_id, marketcoverage FROM insurance_records", tables)
    )
    gain = _check_gain_over_majority_baseline(
        rows(records.market_coverage_model(spark, tables)), labels
    )
    # Labels in the edge-case tables are random, so no accuracy gain is expected there.
    assert gain >= 0.1 or tables == awkward_tables


def test_speaker_type_model_beats_majority_baseline(spark, tables, awkward_tables):
    sql = "SELECT message_id, if(chat_type IN ('c', 'a'), chat_type, NULL) FROM chat_messages WHERE chat <> ''"
    gain = _check_gain_over_majority_baseline(
        rows(chats.speaker_type_model(spark, tables)), dict(sql_rows(sql, tables))
    )
    assert gain >= 0.15 or tables == awkward_tables


def test_each_chat_is_assigned_one_topic_with_overlapping_terms(spark, tables):
    sql = "SELECT chat_id, lower(coalesce(string_agg(chat, ' '), '')) FROM chat_messages GROUP BY 1"
    texts = dict(sql_rows(sql, tables))
    topic_rows = rows(chats.chat_topics(spark, tables))
    assert sorted(row[0] for row in topic_rows) == sorted(texts)

    assignments = [
        (chat_id, words.lower().split(" "))
        for chat_id, topic, words, _ in topic_rows
        if topic
    ]
    assert len({tuple(words) for _, words in assignments}) > 1
    assert (
        mean(
            any(word in texts[chat_id] for word in words)
            for chat_id, words in assignments
        )
        > 0.9
    )
