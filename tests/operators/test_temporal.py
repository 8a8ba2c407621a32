from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from covermill.operators import temporal
from tests.helpers import ARRIVAL_TIME, assert_rows, frame, largest_partition_share

EVENT_SCHEMA = "id int, key int, time timestamp_ntz, is_answer boolean"


def _timestamp_at(seconds):
    return ARRIVAL_TIME + timedelta(seconds=seconds)


def test_scd2_creates_new_version_when_value_reverts(spark):
    snapshots = frame(
        spark,
        "key int, day int, value string",
        zip([1] * 5, range(5), ["a", "a", None, None, "a"]),
    )
    versions = temporal.build_scd2_versions(snapshots, ["key"], "day", ["value"])
    assert_rows(versions, [(1, 1, "a", 0, 2), (1, 2, None, 2, 4), (1, 3, "a", 4, None)])


def test_as_of_join_uses_latest_snapshot_at_or_before_fact_time(spark, any_size):
    snapshots = frame(
        spark,
        "key int, since int, value string",
        [(1, 10, "old"), (1, 20, None), (None, 0, "none")],
    )
    facts = frame(
        spark,
        "key int, time int",
        [(1, 9), (1, 10), (1, 19), (1, 19), (1, 25), (2, 25), (None, 25)],
    )
    joined = temporal.as_of_join(facts, snapshots, ["key"], "time", "since")
    unmatched = [(1, 9, None, None), (2, 25, None, None), (None, 25, None, None)]
    assert_rows(
        joined,
        [
            *unmatched,
            (1, 10, 10, "old"),
            (1, 19, 10, "old"),
            (1, 19, 10, "old"),
            (1, 25, 20, None),
        ],
    )


def _make_skewed_history(spark):
    """Build a history where key 0 has a snapshot at every even time, changing value every second snapshot; other keys have one."""
    return spark.range(0, 12_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0L, id) AS key", "id AS since", "id DIV 4 AS value"
    )


def test_scd2_versions_of_hot_key_are_spread_across_partitions(
    spark, nothing_is_small, fixed_partitions
):
    versions = temporal.build_scd2_versions(
        _make_skewed_history(spark), ["key"], "since", ["value"]
    )
    hot_key_versions = [
        (0, value + 1, value, 4 * value, 4 * value + 4 if value < 2_999 else None)
        for value in range(3_000)
    ]
    assert_rows(
        versions,
        hot_key_versions
        + [(key, 1, key // 4, key, None) for key in range(1, 12_000, 2)],
    )
    assert largest_partition_share(versions.filter("key = 0 AND valid_to > 0")) < 0.45


@pytest.mark.parametrize("keys", [["key"], []])
def test_as_of_join_handles_long_history(
    spark, nothing_is_small, fixed_partitions, keys
):
    snapshots = (
        _make_skewed_history(spark)
        .filter("since IN (10, 20, 9000)")
        .select(*keys, "since")
    )
    facts = spark.range(12_000).selectExpr("0L AS key", "id AS time")
    joined = temporal.as_of_join(facts, snapshots, keys, "time", "since").select(
        "time", "since"
    )
    assert_rows(
        joined, enumerate([None] * 10 + [10] * 10 + [20] * 8_980 + [9_000] * 3_000)
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    seconds = [0, 0, 60, 120, 180.000001, 200, 1_000]
    events = frame(
        spark,
        "key int, time timestamp_ntz",
        [(1, _timestamp_at(second)) for second in seconds] + [(2, _timestamp_at(150))],
    )
    expected = [
        (1, 0, 120, 4),
        (1, 180.000001, 200, 2),
        (1, 1_000, 1_000, 1),
        (2, 150, 150, 1),
    ]
    sessions = temporal.sessionize(events, ["key"], "time", 60, events=F.count("*"))
    assert_rows(
        sessions,
        [
            (key, _timestamp_at(start), _timestamp_at(end), count)
            for key, start, end, count in expected
        ],
    )


def _generate_bursty_events(rng):
    """Generate background events for a few keys, plus an equally large one-minute burst for a single key."""
    background = [
        (rng.randrange(4), rng.randrange(0, 6_000, 10), rng.random() < 0.3)
        for _ in range(600)
    ]
    burst = [
        (0, rng.choice([30, rng.uniform(0, 59)]), rng.random() < 0.005)
        for _ in range(600)
    ]
    return [
        (event_id, key, _timestamp_at(second), is_answer)
        for event_id, (key, second, is_answer) in enumerate(background + burst)
    ]


def test_next_responses_match_brute_force(spark, any_size, fixed_partitions):
    events = _generate_bursty_events(Random(1))

    def find_next_response_time(key, request_time):
        delays = [
            time - request_time
            for _, event_key, time, is_answer in events
            if is_answer and event_key == key
        ]
        return min(
            (
                request_time + delay
                for delay in delays
                if timedelta() <= delay <= timedelta(seconds=60)
            ),
            default=None,
        )

    matched = temporal.match_next_response(
        frame(spark, EVENT_SCHEMA, events),
        ["key"],
        "time",
        col("is_answer"),
        60,
        "next",
    )
    assert_rows(
        matched,
        [
            (*event, find_next_response_time(*event[1:3]))
            for event in events
            if not event[3]
        ],
    )


def test_single_key_burst_is_spread_across_partitions(
    spark, nothing_is_small, fixed_partitions
):
    events = frame(spark, EVENT_SCHEMA, _generate_bursty_events(Random(1)))
    matched = temporal.match_next_response(
        events, ["key"], "time", col("is_answer"), 60, "next"
    )
    assert largest_partition_share(matched.filter("next IS NULL OR next >= time")) < 0.2
