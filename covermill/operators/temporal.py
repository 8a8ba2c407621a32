"""Temporal operators: SCD Type 2 versioning, as-of joins, sessionization and next-event matching.

Each operator pre-aggregates a key's rows or splits them into short time buckets before applying a window.
If a key is still too large for one task, it falls back to a range-partitioned sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from covermill.functions.times import period_start, seconds_between
from covermill.operators.joins import lookup_join
from covermill.operators.ranking import (
    Order,
    add_group_row_numbers,
    sort_and_checkpoint,
)
from covermill.operators.skew import HotKeys
from covermill.session import get_shuffle_partitions
from covermill.sizing import is_small, materialize_unless_small
from covermill.workspace import materialize

# Window partitions up to this size are safe, regardless of their share of the table.
_MAX_SAFE_WINDOW_ROWS = 5_000


def _previous_non_null(value_col: str, keys: Sequence[str], order_by: Order) -> Column:
    """Return the last non-null ``value_col`` among the preceding rows with the same key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value_col, ignorenulls=True).over(preceding_window)


def _with_previous_non_null_by_range(
    df: DataFrame, output_col: str, value_col: str, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a skew-safe equivalent of :func:`_previous_non_null` as ``output_col``.

    Rows are sorted into evenly sized range partitions, and each key's last value is carried over from earlier ranges.
    """
    sorted_df = sort_and_checkpoint(
        df, [*keys, *order_by, F.hash(*df.columns)]
    ).withColumn("_range", spark_partition_id())
    sorted_df = sorted_df.withColumn("_place", monotonically_increasing_id())
    carryover = (
        sorted_df.groupBy(*keys, "_range")
        .agg(
            max_by(value_col, when(isnotnull(value_col), col("_place"))).alias("_last")
        )
        .select(
            *keys,
            "_range",
            _previous_non_null("_last", keys, ["_range"]).alias("_handed"),
        )
        .filter("_handed IS NOT NULL")
    )
    joined = lookup_join(sorted_df, carryover, [*keys, "_range"], "left")
    # Partition by range ID; the window's hash partitioning would put several ranges in one task.
    joined = joined.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
    previous_in_range = _previous_non_null(value_col, [*keys, "_range"], ["_place"])
    return joined.select(
        *df.columns, coalesce(previous_in_range, "_handed").alias(output_col)
    )


def _exceeds_window_row_limit(
    df: DataFrame, keys: Sequence[str], timestamps: DataFrame
) -> bool:
    """Check whether any key is too large for a window, given at most one row per key and row of ``timestamps``.

    Timestamps are counted first: that is much cheaper than hot key detection and usually rules out skew.
    """
    if is_small(df) or timestamps.count() <= _MAX_SAFE_WINDOW_ROWS:
        return False
    return not keys or bool(HotKeys.find(df, keys))


def build_scd2_versions(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions of ``tracked_cols`` from snapshots that are unique per key and ``time_col``.

    Returns the keys, a 1-based ``version_no``, the tracked columns, ``valid_from`` and ``valid_to``,
    which is null for the current version.
    """
    states = snapshots.select(
        *keys, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("state")
    )
    has_changed = "state IS DISTINCT FROM previous"
    if _exceeds_window_row_limit(states, keys, snapshots.select(time_col).distinct()):
        changes = materialize(
            _with_previous_non_null_by_range(
                states, "previous", "state", keys, ["valid_from"]
            ).filter(has_changed)
        )
        numbered = add_group_row_numbers(changes, keys, ["valid_from"], "version_no")
        versions = _with_previous_non_null_by_range(
            numbered, "valid_to", "valid_from", keys, [desc("valid_from")]
        )
    else:
        window = Window.partitionBy(*keys).orderBy("valid_from")
        changes = states.withColumn("previous", lag("state").over(window)).filter(
            has_changed
        )
        numbered = changes.withColumn("version_no", row_number().over(window))
        versions = numbered.withColumn("valid_to", lead("valid_from").over(window))
    return versions.select(
        *keys, col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def as_of_join(
    facts: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    snapshot_time_col: str,
) -> DataFrame:
    """Left join each fact to the latest snapshot for its key at or before the fact's timestamp.

    ``snapshots`` must be unique per key and timestamp. The lookup runs once per distinct key and fact
    timestamp, regardless of how many facts share them.
    """
    facts = materialize_unless_small(facts)
    value_cols = [name for name in snapshots.columns if name not in keys]
    snapshot_rows = snapshots.select(
        *keys,
        col(snapshot_time_col).alias(fact_time_col),
        struct(*value_cols).alias("_snapshot"),
    )
    lookup_keys = facts.select(*keys, fact_time_col).dropna().distinct()
    timeline = snapshot_rows.unionByName(
        lookup_keys, allowMissingColumns=True
    ).withColumn("_asked", isnull("_snapshot"))

    fill_args = "_snapshot", keys, [fact_time_col, "_asked"]
    timestamps = (
        snapshot_rows.select(fact_time_col)
        .distinct()
        .union(facts.select(fact_time_col).distinct())
    )
    if _exceeds_window_row_limit(timeline, keys, timestamps):
        timeline = _with_previous_non_null_by_range(timeline, "_latest", *fill_args)
    else:
        timeline = timeline.withColumn("_latest", _previous_non_null(*fill_args))
    matches = timeline.filter("_asked AND _latest IS NOT NULL").select(
        *keys, fact_time_col, "_latest.*"
    )
    return lookup_join(facts, matches, [*keys, fact_time_col], "left")


def match_next_response(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_response: Column,
    max_delay: int,
    output_col: str,
) -> DataFrame:
    """Return the non-response events, with the timestamp of the next response for their key as ``output_col``.

    A response matches if it occurs at the same time or up to ``max_delay`` seconds later. Keys and timestamps
    must be non-null. Instead of a self-join, events are bucketed by ``max_delay`` and each response is replicated
    into the previous bucket. This distributes a hot key unless its events are concentrated in one bucket.
    """
    bucket = period_start(col(time_col), max_delay)
    flagged = events.withColumn("_answered_at", when(is_response, col(time_col)))
    latest_first = [desc(time_col), desc("_answered_at")]
    if not is_small(events) and HotKeys.find(
        events.withColumn("_period", bucket), [*keys, "_period"]
    ):
        matched = _with_previous_non_null_by_range(
            flagged, "_next", "_answered_at", keys, latest_first
        )
    else:
        target_buckets = when(is_response, array(bucket, bucket - max_delay)).otherwise(
            array(bucket)
        )
        bucketed = flagged.withColumn("_period", explode(target_buckets))
        matched = bucketed.withColumn(
            "_next",
            _previous_non_null("_answered_at", [*keys, "_period"], latest_first),
        )
    is_within_delay = seconds_between(col(time_col), col("_next")) <= max_delay
    return matched.filter("_answered_at IS NULL").select(
        *events.columns, when(is_within_delay, col("_next")).alias(output_col)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, counter_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (``started_at``, ``ended_at``) that are at most ``gap_seconds`` apart.

    The ``counter_cols`` of merged spans are summed.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_after_gap", seconds_between(previous_max_end, col("started_at")) > gap_seconds
    )
    numbered = flagged.withColumn("_span", count_if("_after_gap").over(window))
    return (
        numbered.groupBy(*keys, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counter_cols),
        )
        .drop("_span")
    )


def aggregate_time_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    /,
    **counters: Column,
) -> DataFrame:
    """Aggregate events into one span per key and ``gap_seconds`` bucket, since they always share a session."""
    spans = events.groupBy(
        *keys, period_start(col(time_col), gap_seconds).alias("_period")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(aggregate.alias(name) for name, aggregate in counters.items()),
    )
    return spans.drop("_period")


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    /,
    **counters: Column,
) -> DataFrame:
    """Group each key's events into sessions that end after more than ``gap_seconds`` of inactivity.

    Returns the keys, ``started_at``, ``ended_at`` and the ``counters``, which must be additive aggregates.
    Events are pre-aggregated, so the window processes only one row per key and time bucket.
    """
    return merge_spans(
        aggregate_time_spans(events, keys, time_col, gap_seconds, **counters),
        keys,
        gap_seconds,
        list(counters),
    )
