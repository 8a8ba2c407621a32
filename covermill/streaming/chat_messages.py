"""Streaming jobs that process chat messages by event time (``sent_at``).

Messages may arrive days late and more than once; duplicates are identical in every column. All jobs partition
their state into event-time periods of ``period_seconds`` and reprocess only the periods a micro-batch affects.
The period length does not affect results. Short periods keep a live job's micro-batches cheap, while long ones
avoid creating many small files during a backfill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    pmod,
    when,
)

from covermill import filesystem
from covermill.functions.times import HOUR, MINUTE, add_seconds, period_start
from covermill.operators.keywords import MIN_REPEATS, explode_keywords
from covermill.operators.temporal import merge_spans, aggregate_time_spans
from covermill.plans.chats.replies import (
    REPLY_TIMEOUT_SECONDS,
    reply_waits,
    select_valid_turns,
)
from covermill.schemas import BY_CUSTOMER, CHAT_MESSAGE
from covermill.sinks.files import replace_folder, replace_partitions
from covermill.sources.lines import read_stop_words
from covermill.sources.tables import read_folder, read_if_exists, read_partitions
from covermill.streaming.job import PeriodJob, StreamJob
from covermill.streaming.logs import PeriodLog, repartition_by_period, list_periods

_SESSION_COUNTERS = ["messages", "customer_messages"]
_SESSION_SCHEMA = "chat_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, messages bigint, customer_messages bigint"


def _explode_periods_with_lookback(
    event_time: Column, lookback_seconds: Column | int, period_seconds: int
) -> Column:
    """Emit one row for the period of ``event_time`` and one for the previous period if the lookback reaches it."""
    periods = array(
        period_start(event_time, period_seconds),
        period_start(add_seconds(event_time, -lookback_seconds), period_seconds),
    )
    return explode(array_distinct(periods))


def _validate_span_fits_period(span_seconds: int, period_seconds: int) -> None:
    if not 0 < span_seconds <= period_seconds:
        raise ValueError(
            f"a period of {period_seconds} seconds cannot hold a span of {span_seconds}"
        )


def _append_new_messages(
    message_log: PeriodLog, batch: DataFrame, batch_id: int
) -> list[int]:
    """Append messages not seen in an earlier micro-batch and return their periods."""
    periods = batch.agg(collect_set("period")).first()[0]
    existing_ids = (
        message_log.read(periods)
        .filter(col("micro_batch") < batch_id)
        .select("message_id")
        .hint("merge")
    )
    return message_log.append(
        batch.dropDuplicates(["message_id"]).join(
            existing_ids, "message_id", "left_anti"
        ),
        batch_id,
    )


@dataclass(frozen=True)
class UniqueMessages(StreamJob):
    """Deduplicate messages by ID, regardless of how late or how often they are redelivered.

    A duplicate has the same event time as its original, so only the IDs stored in that period are checked.
    Messages without a timestamp are hashed by ID into ``undated_buckets`` negative periods. The output table
    is the only deduplication state.
    """

    period_seconds: int = HOUR
    undated_buckets: int = 1_024

    fixed_fields = ("period_seconds", "undated_buckets")

    @property
    def _messages(self) -> PeriodLog:
        return PeriodLog(self.spark, f"{self.folder}/messages", CHAT_MESSAGE.toDDL())

    def prepare(self, stream: DataFrame) -> DataFrame:
        period = period_start(col("sent_at"), self.period_seconds)
        return stream.withColumn(
            "period",
            coalesce(period, -1 - pmod(F.hash("message_id"), self.undated_buckets)),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        _append_new_messages(self._messages, batch, batch_id)

    def result(self) -> DataFrame:
        return self._messages.read().select(*CHAT_MESSAGE.fieldNames())


@dataclass(frozen=True)
class SlidingKeywords(PeriodJob):
    """Count repeated keywords in sliding windows of ``window_seconds`` that start every ``slide_seconds``.

    Keyword counts are pre-aggregated per slide interval, then summed into the overlapping windows.
    """

    stop_words: str
    window_seconds: int = HOUR
    slide_seconds: int = 15 * MINUTE
    period_seconds: int = HOUR

    fixed_fields = ("window_seconds", "slide_seconds", "period_seconds")
    log_schema = "slide_start timestamp_ntz, keyword string, count bigint"
    result_schema = "window_start timestamp_ntz, keyword string, occurance bigint"

    def __post_init__(self) -> None:
        _validate_span_fits_period(self.window_seconds, self.period_seconds)
        if self.window_seconds % self.slide_seconds:
            raise ValueError("a window must last a whole number of slides")

    def prepare(self, stream: DataFrame) -> DataFrame:
        slide = F.window("sent_at", f"{self.slide_seconds} seconds")
        return stream.filter("sent_at IS NOT NULL").select(
            slide["start"].alias("slide_start"), "chat"
        )

    def contribute(self, batch: DataFrame) -> DataFrame:
        keywords = explode_keywords(
            batch, "chat", read_stop_words(self.spark, self.stop_words), ["slide_start"]
        )
        overlap_seconds = self.window_seconds - self.slide_seconds
        counts = keywords.groupBy("slide_start", "keyword").count()
        return counts.withColumn(
            "period",
            _explode_periods_with_lookback(
                col("slide_start"), overlap_seconds, self.period_seconds
            ),
        )

    def summarize(self, contributions: DataFrame) -> DataFrame:
        window = F.window(
            "slide_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        return (
            contributions.groupBy(
                "period", window["start"].alias("window_start"), "keyword"
            )
            .agg(F.sum("count").alias("occurance"))
            .filter(
                period_start(col("window_start"), self.period_seconds) == col("period")
            )
            .filter(col("occurance") >= MIN_REPEATS)
        )


@dataclass(frozen=True)
class ChatSessions(StreamJob):
    """Group each conversation's messages into sessions that end after ``gap_seconds`` of inactivity.

    ``results`` stores whole sessions, partitioned by the period in which they end. New messages can only extend or
    merge sessions that end at most one gap before them, so a micro-batch reprocesses the periods from that point on.
    """

    gap_seconds: int = 30 * MINUTE
    period_seconds: int = HOUR

    fixed_fields = ("gap_seconds", "period_seconds")

    def prepare(self, stream: DataFrame) -> DataFrame:
        period = period_start(col("sent_at"), self.period_seconds).alias("period")
        return stream.filter("sent_at IS NOT NULL").select(
            period, "chat_id", "message_id", "sent_at", "chat_type"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        message_log = PeriodLog(
            self.spark, f"{self.folder}/messages", batch.drop("period").schema.toDDL()
        )
        if not (periods := _append_new_messages(message_log, batch, batch_id)):
            return
        results_path = f"{self.folder}/results"
        cutoff = periods[0] - self.gap_seconds - self.period_seconds
        affected_periods = [
            period
            for period in list_periods(self.spark, results_path)
            if period > cutoff
        ]

        # New counts are added to the stored counts. Stage the merged sessions first so a retry does not double-count.
        staging_path = f"{self.folder}/pending"
        marker_path = f"{self.folder}/pending_batch"
        if filesystem.read_metadata_file(self.spark, marker_path) != str(batch_id):
            new_messages = message_log.read(periods).filter(
                col("micro_batch") == batch_id
            )
            counters = dict(
                zip(
                    _SESSION_COUNTERS,
                    [count("*"), count_if(col("chat_type") == BY_CUSTOMER)],
                )
            )
            spans = aggregate_time_spans(
                new_messages, ["chat_id"], "sent_at", self.gap_seconds, **counters
            )
            existing_sessions = read_partitions(
                self.spark, results_path, _SESSION_SCHEMA, "period", affected_periods
            ).drop("period")
            merged_sessions = merge_spans(
                spans.unionByName(existing_sessions),
                ["chat_id"],
                self.gap_seconds,
                _SESSION_COUNTERS,
            )
            replace_folder(merged_sessions, staging_path)
            filesystem.write_metadata_file(self.spark, marker_path, str(batch_id))
        sessions = read_folder(self.spark, staging_path, _SESSION_SCHEMA)
        sessions_with_period = sessions.withColumn(
            "period", period_start(col("ended_at"), self.period_seconds)
        )
        replace_partitions(
            repartition_by_period(sessions_with_period),
            results_path,
            "period",
            affected_periods,
        )

    def result(self) -> DataFrame:
        return read_if_exists(
            self.spark, f"{self.folder}/results", _SESSION_SCHEMA
        ).drop("period")


@dataclass(frozen=True)
class ReplyWaits(PeriodJob):
    """Match each customer message to the next agent message sent within the ``patience_seconds`` timeout.

    A message is reported as unanswered until its reply arrives. Late-arriving replies are still matched.
    """

    patience_seconds: int = REPLY_TIMEOUT_SECONDS
    period_seconds: int = HOUR

    fixed_fields = ("patience_seconds", "period_seconds")
    log_schema = (
        "message_id bigint, chat_id bigint, sent_at timestamp_ntz, from_agent boolean"
    )
    result_schema = "message_id bigint, chat_id bigint, sent_at timestamp_ntz, replied_at timestamp_ntz, wait_seconds double"

    def __post_init__(self) -> None:
        _validate_span_fits_period(self.patience_seconds, self.period_seconds)

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookback_seconds = when(col("from_agent"), self.patience_seconds).otherwise(0)
        periods = _explode_periods_with_lookback(
            col("sent_at"), lookback_seconds, self.period_seconds
        )
        return select_valid_turns(stream).withColumn("period", periods)

    def summarize(self, contributions: DataFrame) -> DataFrame:
        return reply_waits(
            contributions.drop("micro_batch"), self.patience_seconds, by=["period"]
        )
