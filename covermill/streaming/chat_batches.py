"""Streaming jobs that report on incoming chat files per batch.

A batch is a tumbling window of arrival time, not a Spark micro-batch. After downtime, one micro-batch
spans many windows, and a late file belongs to a window that has already been reported. Keying by
arrival time gives the same results in all these cases.

``stop_words`` is the location of the stop word list, which is reloaded for each micro-batch. ``speaker``
filters the lines to one chat type.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    posexplode_outer,
    when,
)

from covermill import filesystem
from covermill.formats import JSON_LINES
from covermill.functions.text import tokens
from covermill.functions.times import from_epoch_seconds, period_start
from covermill.operators.joins import lookup_join
from covermill.operators.keywords import (
    explode_tokens,
    flag_stop_words,
    remove_stop_words,
    repeated_keywords,
)
from covermill.operators.temporal import as_of_join
from covermill.schemas import STOP_WORD_VERSION
from covermill.session import run_concurrently
from covermill.sinks.catalog import replace_table
from covermill.sinks.files import replace_folder
from covermill.sources.lines import read_stop_words, with_line_ids
from covermill.sources.tables import read_folder, read_if_exists
from covermill.streaming.chat_lines import (
    KEYWORD_SCHEMA,
    ChatQuarantine,
    parse_chat_lines,
)
from covermill.streaming.job import PeriodJob, StreamJob
from covermill.streaming.logs import PeriodLog, repartition_by_period, list_periods
from covermill.workspace import scratch_folder

BATCH_SECONDS = 50

_TOKEN_SCHEMA = "chat_id int, chat_splits string"
_AUDIT_COUNTERS = ["line_count", "rejected_lines", "tokens", "stopped_tokens"]
_AUDIT_COLUMNS = ", ".join(f"{name} bigint" for name in _AUDIT_COUNTERS)


def _parse_into_batches(lines_df: DataFrame, seconds: int) -> DataFrame:
    return parse_chat_lines(lines_df).withColumn(
        "period", period_start(col("arrived_at"), seconds)
    )


def _is_valid_for_speaker(speaker: str | None) -> Column:
    return (
        isnull("reason")
        if speaker is None
        else isnull("reason") & (col("chat_type") == speaker)
    )


def _with_batch_start(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_start", from_epoch_seconds(col("period")))


@dataclass(frozen=True)
class LatestBatchKeywords(StreamJob):
    """Live chat job that publishes the tokens and repeated keywords of each new batch in order.

    Tokens overwrite the catalog ``table`` and keywords overwrite the JSON directory ``keywords``. Windows
    with no valid lines and late files from earlier windows leave both outputs unchanged. Malformed
    lines go to the :attr:`quarantine`. Unattended runs can disable ``every_batch`` to publish only
    the latest batch of a backlog.
    """

    stop_words: str
    table: str
    speaker: str | None = None
    batch_seconds: int = BATCH_SECONDS
    every_batch: bool = True

    fixed_fields = ("speaker", "batch_seconds")

    @property
    def quarantine(self) -> ChatQuarantine:
        return ChatQuarantine(self.spark, self.folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = _parse_into_batches(with_line_ids(batch_df), self.batch_seconds)
        is_eligible = _is_valid_for_speaker(self.speaker)
        # The latest batch may span several micro-batches, so retain its lines until a newer batch starts.
        latest_batch_log = PeriodLog(
            self.spark, f"{self.folder}/newest_batch", "chat_id int, chat string"
        )
        published_period = max(latest_batch_log.periods(), default=None)
        if published_period is not None:
            is_eligible &= col("period") >= published_period
        observation = Observation()
        eligible_period = when(is_eligible, col("period"))
        self.quarantine.add(
            parsed_df.observe(
                observation,
                F.min(eligible_period).alias("oldest"),
                F.max(eligible_period).alias("newest"),
            ),
            batch_id,
        )
        if (latest_period := observation.get["newest"]) is None:
            return

        first_period = observation.get["oldest"] if self.every_batch else latest_period
        chats_df = parsed_df.filter(
            is_eligible & (col("period") >= first_period)
        ).select("period", "chat_id", "chat")
        buffered_df = (
            latest_batch_log.read([first_period])
            .filter(col("micro_batch") < batch_id)
            .drop("micro_batch")
        )
        self._publish_in_order(chats_df.unionByName(buffered_df))
        (
            latest_batch_log.append
            if latest_period == published_period
            else latest_batch_log.start_over
        )(chats_df.filter(col("period") == latest_period), batch_id)

    def _publish_in_order(self, chats: DataFrame) -> None:
        """Stage tokens and keywords for all batches at once, then publish each batch by copying its two outputs."""
        staging_dir = scratch_folder(self.spark).location
        stop_words_df = read_stop_words(self.spark, self.stop_words)
        flagged_df = flag_stop_words(
            explode_tokens(repartition_by_period(chats), "chat", ["period", "chat_id"]),
            stop_words_df,
        )
        # Null out stop words and drop them later, so a batch containing only stop words is still published.
        masked_df = flagged_df.selectExpr(
            "period", "chat_id", "if(is_stop_word, NULL, token) AS chat_splits"
        )
        masked_df.write.parquet(f"{staging_dir}/tokens", partitionBy="period")
        tokens_df = read_folder(
            self.spark, f"{staging_dir}/tokens", f"{_TOKEN_SCHEMA}, period bigint"
        ).dropna()
        keywords_df = repeated_keywords(
            tokens_df.selectExpr("period", "chat_splits AS token", "1L AS count"),
            ["period"],
        )
        repartition_by_period(keywords_df).write.parquet(
            f"{staging_dir}/keywords", partitionBy="period"
        )

        for period in list_periods(self.spark, f"{staging_dir}/tokens"):
            batch_tokens_df = read_folder(
                self.spark, f"{staging_dir}/tokens/period={period}", _TOKEN_SCHEMA
            ).dropna()
            batch_keywords_df = read_if_exists(
                self.spark, f"{staging_dir}/keywords/period={period}", KEYWORD_SCHEMA
            )
            run_concurrently(
                self.spark,
                partial(
                    replace_table, batch_tokens_df, self.table, f"{self.folder}/tokens"
                ),
                partial(
                    replace_folder,
                    batch_keywords_df,
                    f"{self.folder}/keywords",
                    JSON_LINES,
                ),
            )

    def publish_if_absent(self) -> None:
        """Publish an empty table if no valid line has arrived yet, for consumers that expect the table to exist."""
        if not filesystem.exists(self.spark, f"{self.folder}/tokens"):
            replace_table(self.tokens(), self.table, f"{self.folder}/tokens")

    def tokens(self) -> DataFrame:
        """Read the published tokens from the table's files."""
        return read_if_exists(self.spark, f"{self.folder}/tokens", _TOKEN_SCHEMA)

    def result(self) -> DataFrame:
        return read_if_exists(
            self.spark, f"{self.folder}/keywords", KEYWORD_SCHEMA, JSON_LINES
        )


@dataclass(frozen=True)
class KeywordsPerBatch(PeriodJob):
    """Store the repeated keywords of every batch, with one partition per batch."""

    stop_words: str
    speaker: str | None = None
    batch_seconds: int = BATCH_SECONDS

    fixed_fields = ("speaker", "batch_seconds")
    log_schema = "token string, count bigint"
    result_schema = f"batch_start timestamp_ntz, {KEYWORD_SCHEMA}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            _parse_into_batches(stream_df, self.batch_seconds)
            .filter(_is_valid_for_speaker(self.speaker))
            .select("period", "chat")
        )

    def contribute(self, batch_df: DataFrame) -> DataFrame:
        return (
            explode_tokens(batch_df, "chat", ["period"])
            .groupBy("period", "token")
            .count()
        )

    def summarize(self, partial_counts_df: DataFrame) -> DataFrame:
        return _with_batch_start(
            repeated_keywords(self.without_stop_words(partial_counts_df), ["period"])
        )

    def without_stop_words(self, counts_df: DataFrame) -> DataFrame:
        """Remove each batch's stop words from the counts per ``period`` and ``token``."""
        return remove_stop_words(
            counts_df, read_stop_words(self.spark, self.stop_words)
        )


@dataclass(frozen=True)
class KeywordsPerBatchAsSaved(KeywordsPerBatch):
    """Like :class:`KeywordsPerBatch`, but ``stop_words`` is a Parquet table with every version of the list.

    Each batch uses the latest version saved before its window ended. An edit therefore takes effect with
    the next batch and never changes an earlier one, even when the job is catching up after downtime.
    """

    def without_stop_words(self, counts_df: DataFrame) -> DataFrame:
        versions_df = read_folder(self.spark, self.stop_words, STOP_WORD_VERSION)
        version_period = period_start(col("saved_at"), self.batch_seconds).alias(
            "saved_in"
        )
        latest_versions_df = versions_df.groupBy(version_period).agg(
            F.max("saved_at").alias("saved_at")
        )
        versioned_counts_df = as_of_join(
            counts_df, latest_versions_df, [], "period", "saved_in"
        )
        stop_words_df = versions_df.selectExpr("saved_at", "stopword AS token")
        return lookup_join(
            versioned_counts_df, stop_words_df, ["saved_at", "token"], "left_anti"
        )


@dataclass(frozen=True)
class BatchAudit(PeriodJob):
    """Record per-batch counts of files, lines, rejected lines, tokens and removed stop words."""

    stop_words: str
    batch_seconds: int = BATCH_SECONDS

    fixed_fields = ("batch_seconds",)
    log_schema = f"file_name string, {_AUDIT_COLUMNS}"
    result_schema = f"batch_start timestamp_ntz, file_count bigint, {_AUDIT_COLUMNS}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = _parse_into_batches(stream_df, self.batch_seconds)
        return parsed_df.selectExpr(
            "period", "file_name", "if(reason IS NULL, chat, NULL) AS chat"
        )

    def contribute(self, batch_df: DataFrame) -> DataFrame:
        # A valid line has at least one token; a rejected line produces a single row with a null token.
        tokens_df = batch_df.select(
            "period",
            "file_name",
            posexplode_outer(tokens("chat")).alias("place", "token"),
        )
        flagged_df = flag_stop_words(
            tokens_df, read_stop_words(self.spark, self.stop_words)
        )
        return flagged_df.groupBy("period", "file_name").agg(
            expr("count_if(place IS NULL OR place = 0) AS line_count"),
            expr("count_if(place IS NULL) AS rejected_lines"),
            expr("count(token) AS tokens"),
            expr("count_if(is_stop_word) AS stopped_tokens"),
        )

    def summarize(self, partial_counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _AUDIT_COUNTERS]
        file_count = count_distinct("file_name").alias("file_count")
        return _with_batch_start(
            partial_counts_df.groupBy("period").agg(file_count, *sum_exprs)
        )
