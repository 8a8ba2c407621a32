"""Streaming jobs on incoming chat files that are independent of batch boundaries.

A chat line has the format ``id~text~type``. All jobs here take a stream of lines (see ``stream_lines``), and
``stop_words`` is the location of the stop word list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from covermill.operators.keywords import (
    explode_tokens,
    remove_stop_words,
    repeated_keywords,
)
from covermill.operators.validation import (
    LineFormat,
    accepted,
    rejected,
    validate_lines,
)
from covermill.schemas import CHAT_LINE
from covermill.session import run_concurrently
from covermill.sinks.files import replace_folder
from covermill.sources.lines import read_stop_words, with_line_ids
from covermill.sources.tables import read_if_exists
from covermill.streaming.job import StreamJob
from covermill.streaming.logs import BatchLog

CHAT_FORMAT = LineFormat(
    CHAT_LINE, separator="~", allow_extra_fields=True, keep_trailing_empty=False
)

KEYWORD_SCHEMA = "chatkeywords string, occurance bigint"


def parse_chat_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``chat_id``, ``chat`` and ``chat_type``, with a rejection ``reason`` if it is malformed.

    Trailing empty fields are dropped, so a line with an empty type has too few fields. Extra fields are ignored.
    """
    return validate_lines(lines_df, CHAT_FORMAT)


class ChatQuarantine:
    """A quarantine table of malformed lines and their rejection reasons, stored under the job's directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        schema = "line_id bigint, file_name string, raw_line string, reason string"
        self._log = BatchLog(spark, f"{job_dir}/quarantine", schema)

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Quarantine the malformed lines in a parsed micro-batch."""
        self._log.append(
            rejected(parsed_df).select("line_id", "file_name", "raw_line", "reason"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all quarantined lines."""
        return self._log.read()


@dataclass(frozen=True)
class ChatIntake(StreamJob):
    """Append valid lines to a typed table and quarantine malformed ones, so they do not fail the batch."""

    @property
    def quarantine(self) -> ChatQuarantine:
        return ChatQuarantine(self.spark, self.folder)

    @property
    def _chats(self) -> BatchLog:
        schema = f"line_id bigint, file_name string, arrived_at timestamp_ntz, {CHAT_LINE.toDDL()}"
        return BatchLog(self.spark, f"{self.folder}/chats", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_chat_lines(with_line_ids(batch_df))
        chats_df = accepted(parsed_df).select(
            "line_id", "file_name", "arrived_at", *CHAT_LINE.fieldNames()
        )
        run_concurrently(
            self.spark,
            lambda: self._chats.append(chats_df, batch_id),
            lambda: self.quarantine.add(parsed_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._chats.read()


@dataclass(frozen=True)
class ChatTokens(StreamJob):
    """Maintain an append-only table of tokens, excluding those that were stop words at ingestion time."""

    stop_words: str

    @property
    def _tokens(self) -> BatchLog:
        schema = "file_name string, line_id bigint, token_no int, chat_id int, chat_splits string"
        return BatchLog(self.spark, f"{self.folder}/tokens", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = accepted(parse_chat_lines(with_line_ids(batch_df)))
        tokens_df = explode_tokens(
            valid_df, "chat", ["file_name", "line_id", "chat_id"]
        )
        filtered_df = remove_stop_words(
            tokens_df, read_stop_words(self.spark, self.stop_words)
        )
        self._tokens.append(
            filtered_df.withColumnRenamed("token", "chat_splits"), batch_id
        )

    def result(self) -> DataFrame:
        return self._tokens.read()


@dataclass(frozen=True)
class KeywordTotals(StreamJob):
    """Count keywords over the whole stream and publish the repeated ones after each micro-batch.

    Counts are held off-heap in Spark's checkpointed state store, one entry per distinct token, distributed across
    the shuffle partitions. Stop words are counted too and filtered out only when publishing, so an edit to the
    list applies retroactively from the next micro-batch on.
    """

    stop_words: str

    output_mode = "complete"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tokens_df = explode_tokens(accepted(parse_chat_lines(stream_df)), "chat")
        return repeated_keywords(tokens_df.selectExpr("token", "1L AS count"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stop_words_df = (
            read_stop_words(self.spark, self.stop_words).distinct().toDF("chatkeywords")
        )
        replace_folder(
            batch_df.join(stop_words_df, "chatkeywords", "left_anti"),
            f"{self.folder}/totals",
        )

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.folder}/totals", KEYWORD_SCHEMA)
