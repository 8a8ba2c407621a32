"""Named queries that run a streaming job over a stored table and return its final result.

Each query takes the directory of stored tables. Given the ``output`` of an earlier run, it resumes with the
table's new files; by default it starts a new run in the shared directory. Queries with ``instalments`` stop the
job after each chunk of the table and restart it from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from covermill.functions.times import DAY
from covermill.plans.extracts.feeds import get_archive_locations, read_feeds
from covermill.schemas import BY_CUSTOMER
from covermill.session import run_concurrently
from covermill.sources.tables import read_table, stream_table, table_path
from covermill.streaming.chat_batches import (
    BatchAudit,
    KeywordsPerBatch,
    KeywordsPerBatchAsSaved,
    LatestBatchKeywords,
)
from covermill.streaming.chat_lines import ChatIntake, ChatTokens, KeywordTotals
from covermill.streaming.chat_messages import (
    ChatSessions,
    ReplyWaits,
    SlidingKeywords,
    UniqueMessages,
)
from covermill.streaming.insurance import ExtractLoad, LiveAgeReport
from covermill.streaming.replay import replay
from covermill.workspace import new_output_folder


def chat_keywords_latest_batch(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    table: str = "latest_batch_tokens",
) -> DataFrame:
    """Run the live chat job and return the keywords published for the latest batch.

    One row per token, excluding stop words, that occurs more than once in the latest 50-second interval
    containing a valid line. That batch's tokens remain available in the catalog ``table``.
    """
    output_dir = output or new_output_folder(spark, "live_chat")
    job = LatestBatchKeywords(
        spark, output_dir, table_path(tables_dir, "stop_words"), table
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_lines"))


def chat_keywords_per_batch(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    speaker: str | None = None,
) -> DataFrame:
    """Count repeated keywords in each 50-second batch.

    One row per batch and keyword. Unlike the live job, this retains the results of every batch.
    """
    output_dir = output or new_output_folder(spark, "batch_keywords")
    job = KeywordsPerBatch(
        spark, output_dir, table_path(tables_dir, "stop_words"), speaker
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_lines"))


def stream_customer_keywords(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count repeated keywords in each batch, using customer lines only.

    One row per batch and keyword. Agent lines are excluded so canned responses do not dominate the counts.
    """
    return chat_keywords_per_batch(spark, tables_dir, output, speaker=BY_CUSTOMER)


def stream_stop_list_refresh(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count repeated keywords in each batch, using the latest stop word list saved before the batch ends.

    One row per batch and keyword. A batch that ends before the first version is saved has no stop words.
    """
    output_dir = output or new_output_folder(spark, "batch_keywords")
    job = KeywordsPerBatchAsSaved(
        spark, output_dir, table_path(tables_dir, "stop_word_versions")
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_lines"))


def stream_batch_audit(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count the files, lines, rejected lines and tokens in each chat batch.

    One row per 50-second interval in which any line arrived.
    """
    job = BatchAudit(
        spark,
        output or new_output_folder(spark, "batch_audit"),
        table_path(tables_dir, "stop_words"),
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_lines"))


def chat_keyword_totals_restart(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Count keywords over the whole chat stream, across job restarts.

    One row per keyword that occurs more than once overall, even if it never repeats within a batch.
    """
    job = KeywordTotals(
        spark,
        output or new_output_folder(spark, "keyword_totals"),
        table_path(tables_dir, "stop_words"),
    )
    return replay(job, tables_dir, "chat_lines", instalments)


def stream_chat_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest chat lines and return the malformed lines that were quarantined.

    One row per line with too few fields (``bad_arity``) or a non-integer ID (``bad_type``).
    """
    job = ChatIntake(spark, output or new_output_folder(spark, "chat_intake"))
    job.start(stream_table(spark, tables_dir, "chat_lines")).awaitTermination()
    return job.quarantine.read()


def stream_chat_tokens(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize the chat stream and remove stop words.

    One row per token, with its line ID and its position in that line before stop word removal.
    """
    job = ChatTokens(
        spark,
        output or new_output_folder(spark, "chat_tokens"),
        table_path(tables_dir, "stop_words"),
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_lines")).drop("file_name")


def stream_chat_dedup(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Deduplicate chat messages, including duplicates that arrive after a restart.

    One row per ``message_id``, with its values unchanged.
    """
    job = UniqueMessages(
        spark,
        output or new_output_folder(spark, "unique_messages"),
        period_seconds=DAY,
        undated_buckets=16,
    )
    return replay(job, tables_dir, "chat_messages", instalments)


def stream_sliding_keywords(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count repeated keywords in one-hour windows that slide every 15 minutes.

    One row per event-time window and keyword. A late message updates the windows it belongs to.
    """
    output_dir = output or new_output_folder(spark, "sliding_keywords")
    job = SlidingKeywords(
        spark, output_dir, table_path(tables_dir, "stop_words"), period_seconds=DAY
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_messages"))


def stream_chat_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each conversation, starting a new session after more than 30 minutes of inactivity.

    One row per session, including open sessions, with start and end times and distinct message counts.
    """
    job = ChatSessions(
        spark, output or new_output_folder(spark, "chat_sessions"), period_seconds=DAY
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_messages"))


def stream_reply_wait(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each customer message's wait time for an agent reply, with a 10-minute timeout.

    One row per timestamped customer message; the reply time and wait time are null for unanswered messages.
    """
    job = ReplyWaits(
        spark, output or new_output_folder(spark, "reply_waits"), period_seconds=DAY
    )
    return job.catch_up(stream_table(spark, tables_dir, "chat_messages"))


def stream_age_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the numbered age report from a stream of stored records.

    One row per state, protocol and profession, over all records read so far.
    """
    states = read_table(spark, tables_dir, "state_names")
    customers = read_table(spark, tables_dir, "policyholders")
    job = LiveAgeReport(
        spark, output or new_output_folder(spark, "live_age_report"), states, customers
    )
    return job.catch_up(stream_table(spark, tables_dir, "insurance_records"))


def extract_incremental_load(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Incrementally load both feeds into one table, processing each file exactly once.

    One row per feed, file and business date, with the number of records loaded.
    """
    output = output or new_output_folder(spark, "extract_load")
    feeds = read_feeds(spark, get_archive_locations(tables_dir))
    jobs = [
        ExtractLoad.into(spark, output, feed, lines) for feed, lines in feeds.items()
    ]
    run_concurrently(
        spark,
        *(
            partial(replay, job, tables_dir, f"extract{job.feed}_lines", instalments)
            for job in jobs
        ),
    )
    return (
        jobs[0]
        .result()
        .groupBy("feed", "file_name", "businessdate")
        .agg(count("*").alias("records"))
    )
