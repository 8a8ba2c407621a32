"""Named queries on the chat archive.

Each query reads its input from ``tables_dir``. Queries that write use ``output``, which defaults to a new
folder under the shared folder. Tokens come from splitting a message on single spaces, and a keyword is a
token that is neither empty nor a stop word. Messages are not deduplicated unless a query says otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from covermill.plans.chats import keyword_counts, keyword_links, models, replies, tokens
from covermill.sinks.catalog import replace_table
from covermill.sources.tables import read_table
from covermill.workspace import new_output_folder

log = logging.getLogger(__name__)


def _read_messages_and_stop_words(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "chat_messages"), read_table(
        spark, tables_dir, "stop_words"
    )


def chat_token_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each archived message on spaces into an array of tokens.

    One row per input row. Joining the tokens with spaces reproduces the original text.
    """
    return tokens.tokenize_messages(read_table(spark, tables_dir, "chat_messages"))


def chat_tokens_ordered(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    table: str = "archive_tokens",
) -> DataFrame:
    """Write all tokens except stop words to a catalog table, sorted by conversation.

    One row per token of each distinct message, numbered consecutively by conversation, message and position.
    """
    sorted_tokens = tokens.ordered_tokens(
        *_read_messages_and_stop_words(spark, tables_dir)
    )
    return replace_table(
        sorted_tokens, table, output or new_output_folder(spark, "archive_tokens")
    )


def chat_keyword_backfill(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each archived day's repeated keywords as JSON, using the streaming job's counting rules.

    One row per day and token that occurs more than once, excluding stop words but including the empty token.
    """
    return tokens.backfill_daily_keywords(
        *_read_messages_and_stop_words(spark, tables_dir),
        output or new_output_folder(spark, "daily_keywords"),
    )


def keywords_by_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare keyword counts between customers and agents.

    One row per repeated keyword, with its count per speaker type and the number of conversations containing it.
    """
    return keyword_counts.count_keywords_by_speaker(
        *_read_messages_and_stop_words(spark, tables_dir)
    )


def folded_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count keywords after normalizing case and stripping attached punctuation.

    One row per repeated normalized keyword, with its number of spelling variants. Stop words are normalized too.
    """
    return keyword_counts.count_normalized_keywords(
        *_read_messages_and_stop_words(spark, tables_dir)
    )


def keyword_typos(
    spark: SparkSession, tables_dir: str, min_ratio: int = 10
) -> DataFrame:
    """Find transposition typos that split a keyword's count or bypass the stop word filter.

    One row per typo, with its most frequent candidate correction and the counts of both.
    """
    return keyword_counts.find_transposition_typos(
        read_table(spark, tables_dir, "chat_messages"), min_ratio
    )


def approx_frequent_keywords(
    spark: SparkSession, tables_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent keywords (heavy hitters) using approximate counts in fixed memory.

    One row per keyword. Includes all with at least ``min_share`` of occurrences and none below half that share.
    """
    return keyword_counts.estimate_frequent_keywords(
        *_read_messages_and_stop_words(spark, tables_dir), min_share
    )


def conversation_top_keywords(
    spark: SparkSession, tables_dir: str, count: int = 3
) -> DataFrame:
    """Tag each conversation with its most frequent keywords.

    Up to ``count`` ranked rows per conversation. On a tie, the keyword in fewer conversations ranks first.
    """
    return keyword_counts.get_top_keywords_per_conversation(
        *_read_messages_and_stop_words(spark, tables_dir), count
    )


def trending_keywords(
    spark: SparkSession, tables_dir: str, days: int = 7, min_count: int = 5
) -> DataFrame:
    """Find keywords whose relative frequency on a day is at least twice that of the preceding days.

    One row per day and trending keyword with at least ``min_count`` occurrences, with the counts being compared.
    """
    return keyword_counts.find_trending_keywords(
        *_read_messages_and_stop_words(spark, tables_dir), days, min_count
    )


def stop_word_review(
    spark: SparkSession, tables_dir: str, min_percent: int = 5
) -> DataFrame:
    """Report which stop words occur and which frequent words are missing from the stop word list.

    One row per stop word, plus one per other word found in at least ``min_percent`` percent of distinct messages.
    """
    return keyword_counts.audit_stop_words(
        *_read_messages_and_stop_words(spark, tables_dir), min_percent
    )


def keyword_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count keyword bigrams that occur more than once.

    One row per ordered keyword pair separated only by spaces, with the number of conversations containing it.
    """
    return keyword_links.find_repeated_phrases(
        *_read_messages_and_stop_words(spark, tables_dir)
    )


def keyword_cooccurrence(
    spark: SparkSession, tables_dir: str, min_messages: int = 5
) -> DataFrame:
    """Find keyword pairs that co-occur in messages and compute their lift.

    One row per pair in at least ``min_messages`` distinct messages. A ``lift`` of 1 indicates independence.
    """
    return keyword_links.compute_cooccurrence(
        *_read_messages_and_stop_words(spark, tables_dir), min_messages
    )


def keyword_centrality(
    spark: SparkSession, tables_dir: str, iterations: int = 20
) -> DataFrame:
    """Score keywords by running PageRank on the keyword adjacency graph.

    One row per keyword that appears adjacent to another. The scores sum to 1.
    """
    return keyword_links.centrality(
        *_read_messages_and_stop_words(spark, tables_dir), iterations
    )


def reply_service_levels(
    spark: SparkSession,
    tables_dir: str,
    patience_seconds: int = replies.REPLY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Report how many customer messages agents answered within the timeout, and how quickly.

    One row per day, with the median and 90th percentile wait time in seconds for answered messages.
    """
    return replies.compute_daily_service_levels(
        read_table(spark, tables_dir, "chat_messages"), patience_seconds
    )


def speaker_type_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the speaker type (customer or agent) from the text of messages with a missing or invalid type.

    One row per imputed message, plus one per message in the holdout set. Holdout accuracy is logged.
    """
    result = models.impute_speaker_types(read_table(spark, tables_dir, "chat_messages"))
    log.info(
        "held-out accuracy: %s (commonest label: %s)",
        result.accuracy,
        result.baseline_accuracy,
    )
    return result.predictions.withColumnRenamed("predicted", "predicted_type")


def chat_topics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Discover conversation topics without predefined labels or a fixed number of topics.

    One row per conversation, with its topic, the topic's keywords and a fit score. Conversations that
    share no terms with any topic are assigned to topic 0.
    """
    return models.discover_conversation_topics(
        *_read_messages_and_stop_words(spark, tables_dir), seed
    )
