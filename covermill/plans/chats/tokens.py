"""Tokenization of the chat archive. Empty tokens are kept, matching the streaming chat job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, inline

from covermill.formats import JSON_LINES
from covermill.functions.text import tokens
from covermill.operators.keywords import (
    explode_tokens,
    remove_stop_words,
    repeated_keywords,
    with_filtered_tokens,
)
from covermill.operators.ranking import add_row_numbers, sort_and_checkpoint
from covermill.sinks.files import replace_partitions
from covermill.sources.tables import read_folder


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``message_id``, ``chat`` and ``columns`` of messages with non-null text.

    Assumes that duplicates of a message are identical in every column.
    """
    return (
        messages.filter("chat IS NOT NULL")
        .select("message_id", "chat", *columns)
        .distinct()
    )


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Split each message's text into an array of tokens. Null text produces a null array."""
    return messages.select("message_id", "chat_id", tokens("chat").alias("chat_tokens"))


def ordered_tokens(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return all tokens except stop words, sorted and numbered by conversation, message and position.

    Sorting messages before exploding them shuffles a tenth as many rows. The range partitioning key
    includes the message ID, so a very large conversation is spread across many tasks.
    """
    filtered = with_filtered_tokens(
        deduplicate_messages(messages, "chat_id"), "chat", stop_words, "kept"
    ).drop("chat")
    exploded = sort_and_checkpoint(filtered, ["chat_id", "message_id"]).select(
        "chat_id", "message_id", inline("kept")
    )
    return add_row_numbers(exploded).selectExpr(
        "seq_num", "chat_id", "message_id", "token_no", "token AS chat_splits"
    )


def backfill_daily_keywords(
    messages: DataFrame, stop_words: DataFrame, path: str
) -> DataFrame:
    """Overwrite the JSON partition of repeated keywords for each day in ``messages``; return all rows at ``path``."""
    dated_messages = messages.filter("sent_at IS NOT NULL").selectExpr(
        "date(sent_at) AS chat_date", "chat"
    )
    token_counts = (
        explode_tokens(dated_messages, "chat", ["chat_date"])
        .groupBy("chat_date", "token")
        .count()
    )
    keywords = repeated_keywords(
        remove_stop_words(token_counts, stop_words), ["chat_date"]
    )
    partition_dates = dated_messages.agg(collect_set("chat_date")).first()[0]
    replace_partitions(
        keywords.hint("rebalance", "chat_date"),
        path,
        "chat_date",
        partition_dates,
        JSON_LINES,
    )
    return read_folder(messages.sparkSession, path, keywords.schema, JSON_LINES).select(
        *keywords.columns
    )
