"""Keyword relationships in the chat archive: bigrams, co-occurrence and centrality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    sort_array,
)

from covermill.functions.text import words
from covermill.operators.associations import frequent_pairs
from covermill.operators.graph import weighted_pagerank
from covermill.operators.keywords import (
    MIN_REPEATS,
    remove_stop_words,
    with_filtered_tokens,
)
from covermill.operators.projection import compute_once


def _with_keywords(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add a ``words`` column containing each message's keywords in order."""
    tokenized = with_filtered_tokens(messages, "chat", stop_words, "kept")
    return compute_once(tokenized, words=array_remove("kept.token", ""))


def _explode_bigrams(
    messages: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive elements in each message's ``words``."""
    exploded = messages.selectExpr(
        *passthrough_columns, "words", "posexplode(words) AS (place, first_word)"
    )
    return exploded.filter("place + 1 < size(words)").selectExpr(
        *passthrough_columns, "first_word", "get(words, place + 1) AS second_word"
    )


def find_repeated_phrases(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return keyword bigrams that occur more than once. Keywords separated by a stop word do not form a bigram."""
    bigrams = _explode_bigrams(compute_once(messages, words=words("chat")), ["chat_id"])
    for column in ("first_word", "second_word"):
        bigrams = remove_stop_words(bigrams, stop_words, column)
    phrase_counts = bigrams.groupBy("first_word", "second_word").agg(
        count("*").alias("occurance"), count_distinct("chat_id").alias("conversations")
    )
    return phrase_counts.filter(col("occurance") >= MIN_REPEATS)


def compute_cooccurrence(
    messages: DataFrame, stop_words: DataFrame, min_messages: int
) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_messages`` messages, with their lift.

    Messages with the same keyword set, such as canned replies, are processed once as a single weighted basket.
    """
    baskets = (
        _with_keywords(messages.select("message_id", "chat"), stop_words)
        .filter("size(words) > 0")
        .groupBy(sort_array(array_distinct("words")).alias("items"))
        .agg(count_distinct("message_id").alias("weight"))
    )
    return frequent_pairs(baskets, min_messages).toDF(
        "keyword_a", "keyword_b", "messages", "lift"
    )


def centrality(
    messages: DataFrame, stop_words: DataFrame, iterations: int
) -> DataFrame:
    """Compute keyword PageRank, with edges between keywords that are adjacent after stop word removal."""
    edges = _explode_bigrams(_with_keywords(messages.select("chat"), stop_words))
    return weighted_pagerank(edges, iterations).withColumnRenamed("node", "keyword")
