"""Keyword statistics for the chat archive. A keyword is a token that is neither empty nor a stop word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    split,
    unix_date,
    xxhash64,
)

from covermill.functions.text import fold_word, words, words_across_lines
from covermill.operators.dedup import first_per_key
from covermill.operators.joins import lookup_join
from covermill.operators.keywords import (
    MIN_REPEATS,
    explode_keywords,
    remove_stop_words,
)
from covermill.operators.projection import compute_once
from covermill.operators.ranking import top_per_group
from covermill.operators.sketches import frequent_items
from covermill.plans.chats.tokens import deduplicate_messages
from covermill.schemas import BY_AGENT, BY_CUSTOMER
from covermill.workspace import materialize, materialize_with_metrics


def count_keywords_by_speaker(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count customer uses, agent uses and distinct conversations for each repeated keyword."""
    speaker_messages = messages.filter(col("chat_type").isin(BY_CUSTOMER, BY_AGENT))
    counts = (
        explode_keywords(speaker_messages, "chat", stop_words, ["chat_id", "chat_type"])
        .groupBy("keyword")
        .agg(
            expr(f"count_if(chat_type = '{BY_CUSTOMER}') AS customer_count"),
            count("*").alias("total"),
            count_distinct("chat_id").alias("conversations"),
        )
    )
    return counts.filter(col("total") >= MIN_REPEATS).selectExpr(
        "keyword",
        "customer_count",
        "total - customer_count AS agent_count",
        "customer_count / total AS customer_share",
        "conversations",
    )


def count_normalized_keywords(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count repeated keywords and their distinct ``spellings``, ignoring case and surrounding punctuation.

    Tokens are aggregated first, so each distinct spelling is normalized only once.
    """
    spelling_counts = (
        messages.select(explode(words_across_lines("chat")).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    keyword_counts = spelling_counts.groupBy(
        fold_word("spelling").alias("keyword")
    ).agg(F.sum("count").alias("occurance"), count("*").alias("spellings"))
    repeated = keyword_counts.filter(f"keyword <> '' AND occurance >= {MIN_REPEATS}")
    return remove_stop_words(
        repeated, stop_words.select(fold_word("stopword").alias("stopword")), "keyword"
    )


def find_transposition_typos(messages: DataFrame, min_ratio: int) -> DataFrame:
    """Find tokens that are one adjacent-letter transposition away from a word at least ``min_ratio`` times as frequent.

    Tokens of any length, case and script are included. Candidate typos are generated only for words with a
    sufficiently rare anagram, then matched with an equi-join, which avoids pairwise comparison.
    """
    counts = (
        messages.select(explode(words("chat")).alias("word")).groupBy("word").count()
    )
    counts = materialize(
        counts.withColumn("characters", xxhash64(sort_array(split("word", ""))))
    )
    min_anagram_counts = counts.groupBy("characters").agg(
        F.min("count").alias("rarest")
    )
    transposition_expr = (
        "overlay(word PLACING reverse(substring(word, place, 2)) FROM place) AS typo"
    )
    candidates = (
        counts.filter(f"count >= {min_ratio} AND length(word) > 1")
        .join(min_anagram_counts.hint("merge"), "characters")
        .filter(col("count") >= col("rarest") * min_ratio)
        .selectExpr("*", "explode(sequence(1, length(word) - 1)) AS place")
        .filter(expr("substring(word, place, 2)").rlike(r"\p{L}{2}"))
        .selectExpr(transposition_expr, "word", "count AS word_count")
        .filter("typo <> word")
    )
    best_corrections = first_per_key(candidates, ["typo"], [-col("word_count"), "word"])
    matches = counts.selectExpr("word AS typo", "count AS typo_count").join(
        best_corrections.hint("merge"), "typo"
    )
    return matches.filter(col("word_count") >= col("typo_count") * min_ratio)


def estimate_frequent_keywords(
    messages: DataFrame, stop_words: DataFrame, min_share: float
) -> DataFrame:
    """Return every keyword with at least ``min_share`` of all keyword occurrences, and none below half that share.

    Counts are estimates with an error of at most ``min_share / 8`` of the total. They come from a fixed-size
    sketch, so shuffle cost does not grow with the vocabulary.
    """
    keywords = explode_keywords(messages, "chat", stop_words)
    estimates = frequent_items(
        keywords, "keyword", min_share * 3 / 4, max_error=min_share / 8
    )
    return estimates.toDF("keyword", "occurance", "total_keywords")


def get_top_keywords_per_conversation(
    messages: DataFrame, stop_words: DataFrame, top_n: int
) -> DataFrame:
    """Return each conversation's ``top_n`` most frequent keywords, breaking ties by lowest conversation count."""
    counts = materialize(
        explode_keywords(messages, "chat", stop_words, ["chat_id"])
        .groupBy("chat_id", "keyword")
        .agg(count("*").alias("occurance"))
    )
    doc_freqs = counts.groupBy("keyword").agg(count("*").alias("conversations"))
    order_by = [desc("occurance"), "conversations", "keyword"]
    ranked = top_per_group(
        lookup_join(counts, doc_freqs, ["keyword"]), ["chat_id"], order_by, top_n
    )
    return ranked.select("chat_id", "seq_num", "keyword", "occurance", "conversations")


def find_trending_keywords(
    messages: DataFrame,
    stop_words: DataFrame,
    lookback_days: int,
    min_count: int,
    min_growth: int = 2,
) -> DataFrame:
    """Find keywords whose daily share is at least ``min_growth`` times their share over the prior ``lookback_days``.

    The window processes one row per keyword and day. Shares are compared exactly by cross-multiplication.
    """
    dated_messages = messages.filter("sent_at IS NOT NULL").selectExpr(
        "date(sent_at) AS chat_date", "chat"
    )
    counts = materialize(
        explode_keywords(dated_messages, "chat", stop_words, ["chat_date"])
        .groupBy("chat_date", "keyword")
        .agg(count("*").alias("occurance"))
    )
    totals = (
        counts.groupBy("chat_date")
        .agg(F.sum("occurance").alias("total"))
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS days_on")
        .groupBy(date_add("chat_date", "days_on").alias("chat_date"))
        .agg(
            expr("sum(if(days_on = 0, total, 0)) AS day_total"),
            expr("sum(if(days_on > 0, total, 0)) AS prior_total"),
        )
    )
    lookback_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("chat_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_prior_counts = counts.withColumn(
        "prior_occurance", coalesce(F.sum("occurance").over(lookback_window), lit(0))
    )
    growth_condition = (
        "CAST(occurance AS DECIMAL(19)) * prior_total >= "
        f"CAST(prior_occurance AS DECIMAL(19)) * day_total * {min_growth}"
    )
    return (
        lookup_join(
            with_prior_counts.filter(col("occurance") >= min_count),
            totals,
            ["chat_date"],
        )
        .filter(f"prior_total > 0 AND {growth_condition}")
        .select(
            "chat_date",
            "keyword",
            "occurance",
            "day_total",
            "prior_occurance",
            "prior_total",
        )
    )


def _count_words(messages: DataFrame) -> DataFrame:
    """Return ``occurance`` and ``messages`` counts per ``word``; the null word holds the total message count.

    Each message emits its distinct words followed by all its words, so one aggregation computes both counts.
    """
    tokenized = compute_once(deduplicate_messages(messages), words=words("chat"))
    tokenized = compute_once(
        tokenized, held=expr("array_append(array_distinct(words), NULL)")
    )
    exploded = tokenized.selectExpr(
        "posexplode(concat(held, words)) AS (place, word)", "size(held) AS held"
    )
    return exploded.groupBy("word").agg(
        expr("count_if(place >= held) AS occurance"),
        expr("count_if(place < held) AS messages"),
    )


def audit_stop_words(
    messages: DataFrame, stop_words: DataFrame, min_percent: int
) -> DataFrame:
    """Label stop words as used or unused, and other words in at least ``min_percent`` of messages as candidates."""
    counts, metrics = materialize_with_metrics(
        _count_words(messages), all_messages=F.max("messages")
    )
    is_common = col("messages") * 100 >= (metrics["all_messages"] or 0) * min_percent
    candidates = remove_stop_words(
        counts.filter(isnotnull("word") & is_common), stop_words, "word"
    )

    distinct_stop_words = stop_words.select("stopword").dropna().distinct().toDF("word")
    used_stop_words = lookup_join(counts, distinct_stop_words, ["word"], "left_semi")
    stop_word_counts = distinct_stop_words.join(used_stop_words, "word", "left").fillna(
        0
    )
    return stop_word_counts.selectExpr(
        "word", "if(occurance > 0, 'used', 'unused') AS status", "occurance", "messages"
    ).union(candidates.selectExpr("word", "'candidate'", "occurance", "messages"))
