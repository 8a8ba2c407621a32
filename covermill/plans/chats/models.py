"""Models trained on the chat archive: speaker classification and topic discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode_outer, expr, when

from covermill.functions.text import lowercase_words
from covermill.operators.classification import LabelImputationResult, impute_labels
from covermill.operators.keywords import flag_stop_words
from covermill.operators.topics import discover_topics
from covermill.plans.chats.tokens import deduplicate_messages
from covermill.schemas import BY_AGENT, BY_CUSTOMER


def impute_speaker_types(messages: DataFrame) -> LabelImputationResult:
    """Train a classifier to impute the speaker type (customer or agent) from message text alone.

    Features are unigrams and bigrams. Stop words are kept because "my" and "your" are
    among the strongest predictors.
    """
    speaker = col("chat_type")
    labelled = messages.filter("chat <> ''").withColumn(
        "label", when(speaker.isin(BY_CUSTOMER, BY_AGENT), speaker)
    )
    examples = (
        deduplicate_messages(labelled, "label")
        .withColumn("words", lowercase_words("chat"))
        .drop("chat")
    )
    bigrams = expr(
        "transform(words, (word, place) -> concat(coalesce(get(words, place - 1), ''), ' ', word))"
    )
    return impute_labels(
        examples, "message_id", concat("words", bigrams), default=BY_CUSTOMER
    )


def discover_conversation_topics(
    messages: DataFrame, stop_words: DataFrame, seed: int
) -> DataFrame:
    """Assign a topic to each conversation based on its terms, ignoring case, numbers and single letters."""
    deduplicated = deduplicate_messages(messages.fillna({"chat": ""}), "chat_id")
    terms = deduplicated.select(
        "chat_id", explode_outer(lowercase_words("chat")).alias("term")
    )
    flagged = flag_stop_words(
        terms, stop_words.selectExpr("lower(trim(stopword)) AS stopword"), "term"
    )
    occurrences = flagged.selectExpr(
        "chat_id", "if(NOT is_stop_word AND length(term) > 1, term, NULL)"
    )
    return discover_topics(occurrences, seed).withColumnRenamed("document", "chat_id")
