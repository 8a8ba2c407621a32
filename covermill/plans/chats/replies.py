"""Agent response times and daily service levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from covermill.functions.times import MINUTE, seconds_between
from covermill.operators.profiling import histogram_percentiles
from covermill.operators.temporal import match_next_response
from covermill.schemas import BY_AGENT, BY_CUSTOMER

# A customer message with no reply within this timeout counts as unanswered.
REPLY_TIMEOUT_SECONDS = 10 * MINUTE


def select_valid_turns(messages: DataFrame) -> DataFrame:
    """Select messages with a timestamp and a known speaker type, dropping the text. Supports streaming input."""
    valid = messages.filter(
        isnotnull("sent_at") & col("chat_type").isin(BY_CUSTOMER, BY_AGENT)
    )
    return valid.select(
        "message_id",
        "chat_id",
        "sent_at",
        (col("chat_type") == BY_AGENT).alias("from_agent"),
    )


def reply_waits(
    turns: DataFrame, timeout_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct customer turn with ``replied_at`` and ``wait_seconds``, both null if unanswered.

    The reply is the conversation's next agent turn with the same ``by`` values. One reply can match several turns.
    """
    matched = match_next_response(
        turns.distinct(),
        [*by, "chat_id"],
        "sent_at",
        col("from_agent"),
        timeout_seconds,
        "replied_at",
    )
    wait_seconds = seconds_between(col("sent_at"), col("replied_at")).cast("double")
    return matched.withColumn("wait_seconds", wait_seconds).drop("from_agent")


def compute_daily_service_levels(
    messages: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Compute daily customer message counts, the number answered within the timeout and wait time percentiles.

    Wait times are rounded up to whole seconds.
    """
    waits = reply_waits(select_valid_turns(messages), timeout_seconds)
    daily_waits = waits.selectExpr(
        "date(sent_at) AS chat_date", "ceil(wait_seconds) AS wait"
    )
    return histogram_percentiles(
        daily_waits.groupBy("chat_date", "wait").count(),
        ["chat_date"],
        "wait",
        "count",
        {"median_wait": 50, "p90_wait": 90},
        expr("sum(count) AS customer_messages"),
        expr("sum(if(wait IS NULL, 0, count)) AS answered"),
    )
