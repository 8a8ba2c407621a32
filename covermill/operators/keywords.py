"""Tokenization, stop word filtering and keyword counts. Matching is exact, including case and punctuation.

A stop word list is a DataFrame with the column ``stopword``. Duplicate and null entries are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from covermill.functions.text import tokens
from covermill.operators.joins import lookup_join
from covermill.operators.projection import compute_once

# Minimum number of occurrences for a keyword to count as repeated.
MIN_REPEATS = 2

# Stop word lists up to this length may be inlined into an expression.
MAX_INLINE_STOP_WORDS = 2_000


def explode_tokens(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``token``, including empty tokens, with its 1-based ``token_no``."""
    exploded = df.select(*keep_cols, posexplode(tokens(text_col)))
    return exploded.selectExpr(*keep_cols, "pos + 1 AS token_no", "col AS token")


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, column: str = "token"
) -> DataFrame:
    """Drop rows where ``column`` is a stop word."""
    return lookup_join(
        df, stop_words.select("stopword").toDF(column), [column], "left_anti"
    ).select(*df.columns)


def flag_stop_words(
    df: DataFrame, stop_words: DataFrame, column: str = "token"
) -> DataFrame:
    """Add ``is_stop_word`` without dropping or duplicating rows."""
    stop_word_flags = (
        stop_words.select("stopword")
        .distinct()
        .toDF(column)
        .withColumn("is_stop_word", lit(True))
    )
    return lookup_join(df, stop_word_flags, [column], "left").fillna(
        {"is_stop_word": False}
    )


def explode_keywords(
    df: DataFrame, text_col: str, stop_words: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``keyword``: a token that is neither empty nor a stop word."""
    non_empty_tokens = explode_tokens(df, text_col, keep_cols).filter("token <> ''")
    return remove_stop_words(non_empty_tokens, stop_words).selectExpr(
        *keep_cols, "token AS keyword"
    )


def with_filtered_tokens(
    df: DataFrame, text_col: str, stop_words: DataFrame, output_col: str
) -> DataFrame:
    """Add the text's tokens, excluding stop words, as an ordered array of (``token_no``, ``token``).

    A short stop word list is applied inline, with no shuffle. A long one is anti-joined with the tokens of
    each distinct text, which are then collected back into arrays. Null text yields an empty array.
    """
    stop_word_rows = (
        stop_words.select("stopword").dropna().take(MAX_INLINE_STOP_WORDS + 1)
    )
    if len(stop_word_rows) <= MAX_INLINE_STOP_WORDS:
        inline_stop_words = sorted({row.stopword for row in stop_word_rows})
        numbered_tokens = transform(
            tokens(text_col),
            lambda token, index: struct(
                (index + 1).alias("token_no"), token.alias("token")
            ),
        )
        filtered_tokens = F.filter(
            numbered_tokens, lambda entry: ~entry["token"].isin(inline_stop_words)
        )
        return compute_once(df, **{output_col: coalesce(filtered_tokens, array())})

    hashed = df.withColumn("_digest", sha2(text_col, 256))
    exploded = explode_tokens(
        hashed.select("_digest", text_col).distinct(), text_col, ["_digest"]
    )
    token_array = sort_array(collect_list(struct("token_no", "token")))
    tokens_by_text = (
        remove_stop_words(exploded, stop_words)
        .groupBy("_digest")
        .agg(token_array.alias(output_col))
    )
    joined = lookup_join(hashed, tokens_by_text, ["_digest"], "left")
    return joined.select(*df.columns, coalesce(output_col, array()).alias(output_col))


def repeated_keywords(
    counts: DataFrame, by: Sequence[str] = (), min_count: int = MIN_REPEATS
) -> DataFrame:
    """Sum ``count`` per ``by`` group and ``token``, keeping tokens with a total of at least ``min_count``.

    The result has the published column names ``chatkeywords`` and ``occurance``.
    """
    totals = counts.groupBy(*by, col("token").alias("chatkeywords")).agg(
        F.sum("count").alias("occurance")
    )
    return totals.filter(col("occurance") >= min_count)
