"""Column expressions for cleaning names, classifying URLs and tokenizing text."""

from __future__ import annotations

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

SPECIAL_CHARACTERS = "[^0-9A-Za-z ]"

# URL protocol labels. The spelling matches the published reports.
HTTPS = "https"
HTTP = "http"
NO_PROTOCOL = "noprotocal"


def clean_name(name: Column | str, unwanted: str = SPECIAL_CHARACTERS) -> Column:
    """Remove characters matching the ``unwanted`` regex from a name."""
    return regexp_replace(name, unwanted, "")


def register_clean_name(
    spark: SparkSession, unwanted: str = SPECIAL_CHARACTERS
) -> None:
    """Register :func:`clean_name` as a SQL function. Catalyst inlines it, so there is no Python UDF overhead."""
    escaped_pattern = unwanted.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION clean_name(name STRING) RETURNS STRING "
        f"RETURN regexp_replace(name, '{escaped_pattern}', '')"
    )


def url_protocol(url: Column) -> Column:
    """Classify a URL's protocol by its case-sensitive prefix. Null URLs map to ``NO_PROTOCOL``."""
    return (
        when(url.startswith(HTTPS), HTTPS)
        .when(url.startswith(HTTP), HTTP)
        .otherwise(NO_PROTOCOL)
    )


def composite_key(first: Column, *others: Column, separator: str = " ") -> Column:
    """Concatenate the values into a string key. Return null if any value is null to avoid partial keys."""
    parts = [first.cast("string")]
    for column in others:
        parts += [lit(separator), column.cast("string")]
    return concat(*parts)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_word(word: Column | str) -> Column:
    """Normalize a word by trimming ASCII punctuation and spaces and lowercasing ASCII letters."""
    return ascii_lower(btrim(word, lit(string.punctuation + " ")))


def tokens(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens so the original text can be reconstructed."""
    return split(text, " ")


def words(text: Column | str) -> Column:
    """Return the non-empty :func:`tokens` in the text."""
    return array_remove(tokens(text), "")


def words_across_lines(text: Column | str) -> Column:
    """Split text on spaces, tabs and line breaks, dropping empty tokens."""
    return regexp_extract_all(text, lit(r"[^ \t\n\r]+"), 0)


def lowercase_words(text: Column | str) -> Column:
    """Lowercase the text and extract sequences of Unicode letters and apostrophes."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}']+"), 0)
