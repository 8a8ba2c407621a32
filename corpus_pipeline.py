"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Every stage except the last
preserves its input columns and recomputes ``n_chars`` for any text it shortens. Empty input produces empty output.
See the operators in :mod:`covermill.llm` for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, struct, when

from covermill.llm.jaccard.join import drop_near_duplicates
from covermill.llm.language.identify import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from covermill.llm.lines.dedup import remove_repeated_lines
from covermill.llm.queries import read_corpus_table, sequence_layout
from covermill.llm.repeats.dedup import remove_repeats
from covermill.llm.staging import unpack_documents
from covermill.session import build_session
from covermill.workspace import materialize

# Low enough to accept text split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4
# Prose passages of this many words are usually under 400 bytes, so the byte threshold alone would miss them.
MIN_PASSAGE_WORDS = 51


def _with_doc_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the row in a ``doc`` struct so outputs cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("doc")
    )


def _drop_emptied_docs(result: DataFrame, changed_expr: str) -> DataFrame:
    """Return documents with their updated text, dropping those that match ``changed_expr`` and are now blank."""
    text = col("text")
    was_changed = expr(changed_expr)
    columns = {"text": text}
    if "n_chars" in result.schema["doc"].dataType.names:
        columns["n_chars"] = when(was_changed, length(text)).otherwise(
            col("doc.n_chars")
        )
    return unpack_documents(result.filter(~was_changed | text.rlike(r"\S")), **columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no letters or no clear language.

    A null ``lang`` is filled with the prediction. If no documents are labelled, all documents are dropped.
    """
    predictions = identify_language(_with_doc_struct(docs), train_language_model(docs))
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return unpack_documents(
        accepted, text=col("text"), lang=coalesce("doc.lang", "lang_pred")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and drop documents left empty."""
    return _drop_emptied_docs(
        remove_repeated_lines(_with_doc_struct(docs)), "n_removed > 0"
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words, and drop documents left empty."""
    return _drop_emptied_docs(
        remove_repeats(_with_doc_struct(docs), min_words=MIN_PASSAGE_WORDS),
        "size(spans) > 0",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's position in a 1,024-token sequence."""
    return sequence_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the Parquet folder to write, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session("covermill corpus pipeline"), args.tables).write.parquet(
        args.output
    )
