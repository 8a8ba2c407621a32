"""Tasks process large batches in slices. A row's result must not depend on which slice it falls in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from covermill.llm.html.extraction import extract_main_text, fit_pages
from covermill.llm.html.starter_pages import generate_synthetic_pages
from covermill.llm.jaccard.join import near_duplicate_groups
from covermill.llm.language.identify import identify_language, train_language_model
from covermill.llm.repeats.dedup import mark_repeats
from covermill.llm.tasks import SLICE_BYTES
from covermill.llm.tokens.bpe import Vocabulary, round_trip
from covermill.llm.tokens.pieces import FileTokenizer, token_pieces
from covermill.llm.tokens.word_cache import vocabulary_path
from tests.helpers import assert_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def languages(docs):
    model = train_language_model(
        docs.filter("doc_id > 0").withColumn("lang", expr("string(doc_id % 2)"))
    )
    return identify_language(docs, model).withColumn("score", F.round("score", 3))


OPERATORS = {
    "shingles": near_duplicate_groups,
    "repeats": mark_repeats,
    "bpe": lambda docs: round_trip(
        docs, Vocabulary.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    ),
    "pieces": lambda docs: token_pieces(
        docs, FileTokenizer(vocabulary_path("byte_bpe_50k.json")), 2, 1024
    ),
    "html": lambda docs: extract_main_text(
        docs.withColumnRenamed("text", "html"), fit_pages(generate_synthetic_pages(20))
    ),
    "language": languages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_oversized_first_text_does_not_affect_other_rows(spark, name):
    texts = [
        generate_text(1, 200),
        generate_text(1, 201),
        generate_text(2, 50).upper(),
        *EDGE_CASE_TEXTS,
    ]

    def run_with_leading_text(leading_text):
        return OPERATORS[name](
            documents(spark, [leading_text, *texts]).coalesce(1)
        ).filter("doc_id > 0")

    filler = generate_text("filler", 5_000)
    assert_rows(
        run_with_leading_text(filler * (1 + SLICE_BYTES // len(filler))),
        rows(run_with_leading_text("")),
    )
