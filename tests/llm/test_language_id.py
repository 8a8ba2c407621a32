from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.llm import queries
from covermill.llm.language.identify import identify_language, train_language_model
from covermill.llm.language.network import ByteNetwork, NetworkShape
from tests.helpers import assert_rows, frame, rows, sample_tables
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def to_cyrillic(text: str) -> str:
    return text.translate({code: code + 0x3D0 for code in range(ord("a"), ord("z"))})


@pytest.fixture(scope="module")
def model(spark):
    examples = [(generate_text(seed, 60), "aa") for seed in range(60)] + [
        (to_cyrillic(generate_text(seed, 60)), "bb") for seed in range(5)
    ]
    return train_language_model(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*examples, (None, "cc"), ("12", "dd"), ("abc", None)],
        ),
        64,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        NetworkShape(window=9, dimensions=3, widths=(1, 3), filters=2), 3, rng
    )
    for name in ("embedding", "kernel", "kernel_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(0, 40, (4, 9), np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        weight += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb")


def test_prediction_uses_entire_text(spark, model):
    text = generate_text(1, 20_000) + to_cyrillic(generate_text(2, 60_000))
    [(language, score)] = rows(
        identify_language(documents(spark, [text]), model).select("lang_pred", "score")
    )
    assert language == "bb" and 0.75 < score < 0.9


def test_handles_edge_case_rows(spark, model):
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 !? 😀", "und"),
        *[(generate_text(9, 9), "aa")] * 2,
    ]
    docs = documents(spark, [text for text, _ in expected], [None] * 5)
    result = identify_language(
        with_conflicting_columns(docs, "lang_pred", "score"), model
    )
    assert_rows(
        result.selectExpr("text", "lang_pred", "score = 0"),
        [(*row, row[1] == "und") for row in expected],
    )
    assert preserves_conflicting_columns(result)
    assert_rows(identify_language(documents(spark, []), model), [])


def test_predicts_undetermined_when_training_set_is_empty(spark):
    untrained_model = train_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert_rows(
        identify_language(documents(spark, ["text"]), untrained_model),
        [(0, "text", "und", 0.0)],
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = sample_rows("documents", "sf0.01")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    result_rows = rows(
        queries.document_languages(spark, sample_tables("sf0.01")).drop("score")
    )
    predictions = {
        doc_id: language for doc_id, is_held_out, language in result_rows if is_held_out
    }
    assert (
        len(result_rows) == len(docs) and predictions.keys() == held_out_labels.keys()
    )
    assert len(predictions.items() & held_out_labels.items()) >= 0.97 * len(
        held_out_labels
    )

    relabelled_docs = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_labels else row
        for row in reversed(docs)
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_docs), tmp_path / "documents.parquet"
    )
    assert_rows(
        queries.document_languages(spark, str(tmp_path)).drop("score"), result_rows
    )
