from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from covermill.workspace import materialize
from tests.helpers import assert_rows, frame, rows, sample_tables
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    line = generate_text("line", 12)
    passage = generate_text("passage", 100)
    base_text = generate_text("tale", 200)
    texts = {
        1: None,
        2: "123 456",
        3: f"{generate_text(3, 30)}\n{line}",
        4: f"{generate_text(4, 30)}\n{line}!",
        5: f"{generate_text(3, 30)}\n{line}",
        6: base_text,
        7: f"{base_text} and so it ends",
        8: f"{generate_text(8, 99)}1{passage}",
        9: f"{generate_text(9, 99)}2{passage}",
        None: generate_text("long", 30_000),
    }
    records = [
        (doc_id, text, None if doc_id == 6 else "en", None, text and len(text))
        for doc_id, text in [*texts.items(), (6, base_text)]
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, records), "score", "spans", "n_removed"
    )
    input_dtypes, expected = docs.dtypes, dict(texts)
    stage_changes = [
        ([1, 2], {}),
        ([5], {4: generate_text(4, 30)}),
        ([7], {}),
        ([], {8: f"{generate_text(8, 99)}1", 9: f"{generate_text(9, 99)}2"}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs = materialize(stage(spark, docs, ""))
        expected = {
            doc_id: text
            for doc_id, text in (expected | updated_texts).items()
            if doc_id not in dropped_ids
        }
        actual = docs.select(
            "doc_id", "text", "lang", "n_chars", "score", "spans", "n_removed"
        ).distinct()
        assert_rows(
            actual,
            [
                (doc_id, text, "en", len(text), "own", "own", "own")
                for doc_id, text in expected.items()
            ],
        )
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(docs), name
    assert docs.count() == len(expected)
    assert_rows(
        corpus_pipeline.pack_sequences(spark, docs, "")
        .filter("piece = 0")
        .select("doc_id"),
        zip(expected),
    )


def test_removes_repeated_passage_over_fifty_words_despite_low_byte_count(spark):
    longer = generate_text("longer", 51)
    shorter = generate_text("shorter", 50)
    assert len(longer.encode()) < 390
    texts = [f"A {longer} B", f"C {longer} D", f"E {shorter} F", f"G {shorter} H"]
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)],
    )
    actual = corpus_pipeline.cut_repeated_passages(spark, docs, "").select(
        "text", "n_chars"
    )
    assert_rows(actual, [(text, len(text)) for text in ["A  B", "C  D", *texts[2:]]])


def test_pipeline_packs_sample_corpus(spark):
    [(doc_count, max_sequence_length)] = rows(
        corpus_pipeline.run(spark, sample_tables("sf0.001")).selectExpr(
            "count_if(piece = 0)", "max(offset + length)"
        )
    )
    assert 150 < doc_count < 200 and max_sequence_length == 1024


def test_empty_input_returns_no_rows(spark, tmp_path):
    schema = pq.read_schema(f"{sample_tables('sf0.001')}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
