"""Tests for chaining operators through the CLI. All pages and URLs are synthetic."""

from __future__ import annotations

import itertools

import pytest

from covermill.llm.__main__ import main
from covermill.llm.tokens.word_cache import vocabulary_path
from tests.helpers import assert_rows, frame
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    paths = (str(tmp_path / str(index)) for index in itertools.count())

    def run_command(command, df, *options):
        input_path, output_path = next(paths), next(paths)
        df.write.parquet(input_path)
        main(
            [
                command,
                input_path,
                output_path,
                *(str(option).format(input=input_path) for option in options),
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_pages_to_sequences_round_trip(spark, run, tmp_path):
    (tmp_path / "rules.csv").write_text("block,spam.example\n")
    texts_by_url = {
        "x://a.example/": generate_text(1, 40),
        "x://www.spam.example/": generate_text(2, 40),
    }
    pages = [
        (doc_id, url, f"<nav><a>Home</a></nav><p>{text}", "en")
        for doc_id, (url, text) in enumerate(texts_by_url.items())
    ]
    pages_df = frame(spark, "doc_id long, url string, html string, lang string", pages)

    allowed_df = run("judge-urls", pages_df, "--rules", tmp_path / "rules.csv").filter(
        "verdict = 'allow'"
    )
    docs = run("identify-language", run("extract-text", allowed_df)).filter(
        "lang_pred = 'en'"
    )
    sequences = run(
        "pack", docs, "--tokenizer", vocabulary_path("byte_bpe_50k.json"), "--end-id", 0
    )
    ranks_args = "--ranks", vocabulary_path("byte_bpe_50k.tiktoken")
    assert_rows(
        run("decode", sequences, *ranks_args).select("doc_ids", "decoded"),
        [([0], f"{generate_text(1, 40)}!".encode())],
    )
    assert_rows(
        run("decode", run("encode", docs, *ranks_args), *ranks_args).select("decoded"),
        [(generate_text(1, 40).encode(),)],
    )


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("exact-duplicates", "keep_id", [0, 1]),
        ("remove-lines --max-edits 1", "text", ["a b c d\ne", "a b c x"]),
        ("near-duplicates --words 1 --percent 60", "component_id", [0, 0]),
        ("similar-pairs --words 2 --percent 30", "other_id", [1]),
        ("drop-near-duplicates --words 1 --percent 70", "doc_id", [0, 1]),
        ("list-repeats --min-length 6", "length", [6, 6]),
        ("remove-repeats --min-length 6", "text", ["d\ne", "x\ne"]),
        ("remove-repeats --min-words 3", "text", [" d\ne", " x\ne"]),
    ],
)
def test_options_are_passed_to_dedup_operators(spark, run, command, column, expected):
    name, *options = command.split()
    assert_rows(
        run(name, documents(spark, ["a b c d\ne", "a b c x\ne"]), *options).select(
            column
        ),
        zip(expected),
    )


def test_search(spark, run):
    vectors = frame(
        spark, "vec_id long, embedding array<int>", [(1, [1]), (2, [2]), (3, [3])]
    )
    actual = run("search", vectors, "--queries", "{input}", "--count", 1)
    assert_rows(actual, [(1, 1, 3, 3), (2, 1, 3, 6), (3, 1, 2, 6)])
