from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import bit_count, col, levenshtein

from covermill.llm import queries
from covermill.llm.lines import dedup
from covermill.llm.lines.dedup import LineMatchConfig, remove_repeated_lines
from covermill.llm.lines.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    within_edits,
)
from tests.helpers import assert_rows, frame, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def add_typos(text: str, max_edits: int, rng: random.Random) -> str:
    """Apply up to `max_edits` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "😀"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatch = next((index for index, (x, y) in enumerate(zip(a, b)) if x != y), None)
    return mismatch is None or any(
        is_within_edit_distance(a[mismatch + i :], b[mismatch + j :], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_line_dedup(texts, config):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= config.min_length
            )
            if not line.strip(" \t\r\x0b\x0c"):
                retained_lines.append(line)
                continue
            if line not in seen and not any(
                is_within_edit_distance(line, other, config.max_edits)
                for other in candidates
            ):
                retained_lines.append(line)
            seen.add(line)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 150])))
        for _ in range(1_500)
    ]
    pairs = frame(
        spark,
        "a string, b string",
        [(text, add_typos(text, rng.randint(0, 9), rng)) for text in texts],
    )
    a = col("a")
    b = col("b")
    distance = levenshtein("a", "b")
    hamming_distance = bit_count(bigram_sketch(a).bitwiseXOR(bigram_sketch(b)))
    result = pairs.select(
        within_edits(a, b, limit),
        distance <= limit,
        hamming_distance <= SKETCH_BITS_PER_EDIT * distance,
    )
    assert_rows(
        result.toDF("banded", "full", "bounded").distinct(),
        [(True, True, True), (False, False, True)],
    )


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(1, 2, 4),
        LineMatchConfig(3, 12, 4, 6),
        LineMatchConfig(0, 1),
        LineMatchConfig(2, 3, crowd_lines=2),
    ],
    ids=str,
)
def test_removes_lines_within_edit_distance_of_earlier_line(
    spark, nothing_is_small, match
):
    rng = random.Random(3)
    base_lines = [generate_text(length, 30)[:length] for length in range(1, 100, 2)]
    lines = [
        add_typos(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
        *EDGE_CASE_TEXTS,
    ]
    assert_rows(
        remove_repeated_lines(documents(spark, texts), match),
        brute_force_line_dedup(texts, match),
    )


def test_avoids_all_pairs_comparison_of_templated_lines(spark, monkeypatch):
    rng = random.Random(1)
    original_compare = dedup._with_earlier_match
    candidate_counts = []
    texts = [
        f"{generate_text('head', 30)} {rng.randbytes(12).hex()} {generate_text('tail', 9)}"
        for _ in range(3_000)
    ]
    texts += [f"X{texts[7]}X", texts[8][:-70] + texts[8][-69:], texts[9][1:]]

    def compare_spy(entries, match):
        candidate_counts.append(entries.count())
        return original_compare(entries, match)

    monkeypatch.setattr(dedup, "_with_earlier_match", compare_spy)
    modified_df = remove_repeated_lines(documents(spark, texts)).filter("n_removed > 0")
    assert_rows(modified_df.select("doc_id"), [(3_000,), (3_001,), (3_002,)])
    assert candidate_counts[0] < 200


def test_handles_very_long_lines_and_high_line_counts(spark):
    line = generate_text(1, 20_000)
    texts = [line, f"x{line[1:-1]}x", f"xxx{line[3:]}", "same\n" * 20_000]
    expected = [
        (0, line, 1, 0),
        (1, "", 1, 1),
        (2, texts[2], 1, 0),
        (3, "same\n", 20_001, 19_999),
    ]
    assert_rows(remove_repeated_lines(documents(spark, texts)), expected)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(spark, ["a\nb", "a\nb", "a", "b\nc"], [1, 1, None, 2])
    result = remove_repeated_lines(with_conflicting_columns(docs, "n_removed"))
    assert_rows(
        result.select("doc_id", "text", "n_removed"),
        [(None, "a", 0), (1, "b", 1), (1, "b", 1), (2, "c", 1)],
    )
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])


def test_query_matches_brute_force(spark):
    texts = [
        row["text"]
        for row in sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
    ]
    actual = queries.documents_without_repeated_lines(spark, sample_tables("sf0.001"))
    assert_rows(actual, brute_force_line_dedup(texts, LineMatchConfig()))
