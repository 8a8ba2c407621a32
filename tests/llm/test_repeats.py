from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from covermill.llm import queries
from covermill.llm.repeats.dedup import (
    RepeatSearchConfig,
    mark_repeats,
    remove_repeats,
    repeat_groups,
)
from covermill.llm.repeats.suffix_array import Segment, maximal_repeats, lcp_intervals
from tests.helpers import assert_rows, fail_first_attempt, rows, sample_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def brute_force_spans(texts, min_length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + min_length])
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for text in texts:
        byte_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[hash(text[pos : pos + min_length])] > 1:
                byte_mask[pos : pos + min_length] = b"x" * min_length
        yield [match.span() for match in re.finditer(b"x+", byte_mask)]


def brute_force_spans_with_words(texts, min_length, min_words):
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        list(zip(*(text.split()[pos:] for pos in range(min_words)))) for text in encoded
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for text, ngrams, byte_spans in zip(
        encoded, ngrams_by_doc, brute_force_spans(texts, min_length)
    ):
        words = list(re.finditer(rb"\S+", text))
        word_mask, byte_mask = bytearray(len(words)), bytearray(len(text))
        for pos, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                word_mask[pos : pos + min_words] = b"x" * min_words
        word_spans = [
            (words[run.start()].start(), words[run.end() - 1].end())
            for run in re.finditer(b"x+", word_mask)
        ]
        for start, end in byte_spans + word_spans:
            byte_mask[start:end] = b"x" * (end - start)
        yield [match.span() for match in re.finditer(b"x+", byte_mask)]


def spans_by_id(marked_df):
    doc_spans = dict(rows(marked_df.select("doc_id", "spans")))
    return [
        [(span["start"], span["end"]) for span in doc_spans[doc_id]]
        for doc_id in range(len(doc_spans))
    ]


def assert_repeat_spans(docs, texts, search):
    assert spans_by_id(mark_repeats(docs, search)) == list(
        brute_force_spans(texts, search.min_length)
    )


def generate_texts_with_repeats(seed):
    rng = random.Random(seed)
    source = generate_text(seed, 40)
    excerpts = (
        source[(start := rng.randrange(200)) : start + rng.randint(10, 60)]
        for _ in range(150)
    )
    texts = [
        f"{generate_text((seed, n), 2)}{excerpt}{generate_text((n, seed), 2)}"
        for n, excerpt in enumerate(excerpts)
    ]
    binary_alphabet_texts = [
        "".join(rng.choices("ab", [6, 1], k=120)) for _ in range(10)
    ]
    return [
        *texts,
        *binary_alphabet_texts,
        *EDGE_CASE_TEXTS,
        "z" * 24,
        "y" * 25,
        "xyz" * 90,
        texts[0],
        texts[1] * 2,
    ]


def test_lcp_intervals_returns_all_intervals():
    assert sorted(lcp_intervals([b"a", b"ana", b"anana", b"b", b"na", b"nana"])) == [
        (0, 0, 6),
        (1, 0, 3),
        (2, 4, 6),
        (3, 1, 3),
    ]


@pytest.mark.parametrize("seed", range(10))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    contexts = {
        tuple(bytes(rng.choices(b"ab", k=rng.randint(0, 4))) for _ in "lr")
        for _ in range(25)
    }
    segments = [
        Segment(left + b"#" + right, len(left), rng.random() < 0.2)
        for left, right in sorted(contexts)
    ]
    substring_index = defaultdict(set)
    for segment_id, (text, anchor, _) in enumerate(segments):
        for start in range(anchor + 1):
            for end in range(anchor + 1, len(text) + 1):
                substring_index[text[start:end]].add(segment_id)
    expected = [
        (
            substring.index(b"#"),
            len(substring) - substring.index(b"#"),
            sorted(segment_ids),
        )
        for substring, segment_ids in substring_index.items()
        if len(substring) >= 3
        and sum(1 + segments[segment_id].repeated for segment_id in segment_ids) > 1
        if all(
            substring_index.get(extended) != segment_ids
            for char in (b"a", b"b")
            for extended in (char + substring, substring + char)
        )
    ]
    assert sorted(
        (left, right, sorted(ids)) for left, right, ids in maximal_repeats(segments, 3)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(24, 8),
        RepeatSearchConfig(24, 24),
        RepeatSearchConfig(24, 16, 100),
    ],
    ids=str,
)
def test_spans_match_brute_force(spark, nothing_is_small, search):
    assert_repeat_spans(
        documents(spark, generate_texts_with_repeats(1)),
        generate_texts_with_repeats(1),
        search,
    )


def test_mark_repeats_handles_length_threshold_long_texts_and_task_retries(spark):
    passage = generate_text("ascii", 200).replace("é", "e")
    long_text = generate_text(2, 40_000)
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
    ]
    texts += [long_text, long_text[60_000:150_000], "q" * 200_000, "w" * 400]
    assert_repeat_spans(
        fail_first_attempt(documents(spark, texts)), texts, RepeatSearchConfig()
    )


def test_byte_and_word_spans_match_brute_force(spark):
    texts = [
        *generate_texts_with_repeats(3),
        "u v w",
        " u\tv\r\n\nw ",
        "U v w",
        "r s 1",
        "r s 2",
        "t " * 40_000,
        "o o o o",
    ]
    expected = list(brute_force_spans_with_words(texts, 40, 3))
    assert expected != list(brute_force_spans(texts, 40))
    assert (
        spans_by_id(
            mark_repeats(
                documents(spark, texts), RepeatSearchConfig(40, 20), min_words=3
            )
        )
        == expected
    )


def test_removes_word_repeats_with_null_and_duplicate_ids(spark):
    texts = ["1 é b c 2", "3 é\nb c 4", "x y z", "x y z", None, "x y"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, 1, 1, 2, 2]), "spans", "passages"
    )
    result = remove_repeats(docs, min_words=3).select("doc_id", "text", "passages")
    expected = [(None, "1  2"), (None, "3  4"), (1, ""), (1, ""), (2, None), (2, "x y")]
    assert_rows(result, [(*row, "own") for row in expected])
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeats(docs, min_words=0)


def test_repeat_groups_include_all_occurrences(spark):
    texts = [(text or "").encode() for text in generate_texts_with_repeats(2)]
    groups = defaultdict(list)
    for repeat_id, doc_id, start, length in rows(
        repeat_groups(
            documents(spark, generate_texts_with_repeats(2)), RepeatSearchConfig(24, 8)
        )
    ):
        groups[repeat_id, texts[doc_id][start : start + length]].append((doc_id, start))
    assert len(groups) == len(dict(groups.keys())) > 50
    for (_, repeat), occurrences in groups.items():
        expected = [
            (n, pos)
            for n, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]
        assert (
            sorted(occurrences) == expected
            and len(occurrences) > 1
            and len(repeat) >= 24
        )


def test_long_repeat_and_more_frequent_substring_form_separate_groups(spark):
    passage = generate_text(5, 900).replace("é", "e")
    texts = [f"A{passage}B", f"CC{passage}D", f"EEE{passage[2_000:2_400]}F"]
    result = repeat_groups(documents(spark, texts))
    passage_rows = [(0, 1, len(passage)), (1, 2, len(passage))]
    substring_rows = [(0, 2_001, 400), (1, 2_002, 400), (2, 3, 400)]
    assert_rows(result.drop("repeat_id"), passage_rows + substring_rows)
    assert result.select("repeat_id").distinct().count() == 2


def test_remove_repeats_respects_utf8_boundaries_with_null_and_duplicate_ids(spark):
    # The non-ASCII characters share their first or last UTF-8 byte.
    texts = [
        "1éabcdefghé2",
        "3©abcdefghè4",
        "twice the same",
        "twice the same",
        None,
        "its own text",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, 1, 1, 2, 2]), "spans"
    )
    result = remove_repeats(docs, RepeatSearchConfig(8, 4))
    expected = [
        (None, "12"),
        (None, "34"),
        (1, ""),
        (1, ""),
        (2, None),
        (2, "its own text"),
    ]
    assert_rows(result.select("doc_id", "text"), expected)
    assert preserves_conflicting_columns(result)


def test_remove_repeats_handles_empty_input(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])


def test_repeated_passage_report_matches_brute_force(spark):
    def build_expected_row(row, byte_spans, merged_spans):
        text = row["text"].encode()
        boundaries = [0, *(offset for span in byte_spans for offset in span), None]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        n_removed_with_passages = sum(end - start for start, end in merged_spans)
        return (
            row["doc_id"],
            len(text),
            len(text) - len(deduplicated),
            len(byte_spans),
            digest,
            n_removed_with_passages,
        )

    docs = sample_rows("documents", "sf0.01")
    texts = [row["text"] for row in docs]
    expected = map(
        build_expected_row,
        docs,
        brute_force_spans(texts, 400),
        brute_force_spans_with_words(texts, 400, 51),
    )
    assert_rows(
        queries.repeated_passage_report(spark, sample_tables("sf0.01")), expected
    )


def test_repeated_passage_report_distinguishes_word_repeats_from_byte_repeats(
    spark, tmp_path
):
    passage = " ".join(f"a{n}" for n in range(51))
    short_passage = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"1 {passage} 2",
        f"3 {passage} 4",
        f"5 {short_passage} 6",
        f"7 {short_passage} 8",
        "x" * 400,
        "x" * 400,
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.repeated_passage_report(spark, str(tmp_path))
    expected = [(0, len(passage))] * 2 + [(0, 0)] * 2 + [(400, 400)] * 2 + [(0, 0)]
    result = report.select("doc_id", "n_removed", "n_removed_with_passages")
    assert_rows(result, [(doc_id, *counts) for doc_id, counts in enumerate(expected)])
