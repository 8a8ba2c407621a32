"""Tests for keyword extraction and stop word filtering. All chat texts are synthetic."""

from __future__ import annotations

import pytest

from covermill.operators import keywords
from tests.helpers import assert_rows, frame

TEXTS = [
    (1, "my claim  is late"),
    (2, "my claim  is late"),
    (3, "My"),
    (4, "my"),
    (5, None),
]


def _make_stop_words_df(spark, num_unused=0):
    stop_words = ["my", "my", "is", None, *(f"unused{i}" for i in range(num_unused))]
    return frame(spark, "stopword string", [(word,) for word in stop_words])


def test_duplicate_and_null_stop_words_do_not_affect_results(spark, any_size):
    texts = frame(spark, "id int, text string", TEXTS)
    result = keywords.explode_keywords(
        texts, "text", _make_stop_words_df(spark), ["id"]
    )
    assert_rows(
        result, [(1, "claim"), (1, "late"), (2, "claim"), (2, "late"), (3, "My")]
    )
    flagged = keywords.flag_stop_words(
        keywords.explode_tokens(texts, "text"), _make_stop_words_df(spark)
    )
    assert_rows(flagged.groupBy("is_stop_word").count(), [(True, 5), (False, 7)])


@pytest.mark.parametrize("unused", [0, keywords.MAX_INLINE_STOP_WORDS])
def test_filtered_tokens_preserve_positions_with_short_and_long_stop_word_lists(
    spark, unused
):
    texts = frame(spark, "id int, text string", TEXTS)
    filtered = keywords.with_filtered_tokens(
        texts, "text", _make_stop_words_df(spark, unused), "kept"
    )
    claim_tokens = [2, 3, 5], ["claim", "", "late"]
    expected = [
        (1, *claim_tokens),
        (2, *claim_tokens),
        (3, [1], ["My"]),
        (4, [], []),
        (5, [], []),
    ]
    assert_rows(filtered.select("id", "kept.token_no", "kept.token"), expected)
