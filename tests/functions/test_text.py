from __future__ import annotations

from pyspark.sql.functions import col, expr

from covermill.functions import text
from tests.helpers import assert_column_mapping, assert_rows, frame

CLEANING_CASES = {
    "Net-Work #1": "NetWork 1",
    " N_3  é\n": " N3  ",
    "网络": "",
    "": "",
    None: None,
}


def test_clean_name_keeps_ascii_letters_digits_and_spaces(spark):
    assert_column_mapping(spark, text.clean_name, CLEANING_CASES)


def test_sql_clean_name_matches_column_function(spark):
    text.register_clean_name(spark)
    assert_column_mapping(spark, lambda _: expr("clean_name(value)"), CLEANING_CASES)


def test_sql_clean_name_accepts_pattern_with_quotes_and_backslashes(spark):
    session = spark.newSession()
    text.register_clean_name(session, r"['\d]")
    assert session.sql('SELECT clean_name("O\'Net-2")').first()[0] == "ONet-"


def test_url_protocol_matches_exact_prefix(spark):
    no_protocol_cases = dict.fromkeys(
        ["HTTP://a", " http://a", "ftp://a", "htt", "", None], "noprotocal"
    )
    assert_column_mapping(
        spark,
        text.url_protocol,
        {"https://a": "https", "http://a": "http", "httpx": "http"} | no_protocol_cases,
    )


def test_composite_key_is_null_if_any_part_is_null(spark):
    ids_df = frame(spark, "a int, b int", [(1, -2), (1, None), (None, 2)])
    assert_rows(
        ids_df.select(text.composite_key(col("a"), col("b"))),
        [("1 -2",), (None,), (None,)],
    )


def test_fold_word_only_lowercases_ascii_and_strips_surrounding_punctuation(spark):
    expected = {
        "(Claim),": "claim",
        "K-12.": "k-12",
        "ÉTÉ": "ÉtÉ",
        "¿qué?": "¿qué",
        " ?! ": "",
        "\\a_": "a",
    }
    assert_column_mapping(spark, text.fold_word, expected)


def test_tokenizers_differ_in_whitespace_handling(spark):
    line = " a  b\tc\nd "
    assert_column_mapping(
        spark, text.tokens, {line: ["", "a", "", "b\tc\nd", ""], "": [""], None: None}
    )
    assert_column_mapping(spark, text.words, {line: ["a", "b\tc\nd"], "": []})
    assert_column_mapping(
        spark, text.words_across_lines, {line: ["a", "b", "c", "d"], "": []}
    )
