"""Tests for the parsing functions. All malformed values and lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from covermill.functions import parsing
from covermill.operators.validation import with_csv_cells
from tests.helpers import assert_column_mapping, assert_rows, frame, session_settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_integer_accepts_only_optional_sign_and_ascii_digits_in_range(
    spark, ansi
):
    valid_cases = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
    }
    invalid_inputs = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "7.",
        "1e1",
        "+",
        "--7",
        "2147483648",
        "٧",
        "7L",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_mapping(
            spark, parsing.strict_integer, valid_cases | dict.fromkeys(invalid_inputs)
        )


def test_plain_decimal_allows_padding_but_rejects_other_notations(spark):
    valid_cases = {"41": 41.0, " 41 ": 41.0, "-1.5": -1.5, "+.5": 0.5, "7.": 7.0}
    invalid_inputs = [
        "",
        ".",
        "n/a",
        "1e2",
        "NaN",
        "Infinity",
        "4 1",
        "1.2.3",
        "41d",
        None,
    ]
    assert_column_mapping(
        spark, parsing.plain_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_year_first_dates_do_not_require_zero_padding(spark):
    valid_cases = {
        "2019-10-01": date(2019, 10, 1),
        "2019-1-2": date(2019, 1, 2),
        "2020-02-29": date(2020, 2, 29),
    }
    invalid_inputs = [
        "2019-02-29",
        "01-10-2019",
        "2019-10",
        "2019-10-01 ",
        "2019-10-01T00",
        "19-10-01",
        "0000-01-01",
        None,
    ]
    assert_column_mapping(
        spark, parsing.strict_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_day_first_dates_require_zero_padding(spark):
    valid_cases = {"02-10-2019": date(2019, 10, 2), "10-10-1582": date(1582, 10, 10)}
    invalid_inputs = [
        "2-10-2019",
        "31-04-2019",
        "2019-10-02",
        "02/10/2019",
        "02-10-20190",
        "",
    ]
    assert_column_mapping(
        spark,
        lambda text: parsing.strict_date(text, "dd-MM-yyyy"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_rejects_unsupported_date_patterns_and_separators(spark):
    with pytest.raises(ValueError, match="MMM"):
        parsing.strict_date(col("text"), "dd MMM yyyy")
    with pytest.raises(ValueError, match="one character"):
        parsing.split_fields(col("text"), "::")


def test_split_fields_keeps_empty_fields_and_ignores_quotes(spark):
    expected = {
        "a|b||": ["a", "b", "", ""],
        '"a|b"': ['"a', 'b"'],
        "": [""],
        None: None,
    }
    assert_column_mapping(spark, lambda line: parsing.split_fields(line, "|"), expected)


def test_split_fields_can_drop_trailing_empty_fields(spark):
    expected = {
        "a,b,,": ["a", "b"],
        ",a,,b": ["", "a", "", "b"],
        "a, ,": ["a", " "],
        ",,,": [],
        "": [""],
    }
    assert_column_mapping(
        spark,
        lambda line: parsing.split_fields(line, keep_trailing_empty=False),
        expected,
    )


def _csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def _assert_cells(spark, column_names, expected):
    lines_df = frame(spark, "raw_line string", [(line,) for line in expected])
    assert_rows(
        with_csv_cells(lines_df, column_names),
        [(line, *cells) for line, cells in expected.items()],
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@example([["x", "".join(chars), "y"] for chars in product('"\x00a, \\', repeat=4)])
@given(
    st.lists(
        st.lists(st.text(' ,"\\#a~é', max_size=4), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_cells_round_trip(spark, rows):
    _assert_cells(
        spark,
        "abc",
        {
            _csv_line(cells): [cell or None for cell in [*cells, ""][:3]]
            for cells in rows
        },
    )
    expected_width_matches = {
        _csv_line(cells): len(cells) >= 3 and not any(cells[3:]) for cells in rows
    }
    assert_column_mapping(
        spark, lambda line: parsing.has_csv_width(line, 3), expected_width_matches
    )


def test_long_cells_are_not_truncated(spark):
    cell = 'a,"' * 100_000
    line = _csv_line(["x", cell])
    _assert_cells(spark, "ab", {line: ["x", cell]})
    assert_column_mapping(
        spark, lambda text: parsing.has_csv_width(text, 2), {line: True}
    )


def test_no_character_truncates_a_line_or_corrupts_the_next(spark):
    characters = [
        chr(code)
        for code in range(0x10100)
        if not 0xD800 <= code < 0xE000 and chr(code) not in '\r\n,"'
    ]
    _assert_cells(
        spark,
        "ab",
        {
            f"{character},{character}": [character, character]
            for character in characters
        },
    )


def test_unbalanced_quotes_are_parsed_as_literals(spark):
    _assert_cells(
        spark,
        "ab",
        {'"open,b': ['"open', "b"], 'a"b,c"': ['a"b', 'c"'], '",b': ['"', "b"]},
    )
