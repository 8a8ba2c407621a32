from __future__ import annotations

import json
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from covermill.formats import JSON_LINES, delimited_format
from covermill.sinks.files import replace_folder
from covermill.sources.tables import read_folder
from tests.helpers import assert_rows, data_files, frame, largest_partition_share

SCHEMA = "a string, b string, day date, time timestamp_ntz"

# Synthetic values that text formats often fail to round-trip.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  padded ",
        '"',
        '""',
        '"quoted"',
        "~",
        ",",
        "\\",
        '\\"',
        "\\N",
        "null",
        "a",
        "#comment",
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\n\nb",
        "\t",
        "\x00",
        "\x00a",
        "\ufeff",
        "\u2028",
        "\U0001f600",
        "x" * 100_000,
    ),
]
SPECIAL_CHAR_SEQUENCES = [
    "".join(chars)
    for length in range(1, 5)
    for chars in product('"\x00a,~\n\r \\', repeat=length)
]
EVERY_CHARACTER = [chr(code) for code in range(0x10100) if not 0xD800 <= code < 0xE000]

_TEXTS = st.none() | st.text(' ~,"\\\n\r\t#aé', max_size=6) | st.text(max_size=6)
_ROWS = st.lists(
    st.tuples(_TEXTS, _TEXTS, st.none() | st.dates(), st.none() | st.datetimes()),
    min_size=40,
)


@pytest.mark.parametrize(
    "file_format",
    [JSON_LINES, delimited_format("~"), delimited_format(",")],
    ids=["json", "tilde", "comma"],
)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@example(
    values=[
        (a, b, None, None) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS[:-1]
    ]
)
@example(
    values=[
        (text, text, None, None) for text in SPECIAL_CHAR_SEQUENCES + EVERY_CHARACTER
    ]
)
@example(
    values=[
        ("a", "b", date(1582, 10, 10), datetime.max),
        (None, None, date.min, datetime.min),
    ]
)
@example(values=[])
@given(values=_ROWS)
def test_text_formats_round_trip_losslessly(
    spark, tmp_path_factory, file_format, values
):
    path = str(tmp_path_factory.mktemp("export"))
    assert replace_folder(frame(spark, SCHEMA, values), path, file_format) == len(
        values
    )
    assert_rows(read_folder(spark, path, SCHEMA, file_format), values)


def test_json_writes_one_object_per_line_and_omits_null_fields(spark, tmp_path):
    replace_folder(
        frame(spark, "a string, b string", [("x\ny", None)]), str(tmp_path), JSON_LINES
    )
    lines = [
        line for file in data_files(tmp_path) for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"a": "x\ny"}]


def test_delimited_output_has_header_per_file_and_supports_single_file(spark, tmp_path):
    df = spark.range(0, 30, 1, 3).selectExpr("id", "'x' AS name")
    for single_file, file_count in [(False, 3), (True, 1)]:
        assert (
            replace_folder(df, str(tmp_path), delimited_format("~"), single_file) == 30
        )
        assert [file.read_text().splitlines()[0] for file in data_files(tmp_path)] == [
            "id~name"
        ] * file_count


def test_delimited_output_from_one_large_partition_is_read_in_parallel(spark, tmp_path):
    df = spark.range(0, 1_200_000, 1, 1).selectExpr("id", "'two\nlines' AS name")
    replace_folder(df, str(tmp_path), delimited_format("~"))
    actual_df = read_folder(spark, str(tmp_path), df.schema, delimited_format("~"))
    assert largest_partition_share(actual_df) < 0.5
    assert_rows(
        actual_df.groupBy("name").sum("id"), [("two\nlines", sum(range(1_200_000)))]
    )
    assert (
        replace_folder(df, str(tmp_path), delimited_format("~"), single_file=True)
        == 1_200_000
    )
    assert len(data_files(tmp_path)) == 1
