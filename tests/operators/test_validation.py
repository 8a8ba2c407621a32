"""Tests for line validation. All malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from covermill.operators import validation
from covermill.operators.validation import LineFormat
from tests.helpers import assert_rows, frame, lines_frame, physical_plan

FORMAT = LineFormat(
    StructType()
    .add("id", IntegerType())
    .add("name", StringType())
    .add("day", DateType())
)
FILES = {
    "a": ["head", "1", "", "head", " "],
    "b": ["1", "head", "1", "2"],
    "c": ["", "3"],
}


def _run_validation(spark, line_format, lines):
    return validation.validate_lines(lines_frame(spark, {"file": lines}), line_format)


def test_reports_first_applicable_rejection_reason(spark):
    expected = {
        "1, a ,2019-1-2": (None, None),
        "1,a": ("bad_arity", None),
        "x,a,2019-1-2,": ("bad_arity", None),
        ",a,never": ("bad_type", 1),
        "1,a,never": ("bad_type", 3),
    }
    validated = _run_validation(spark, FORMAT, list(expected))
    assert_rows(
        validated.select("raw_line", "reason", "bad_field"),
        [(line, *rejection) for line, rejection in expected.items()],
    )
    assert_rows(
        validation.accepted(validated).select("id", "name", "day"),
        [(1, " a ", date(2019, 1, 2))],
    )
    assert validation.rejected(validated).count() == 4


def test_line_format_can_require_key_and_allow_extra_fields(spark):
    expected = {"1,a,2019-1-2,extra": None, ",a": "missing_key", " ,a": "bad_arity"}
    validated = _run_validation(
        spark,
        replace(FORMAT, allow_extra_fields=True, require_first_field=True),
        list(expected),
    )
    assert_rows(validated.select("raw_line", "reason"), expected.items())


def test_validation_splits_each_line_once_without_shuffle(spark):
    plan = physical_plan(
        validation.accepted(_run_validation(spark, FORMAT, ["1,a,2019-1-2"]))
    )
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_headers_are_dropped_by_value_per_file(spark, any_size):
    result = validation.data_lines(lines_frame(spark, FILES), usual_header="head")
    assert_rows(
        result.select("file_name", "raw_line"),
        [("a", "1"), ("a", " "), ("b", "head"), ("b", "2"), ("c", "3")],
    )


def test_skip_first_lines_preserves_later_duplicates(spark, any_size):
    result = validation.skip_first_lines(lines_frame(spark, FILES)).select(
        "file_name", "raw_line"
    )
    assert_rows(
        result, [(name, line) for name, lines in FILES.items() for line in lines[1:]]
    )


def test_cast_cells_counts_failures_only_for_non_null_values(spark):
    cells = frame(
        spark,
        "id string, name string, day string",
        [("x", "a", "never"), (None, None, "2019-1-2")],
    )
    converted = validation.cast_cells(cells, FORMAT.schema)
    assert_rows(converted, [(None, "a", None, 2), (None, None, date(2019, 1, 2), 0)])
