"""Two routing strategies for files that mix customer and state lines.

One routes a line by its field count; the other parses it as CSV and routes it by which cells are null.
They disagree on lines with empty cells, quotes or extra fields. The jobs use null-pattern routing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, trim, when

from covermill.functions.parsing import split_fields
from covermill.operators.projection import compute_once
from covermill.operators.routing import (
    UNROUTED,
    NullPattern,
    route_by_nulls,
    route_by_width,
)
from covermill.operators.validation import skip_blank_lines, with_csv_cells
from covermill.schemas import CUSTOMER, STATE
from covermill.sources.lines import read_lines

CELLS = ["cell1", "cell2", "cell3", "cell4", "cell5"]

_ROUTE_FIELDS = {"customer": CUSTOMER.fieldNames(), "state": STATE.fieldNames()}
_ROUTE_FIELD_COUNTS = {route: len(fields) for route, fields in _ROUTE_FIELDS.items()}
_ROUTE_NULL_PATTERNS = {
    "customer": NullPattern(filled=CELLS),
    "state": NullPattern(empty=CELLS[len(STATE) :]),
}


def _fields() -> Column:
    return split_fields(col("raw_line"), keep_trailing_empty=False)


def route_lines_by_field_count(lines: DataFrame) -> DataFrame:
    """Return each line with its ``field_count``, its ``route`` and the raw field values for that route."""
    routed = compute_once(lines, fields=_fields()).withColumn(
        "route", route_by_width(size("fields"), _ROUTE_FIELD_COUNTS)
    )
    return routed.selectExpr(
        "line_id",
        "size(fields) AS field_count",
        "route",
        *(
            f"if(route = '{route}', get(fields, {index}), NULL) AS {field_name}"
            for route, field_names in _ROUTE_FIELDS.items()
            for index, field_name in enumerate(field_names)
        ),
    )


def route_lines_by_null_pattern(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its first five CSV cells and its ``route``."""
    return with_csv_cells(skip_blank_lines(lines), CELLS).withColumn(
        "route", route_by_nulls(_ROUTE_NULL_PATTERNS)
    )


def count_lines_by_route(routed: DataFrame) -> dict[str, int]:
    """Return the line count for each of the three routes."""
    return dict.fromkeys([*_ROUTE_FIELDS, UNROUTED], 0) | dict(
        routed.groupBy("route").count().collect()
    )


def find_routing_mismatches(lines: DataFrame) -> DataFrame:
    """Return the lines on which the two routing strategies disagree."""
    by_nulls = when(trim("raw_line") == "", UNROUTED).otherwise(
        route_by_nulls(_ROUTE_NULL_PATTERNS)
    )
    parsed = compute_once(with_csv_cells(lines, CELLS), field_count=size(_fields()))
    routed = parsed.withColumns(
        {
            "by_width": route_by_width(col("field_count"), _ROUTE_FIELD_COUNTS),
            "by_nulls": by_nulls,
        }
    )
    return routed.filter("by_width <> by_nulls").select(
        "line_id", "raw_line", "by_width", "by_nulls"
    )


def _select_route(routed: DataFrame, route: str) -> DataFrame:
    columns = [
        f"{cell} AS {field_name}"
        for cell, field_name in zip(CELLS, _ROUTE_FIELDS[route])
    ]
    # Line IDs can repeat across text files that arrived together, so the file name is the tiebreaker.
    return routed.filter(f"route = '{route}'").selectExpr(
        *columns, "arrived_at", "struct(line_id, file_name) AS line"
    )


def select_customers(routed: DataFrame) -> DataFrame:
    """Select customer lines from null-pattern routing output, with all fields as strings plus arrival metadata."""
    return _select_route(routed, "customer")


def select_states(routed: DataFrame) -> DataFrame:
    """Select state lines from null-pattern routing output, with arrival metadata."""
    return _select_route(routed, "state")


def read_mixed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the mixed files at ``location`` and route their lines by null pattern."""
    return route_lines_by_null_pattern(read_lines(spark, location)).drop("raw_line")
