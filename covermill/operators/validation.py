"""Parse raw lines into typed rows, tagging invalid lines with a rejection reason instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from covermill.functions.parsing import (
    ISO_DATE,
    try_cast_field,
    get_csv_field,
    split_csv,
    split_fields,
)
from covermill.operators.joins import lookup_join
from covermill.operators.projection import compute_once

MISSING_KEY = "missing_key"
BAD_ARITY = "bad_arity"
BAD_TYPE = "bad_type"


@dataclass(frozen=True)
class LineFormat:
    """Parsing and validation rules for converting a delimited line into a row of ``schema``."""

    schema: StructType
    separator: str = ","
    date_pattern: str = ISO_DATE
    allow_extra_fields: bool = False
    require_first_field: bool = False
    keep_trailing_empty: bool = True


def with_csv_cells(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the leading CSV fields of ``raw_line`` as untrimmed string columns; empty and missing fields are null."""
    parsed = compute_once(lines, _pieces=split_csv(col("raw_line")))
    return parsed.withColumns(
        {
            name: get_csv_field("_pieces", index)
            for index, name in enumerate(column_names)
        }
    ).drop("_pieces")


def with_first_line(lines: DataFrame, usual_header: str) -> DataFrame:
    """Add a ``first_line`` column containing the first line of each row's source file.

    The lookup table holds only files that do not start with ``usual_header``. It stays small enough
    to broadcast even with millions of files, which avoids shuffling the lines.
    """
    first_lines = lines.groupBy("file_name").agg(
        min_by("raw_line", "line_id").alias("first_line")
    )
    nonstandard_headers = first_lines.filter(col("first_line") != usual_header)
    return lookup_join(lines, nonstandard_headers, ["file_name"], "left").fillna(
        {"first_line": usual_header}
    )


def data_lines(lines: DataFrame, usual_header: str) -> DataFrame:
    """Drop empty lines and headers. Any line equal to the first line of its file counts as a header."""
    return (
        with_first_line(lines, usual_header)
        .filter("raw_line <> first_line AND raw_line <> ''")
        .drop("first_line")
    )


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, keeping any later duplicates of it."""
    first_line_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    return lookup_join(lines, first_line_ids, ["line_id", "file_name"], "left_anti")


def skip_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces, as a CSV reader does."""
    return lines.filter("trim(raw_line) <> ''")


def cast_cells(
    df: DataFrame, schema: StructType, date_pattern: str = ISO_DATE
) -> DataFrame:
    """Cast string columns to their types in ``schema`` and count each row's failed casts in ``bad_cells``."""
    cast_exprs = {
        field.name: try_cast_field(col(field.name), field.dataType, date_pattern)
        for field in schema
        if field.dataType != StringType()
    }
    failures = (
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in cast_exprs.items()
    )
    return df.withColumns({**cast_exprs, "bad_cells": sum(failures, lit(0))})


def validate_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add ``field_count``, ``reason`` and ``bad_field``.

    ``reason`` is null for a valid line, otherwise the first applicable of ``missing_key``, ``bad_arity``
    and ``bad_type``. For ``bad_type``, ``bad_field`` is the 1-based index of the first field that fails
    to cast. String fields are left unchanged. Requires no shuffle and supports streaming DataFrames.
    """
    schema = line_format.schema
    raw_fields = split_fields(
        col("raw_line"), line_format.separator, line_format.keep_trailing_empty
    )
    fields_to_cast = {
        index: field
        for index, field in enumerate(schema)
        if field.dataType != StringType()
    }
    parsed = compute_once(lines, _fields=raw_fields)
    parsed = compute_once(
        parsed,
        field_count=size("_fields"),
        **{
            field.name: try_cast_field(
                get("_fields", index), field.dataType, line_format.date_pattern
            )
            for index, field in fields_to_cast.items()
        },
    )

    field_count = col("field_count")
    first_failure = coalesce(
        *(
            when(isnull(field.name), index + 1)
            for index, field in fields_to_cast.items()
        ),
        lit(None).cast("int"),
    )
    reason = (
        when((get("_fields", 0) == "") & line_format.require_first_field, MISSING_KEY)
        .when(
            (
                field_count < len(schema)
                if line_format.allow_extra_fields
                else field_count != len(schema)
            ),
            BAD_ARITY,
        )
        .when(first_failure.isNotNull(), BAD_TYPE)
    )
    fields = [
        (
            field.name
            if index in fields_to_cast
            else expr(f"get(_fields, {index}) AS `{field.name}`")
        )
        for index, field in enumerate(schema)
    ]
    bad_field = when(reason == BAD_TYPE, first_failure)
    return parsed.select(
        *lines.columns,
        *fields,
        field_count,
        reason.alias("reason"),
        bad_field.alias("bad_field"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the lines that passed :func:`validate_lines`."""
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`."""
    return validated.filter("reason IS NOT NULL")
