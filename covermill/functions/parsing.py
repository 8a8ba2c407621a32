"""Column expressions for splitting lines and casting fields. Malformed input yields null instead of an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract_all,
    rtrim,
    size,
    split,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegerType, IntegralType, StringType

ISO_DATE = "yyyy-M-d"
DAY_FIRST_DATE = "dd-MM-yyyy"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_DATE_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def strict_integer(text: Column, data_type: IntegralType = IntegerType()) -> Column:
    """Parse optionally signed ASCII digits as an integer. Unlike a cast, this rejects surrounding whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type.simpleString()))


def plain_decimal(text: Column) -> Column:
    """Parse a decimal as a double, allowing a sign and surrounding spaces but no exponent, NaN or infinity."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def strict_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches ``pattern``, which may contain yyyy, MM, M, dd, d and punctuation."""
    date_regex = ""
    for part in (match.group() for match in re.finditer(r"(.)\1*", pattern)):
        if part.isalpha() and part not in _DATE_PART_PATTERNS:
            raise ValueError(f"unsupported part {part!r} in date pattern {pattern!r}")
        date_regex += _DATE_PART_PATTERNS.get(part, re.escape(part))
    parsed_date = (
        text.try_cast("date") if pattern == ISO_DATE else try_to_date(text, pattern)
    )
    return when(text.rlike(rf"^{date_regex}\z"), parsed_date)


def try_cast_field(
    text: Column, data_type: DataType, date_pattern: str = ISO_DATE
) -> Column:
    """Cast a string field to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return strict_integer(text, data_type)
    if isinstance(data_type, DateType):
        return strict_date(text, date_pattern)
    return text.try_cast(data_type)


def split_fields(
    line: Column, separator: str = ",", keep_trailing_empty: bool = True
) -> Column:
    """Split a line on a single-character separator, treating quotes as ordinary characters.

    If ``keep_trailing_empty`` is false, a line of only separators yields no fields and an empty line yields one.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    if keep_trailing_empty:
        return split(line, re.escape(separator))
    trimmed = rtrim(line, lit(separator))
    return when((trimmed == "") & (line != ""), array()).otherwise(
        split(trimmed, re.escape(separator))
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line on unquoted commas, preserving the quotes around fields.

    Unlike ``from_csv``, this handles any character and any number of fields. The regex is only applied
    to lines containing a quote. An unclosed quote is treated as an ordinary character.
    """
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def get_csv_field(fields_col: str, index: int) -> Column:
    """Return the field at ``index`` in ``fields_col``, unquoted but not trimmed, or null if empty or missing."""
    field_expr = f"get(`{fields_col}`, {index})"
    return expr(f"""
        CASE WHEN {field_expr} IN ('', '""') THEN NULL
             WHEN {field_expr} LIKE '"%"' THEN replace(substring({field_expr}, 2, length({field_expr}) - 2), '""', '"')
             ELSE {field_expr} END
    """)


def has_csv_width(line: Column, width: int) -> Column:
    """Return whether a CSV line has ``width`` fields, allowing extra trailing fields only if they are empty."""
    fields = split_csv(line)
    non_empty_extras = array_except(
        F.slice(fields, width + 1, size(fields)), lit(["", '""'])
    )
    return (size(fields) >= width) & (size(non_empty_extras) == 0)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
