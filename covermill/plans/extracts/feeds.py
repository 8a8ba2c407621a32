"""Strict and lenient parsing of the two insurance extract feeds.

Strict parsing splits a line on every comma and accepts it if it has the ten fields, two 32-bit ids and
a valid date in its feed's format. Lenient parsing reads CSV, including quoted fields, and rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermill.functions.parsing import DAY_FIRST_DATE
from covermill.operators.validation import (
    LineFormat,
    cast_cells,
    validate_lines,
    with_first_line,
)
from covermill.schemas import EXTRACT_HEADER, EXTRACT_RECORD, RECORD_FIELDS
from covermill.sources.lines import read_csv_cells, read_lines
from covermill.sources.tables import table_path

# Parsing and validation rules, keyed by feed ID.
FEED_FORMATS = {
    1: LineFormat(EXTRACT_RECORD),
    2: LineFormat(
        EXTRACT_RECORD,
        date_pattern=DAY_FIRST_DATE,
        allow_extra_fields=True,
        require_first_field=True,
    ),
}

# Input paths and raw lines, each keyed by feed ID.
FeedLocations = Mapping[int, str]
FeedLines = Mapping[int, DataFrame]

_VERDICT = """
    CASE WHEN raw_line = first_line THEN 'header'
         WHEN raw_line = '' THEN 'empty'
         WHEN reason IS NULL THEN 'accepted'
         ELSE 'rejected' END
"""


def get_archive_locations(
    tables_dir: str, feed_ids: Iterable[int] = FEED_FORMATS
) -> FeedLocations:
    """Return the path of each feed's line archive under ``tables_dir``."""
    return {
        feed_id: table_path(tables_dir, f"extract{feed_id}_lines")
        for feed_id in feed_ids
    }


def read_feeds(spark: SparkSession, feed_locations: FeedLocations) -> FeedLines:
    """Read the raw lines of each feed."""
    return {
        feed_id: read_lines(spark, path) for feed_id, path in feed_locations.items()
    }


def union_feeds(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Union all feeds, adding the feed ID as a leading ``feed`` column."""
    return reduce(
        DataFrame.unionByName,
        (df.selectExpr(f"{feed_id} AS feed", "*") for feed_id, df in feeds.items()),
    )


def validate_feeds(feeds: FeedLines) -> DataFrame:
    """Parse every line into typed fields and add a ``verdict``: header, empty, accepted or rejected.

    Any line equal to its file's first line is a header, because files are often concatenated from parts.
    Rejected lines have a ``reason`` (see :func:`covermill.operators.validation.validate_lines`).
    """
    validated_feeds = {
        feed_id: validate_lines(
            with_first_line(lines, EXTRACT_HEADER), FEED_FORMATS[feed_id]
        )
        for feed_id, lines in feeds.items()
    }
    return (
        union_feeds(validated_feeds)
        .withColumn("verdict", expr(_VERDICT))
        .drop("first_line")
    )


def validate_archive(
    spark: SparkSession, tables_dir: str, feed_ids: Iterable[int] = FEED_FORMATS
) -> DataFrame:
    """Run :func:`validate_feeds` on the line archives under ``tables_dir``."""
    return validate_feeds(
        read_feeds(spark, get_archive_locations(tables_dir, feed_ids))
    )


def select_accepted_records(validated: DataFrame, *metadata_cols: str) -> DataFrame:
    """Select ``metadata_cols`` followed by the ten record fields from the accepted lines."""
    return validated.filter("verdict = 'accepted'").select(
        *metadata_cols, *RECORD_FIELDS
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with the location and error details a sender needs to correct them."""
    return validated.filter("verdict = 'rejected'").select(
        "feed", "line_id", "file_name", "raw_line", "reason", "bad_field"
    )


def load_leniently(
    spark: SparkSession, feed_locations: FeedLocations, date_pattern: str | None = None
) -> DataFrame:
    """Read the feeds as CSV without rejecting rows; values that fail to cast become null.

    Returns ``feed``, ``line_id``, the ten fields and a ``bad_cells`` count. Dates are parsed in
    each feed's own format, unless ``date_pattern`` overrides it for all feeds.
    """
    return union_feeds(
        {
            feed_id: cast_cells(
                read_csv_cells(spark, path, RECORD_FIELDS, header=True),
                EXTRACT_RECORD,
                date_pattern or FEED_FORMATS[feed_id].date_pattern,
            )
            for feed_id, path in feed_locations.items()
        }
    )
