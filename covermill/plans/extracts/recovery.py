"""Reprocess quarantined lines with lenient parsing, or export them for their senders to correct."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, trim

from covermill import filesystem
from covermill.formats import JSON_LINES, PLAIN_TEXT
from covermill.functions.parsing import has_csv_width, strict_date, strict_integer
from covermill.operators.validation import with_csv_cells
from covermill.plans.extracts.feeds import FEED_FORMATS
from covermill.schemas import EXTRACT_RECORD, RECORD_FIELDS, RECORD_TEXT_FIELDS
from covermill.session import run_concurrently
from covermill.sinks.files import replace_folder, replace_partitioned_folder
from covermill.sources.tables import read_folder
from covermill.workspace import materialize

_LINEAGE_SCHEMA = "feed int, line_id bigint, file_name string"
QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, raw_line string, reason string, bad_field int"


@dataclass(frozen=True)
class RecoverySummary:
    """Counts of recovered and still-rejected lines from a quarantine replay."""

    recovered_records: int
    still_rejected_lines: int


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected lines from a quarantine directory."""
    return read_folder(spark, path, QUARANTINE_SCHEMA, JSON_LINES)


def reparse_rejected_lines(rejected_df: DataFrame) -> DataFrame:
    """Reparse rejected lines leniently, adding the ten record fields and a ``recovered`` flag.

    Only unambiguous formatting errors are tolerated: quoted commas, trailing commas, spaces around the
    IDs and another feed's date format.
    """
    patterns = dict.fromkeys(
        line_format.date_pattern for line_format in FEED_FORMATS.values()
    )
    typed_columns = {
        "issuerid": strict_integer(trim("issuerid")),
        "issuerid2": strict_integer(trim("issuerid2")),
        "businessdate": coalesce(
            *(strict_date(col("businessdate"), pattern) for pattern in patterns)
        ),
    }
    parsed_df = (
        with_csv_cells(rejected_df, RECORD_FIELDS)
        .withColumns(typed_columns)
        .fillna("", RECORD_TEXT_FIELDS)
    )
    all_parsed = expr(" AND ".join(f"{name} IS NOT NULL" for name in typed_columns))
    return parsed_df.withColumn(
        "recovered", all_parsed & has_csv_width(col("raw_line"), len(RECORD_FIELDS))
    )


def replay_quarantine(rejected_df: DataFrame, output: str) -> RecoverySummary:
    """Reparse rejected lines and write each to ``recovered`` or ``quarantine`` under ``output``."""
    reparsed_df = materialize(reparse_rejected_lines(rejected_df))
    recovered_df = reparsed_df.filter("recovered").select(
        "feed", "line_id", "file_name", *RECORD_FIELDS
    )
    still_rejected_df = reparsed_df.filter("NOT recovered").select(*rejected_df.columns)
    row_counts = run_concurrently(
        rejected_df.sparkSession,
        lambda: replace_folder(recovered_df, f"{output}/recovered"),
        lambda: replace_folder(still_rejected_df, f"{output}/quarantine", JSON_LINES),
    )
    return RecoverySummary(*row_counts)


def read_recovered(spark: SparkSession, output: str) -> DataFrame:
    """Read the recovered records that :func:`replay_quarantine` wrote under ``output``, with their lineage."""
    return read_folder(
        spark, f"{output}/recovered", f"{_LINEAGE_SCHEMA}, {EXTRACT_RECORD.toDDL()}"
    )


def export_rejected_lines(rejected_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the raw rejected lines as text, partitioned by feed and reason, and read it back."""
    lines_df = rejected_df.select("feed", "reason", "raw_line")
    replace_partitioned_folder(lines_df, path, "feed", "reason", file_format=PLAIN_TEXT)
    if not filesystem.has_data(lines_df.sparkSession, path):
        return lines_df.limit(0)
    return read_folder(lines_df.sparkSession, path, lines_df.schema, PLAIN_TEXT).select(
        *lines_df.columns
    )
