"""The cleaning job: validate the raw extracts, quarantine invalid lines and merge the rest."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermill.formats import JSON_LINES, delimited_format
from covermill.operators.dedup import count_duplicates
from covermill.plans.extracts.audits import stage_counts, check_strict_load
from covermill.plans.extracts.feeds import (
    FeedLocations,
    select_accepted_records,
    validate_feeds,
    read_feeds,
    rejected_lines,
)
from covermill.schemas import EXTRACT_RECORD, RECORD_FIELDS
from covermill.session import run_concurrently
from covermill.sinks.files import replace_folder
from covermill.sinks.layouts import write_date_partitions
from covermill.sources.tables import read_folder
from covermill.workspace import materialize

RECORD_TEXT_FORMAT = delimited_format(",")


class UnloadableFileError(ValueError):
    """Raised in strict mode when a line passes its feed's first check but cannot be parsed."""


@dataclass(frozen=True)
class CleaningSummary:
    """Line and record counts for each stage and output of a cleaning run."""

    stage_counts: list[dict[str, int]]
    quarantined_lines: int
    merged_records: int
    distinct_records: int
    duplicate_records: int
    written_records: int
    slice_records: dict[date, int]


def clean_and_merge(
    spark: SparkSession,
    feed_locations: FeedLocations,
    output: str,
    partition_dates: Iterable[date] = (),
    drop_duplicates: bool = False,
    strict: bool = False,
) -> CleaningSummary:
    """Clean the extracts and write ``quarantine``, ``merged`` and ``slices`` under ``output``.

    Duplicates are always counted, but removed only with ``drop_duplicates``. With ``strict``, a line that
    would fail an all-or-nothing load aborts the job before any output is modified. Lines are parsed once;
    all outputs and counts are derived from that materialized result.
    """
    validated = validate_feeds(read_feeds(spark, feed_locations))
    validated = materialize(
        validated.withColumn(
            "raw_line", expr("if(verdict = 'rejected', raw_line, NULL)")
        )
    )
    if strict and (
        failure := check_strict_load(validated).filter("NOT loadable").first()
    ):
        raise UnloadableFileError(
            f"{failure.file_name} of feed {failure.feed} has {failure.fatal_lines} lines that do not convert"
        )

    merged = select_accepted_records(validated)
    records = materialize(merged.distinct()) if drop_duplicates else merged
    stage_rows, duplicate_stats, quarantined_count, written_count, partition_counts = (
        run_concurrently(
            spark,
            stage_counts(validated, feed_locations).collect,
            count_duplicates(merged, RECORD_FIELDS).first,
            lambda: replace_folder(
                rejected_lines(validated), f"{output}/quarantine", JSON_LINES
            ),
            lambda: replace_folder(records, f"{output}/merged", RECORD_TEXT_FORMAT),
            lambda: write_date_partitions(
                records,
                "businessdate",
                partition_dates,
                f"{output}/slices",
                RECORD_TEXT_FORMAT,
            ),
        )
    )
    return CleaningSummary(
        stage_counts=[row.asDict() for row in stage_rows],
        quarantined_lines=quarantined_count,
        merged_records=duplicate_stats.records,
        distinct_records=duplicate_stats.distinct_records,
        duplicate_records=duplicate_stats.duplicates,
        written_records=written_count,
        slice_records=partition_counts,
    )


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed records that :func:`clean_and_merge` wrote under ``output``."""
    return read_folder(spark, f"{output}/merged", EXTRACT_RECORD, RECORD_TEXT_FORMAT)
