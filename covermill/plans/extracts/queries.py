"""Named queries on the delivered extracts.

Each query takes the directory of stored tables. Queries that write overwrite ``output``, which defaults to
a new directory in the shared folder. See :mod:`covermill.plans.extracts.feeds` for the line validation rules.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from covermill.formats import JSON_LINES
from covermill.plans import defaults
from covermill.plans.extracts import audits, cleaning, publishing, recovery
from covermill.plans.extracts.feeds import (
    get_archive_locations,
    validate_archive,
    load_leniently,
    read_feeds,
    rejected_lines,
)
from covermill.schemas import RECORD_FIELDS
from covermill.sinks.files import replace_folder
from covermill.sources.tables import read_table
from covermill.workspace import new_output_folder

log = logging.getLogger(__name__)


def extract_clean_merge(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    dates: Iterable[date] = defaults.BUSINESS_DATES,
) -> DataFrame:
    """Run the cleaning job and return the merged, typed records of both feeds.

    Returns one row per accepted line; duplicates are counted but not removed. The job also quarantines
    rejected lines, writes a slice for each of ``dates``, and logs a summary of the line counts.
    """
    output = output or new_output_folder(spark, "cleaned")
    log.info(
        "%s",
        cleaning.clean_and_merge(
            spark, get_archive_locations(tables_dir), output, dates
        ),
    )
    return cleaning.read_merged(spark, output)


def insurance_curate_publish(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    table: str = "curated_archive",
    run_time: datetime = defaults.RUN_TIME,
    single_file: bool = False,
) -> DataFrame:
    """Run the publishing job and return the curated rows from its catalog table.

    Returns one row per extract line that has no nulls, with a cleaned network name. The same rows are
    published as JSON Lines and as ~-delimited text.
    """
    output = output or new_output_folder(spark, "curated")
    feeds = get_archive_locations(tables_dir)
    log.info(
        "%s",
        publishing.curate_and_publish(
            spark, feeds, output, table, run_time, single_file
        ),
    )
    return spark.table(table)


def extract_stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each feed's lines at every cleaning stage.

    Returns one row per feed with line counts: total, after dropping headers, after dropping empty lines,
    accepted and rejected.
    """
    return audits.stage_counts(validate_archive(spark, tables_dir))


def extract_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rejected lines to a quarantine directory and return them.

    Returns one row per line, with its lineage, rejection reason and, if a field failed to parse, its position.
    """
    output = output or new_output_folder(spark, "quarantine")
    replace_folder(
        rejected_lines(validate_archive(spark, tables_dir)), output, JSON_LINES
    )
    return recovery.read_quarantine(spark, output)


def extract_reject_handback(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rejected lines as plain text for their senders to correct and resubmit.

    Returns one row per line, read back from the output, which is partitioned by feed and reason.
    """
    output = output or new_output_folder(spark, "handback")
    return recovery.export_rejected_lines(
        rejected_lines(validate_archive(spark, tables_dir)), output
    )


def extract_strict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each file would pass a strict (fail-fast) load.

    Returns one row per file, counting the lines a strict load would try to parse and those that would fail.
    """
    return audits.check_strict_load(validate_archive(spark, tables_dir))


def extract_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each file starts with the expected header, and count how often that line repeats.

    Returns one row per file. Cleaning always drops a file's first line, so a missing header causes data loss.
    """
    return audits.check_headers(read_feeds(spark, get_archive_locations(tables_dir)))


def extract_field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each file's lines by field count to detect truncated lines and extra delimiters.

    Returns one row per file and field count, with its share of the file and the first matching line.
    """
    return audits.profile_field_counts(
        read_feeds(spark, get_archive_locations(tables_dir))
    )


def extract_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each file's accepted records whose state or customer is missing from the lookup tables.

    Returns one row per file with an accepted record. Unmatched records pass cleaning, but enrichment
    would drop them.
    """
    states = read_table(spark, tables_dir, "state_names")
    customers = read_table(spark, tables_dir, "policyholders")
    return audits.count_unknown_keys(
        validate_archive(spark, tables_dir), states, customers
    )


def extract_lenient_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse both feeds permissively, setting invalid values to null instead of rejecting the line.

    Returns one row per non-blank line after each file's first; ``bad_cells`` counts the values set to null.
    """
    return load_leniently(spark, get_archive_locations(tables_dir))


def extract_merge_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge and deduplicate the feeds, counting each record's occurrences per feed.

    Returns one row per distinct accepted record. IDs and dates are compared by value; text must match exactly.
    """
    return audits.distinct_records(validate_archive(spark, tables_dir))


def extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the feeds by counting the records present in both and those present in only one.

    Returns one row per business date; duplicate records are counted once.
    """
    return audits.reconcile_feeds(validate_archive(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file in the same feed under a different name.

    Returns one row per file, naming the earliest-arriving file with the same lines in the same order.
    """
    return audits.find_duplicate_files(
        read_feeds(spark, get_archive_locations(tables_dir))
    )


def extract_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each file's overlap with earlier deliveries, which also detects edited or reordered copies.

    Returns one row per file with an accepted line; ``repeated_share`` is 1 for a file with no new data.
    """
    return audits.measure_file_overlap(validate_archive(spark, tables_dir))


def quarantine_replay(
    spark: SparkSession, tables_dir: str, output: str | None = None, feed: int = 1
) -> DataFrame:
    """Reprocess a feed's rejected lines, keeping the unrecoverable ones in quarantine.

    Returns one row per line whose only errors were quoted or trailing commas, padded IDs or the other
    feed's date format.
    """
    output = output or new_output_folder(spark, "replayed")
    log.info(
        "%s",
        recovery.replay_quarantine(
            rejected_lines(validate_archive(spark, tables_dir, [feed])), output
        ),
    )
    return recovery.read_recovered(spark, output).select("line_id", *RECORD_FIELDS)
