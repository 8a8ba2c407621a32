"""Named queries on the stored insurance records.

Each query reads from ``tables_dir`` and never modifies it. Queries that write use ``output``, which
defaults to a new directory under the shared directory. Records are duplicates if all ten fields match.
A cover is keyed by two issuer IDs and a customer number.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermill import filesystem
from covermill.formats import JSON_LINES, delimited_format
from covermill.functions.times import is_in_dates
from covermill.operators import profiling
from covermill.operators.dedup import count_duplicates
from covermill.operators.ranking import sample_per_group
from covermill.plans import defaults
from covermill.plans.extracts.feeds import (
    FEED_FORMATS,
    select_accepted_records,
    validate_archive,
)
from covermill.plans.records import (
    coverage_model,
    covers,
    issuers,
    maintenance,
    reports,
)
from covermill.schemas import RECORD_FIELDS, RECORD_TEXT_FIELDS, TABLES
from covermill.sinks.files import replace_folder
from covermill.sinks.layouts import write_date_partitions, write_shards
from covermill.sources.tables import read_folder, read_if_exists, read_table, table_path
from covermill.workspace import new_output_folder

log = logging.getLogger(__name__)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insurance_records")


def _read_accepted_records(
    spark: SparkSession, tables_dir: str, feeds: Iterable[int] = FEED_FORMATS
) -> DataFrame:
    return select_accepted_records(
        validate_archive(spark, tables_dir, feeds), "feed", "line_id"
    )


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, distinct and duplicate records.

    One row per business date, including null, with the maximum occurrence count of any record.
    """
    return count_duplicates(
        _records(spark, tables_dir), RECORD_FIELDS, by=["businessdate"]
    )


def record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the stored records, keeping the earliest-loaded row.

    One row per distinct record, unchanged, with its occurrence count in ``copies``.
    """
    return maintenance.remove_repeats(_records(spark, tables_dir))


def null_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the records that would be dropped for a null in each required field.

    One row per required field; ``sole_cause`` counts records where it is the only required field missing.
    """
    return profiling.null_profile(_records(spark, tables_dir), reports.REQUIRED_FIELDS)


def record_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the text fields to find empty and padded values that would not match in an equi-join.

    One row per field, including its distinct count and most frequent value.
    """
    return profiling.text_profile(_records(spark, tables_dir), RECORD_TEXT_FIELDS)


def record_partition_profile(
    spark: SparkSession, tables_dir: str, partitions: int = 8
) -> DataFrame:
    """Measure data skew for each candidate partition or join key.

    One row per key and partition; a ``load`` of 1 means the partition holds an even share of the records.
    """
    return profiling.partition_profile(
        _records(spark, tables_dir), reports.CANDIDATE_PARTITION_KEYS, partitions
    )


def late_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure load delays to show how long late records keep arriving for a business date.

    One row per source and business month, with the 99th percentile and maximum delay in days.
    """
    return reports.compute_load_delays(_records(spark, tables_dir))


def source_volume_alerts(
    spark: SparkSession,
    tables_dir: str,
    weeks: int = 5,
    factor: float = 1.6,
    deviations: float = 3.5,
) -> DataFrame:
    """Find business dates on which a source's volume is far from its baseline for that weekday.

    One row per anomalous source and date, flagged as silent, low or high, which suggests a missing, truncated
    or duplicated delivery. Archived records are included if present.
    """
    schema = TABLES["archived_records"]
    archived_df = read_if_exists(
        spark, table_path(tables_dir, "archived_records"), schema
    ).select(*schema.fieldNames())
    records_df = (
        _records(spark, tables_dir)
        .select(*archived_df.columns)
        .unionByName(archived_df)
    )
    return reports.detect_volume_anomalies(records_df, weeks, factor, deviations)


def latest_records_preview(
    spark: SparkSession, tables_dir: str, count: int = 500
) -> DataFrame:
    """Return a deterministic preview of the most recent records.

    Up to ``count`` numbered rows, ordered by business date and then load time, newest first.
    """
    return reports.get_latest_records(_records(spark, tables_dir), count)


def monthly_state_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records and customers by state and month.

    One row per state code and month with records, including previous-month and year-to-date record counts.
    """
    return reports.compute_monthly_state_volume(_records(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of each customer's first record.

    One row per cohort and month offset, with the share of the cohort reported in that month.
    """
    return reports.compute_cohort_retention(_records(spark, tables_dir))


def slice_day_changes(
    spark: SparkSession,
    tables_dir: str,
    dates: tuple[date, date] = defaults.BUSINESS_DATES,
) -> DataFrame:
    """List the covers that differ between an older and a newer business date.

    One row per added, removed or changed cover, identifying its record on each date.
    """
    return covers.diff_covers(_records(spark, tables_dir), *dates)


def cover_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each cover's version history for point-in-time plan lookups by business date.

    One row per interval in which a cover's network, market segment and dental flag were unchanged.
    """
    return covers.build_plan_versions(_records(spark, tables_dir))


def cover_periods(
    spark: SparkSession, tables_dir: str, lapse_days: int = 90
) -> DataFrame:
    """Find the continuous periods in which an issuer reported a customer, to identify lapses.

    One row per customer, issuer and period; a gap of more than ``lapse_days`` ends a period.
    """
    return covers.find_continuous_periods(_records(spark, tables_dir), lapse_days)


def state_review_sample(
    spark: SparkSession, tables_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a sample stratified by state code for manual review, deterministic for a given seed.

    Up to ``size`` rows per raw state code, including null, each with the total record count for that code.
    """
    records_df = _records(spark, tables_dir).select(
        "record_id", "statecode", "networkname", "networkurl"
    )
    return sample_per_group(
        records_df, ["statecode"], "record_id", size, seed, count_as="group_records"
    )


def records_json_export(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export all records as JSON Lines, overwriting the output directory, and read them back.

    One row per record, matching the stored record in every column.
    """
    records_df = _records(spark, tables_dir)
    output = output or new_output_folder(spark, "records_json")
    replace_folder(records_df, output, JSON_LINES)
    return read_folder(spark, output, records_df.schema, JSON_LINES)


def records_delimited_export(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export all records as ~-delimited text, overwriting the output directory, and read them back.

    One row per record. Nulls stay distinct from empty strings; delimiters, quotes and line feeds are preserved.
    """
    records_df = _records(spark, tables_dir).drop("loaded_at")
    output = output or new_output_folder(spark, "records_delimited")
    replace_folder(records_df, output, delimited_format("~"), single_file)
    return read_folder(spark, output, records_df.schema, delimited_format("~"))


def business_date_slices(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    dates: Collection[date] = defaults.BUSINESS_DATES,
) -> DataFrame:
    """Write one CSV partition per selected business date, and read the partitions back.

    One row per record for those dates. Other date partitions under ``output`` are unchanged.
    """
    records_df = _records(spark, tables_dir).drop("loaded_at")
    output = output or new_output_folder(spark, "slices")
    log.info(
        "records per date: %s",
        write_date_partitions(
            records_df, "businessdate", dates, output, delimited_format(",")
        ),
    )
    slices_df = read_if_exists(
        spark, output, f"{records_df.schema.toDDL()}, slice date", delimited_format(",")
    )
    return slices_df.filter(is_in_dates(slices_df["slice"], dates)).drop("slice")


def balanced_export(
    spark: SparkSession, tables_dir: str, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Export the records as evenly sized shards, regardless of data skew.

    One row per record, with its shard number.
    """
    output = output or new_output_folder(spark, "shards")
    log.info(
        "records per shard: %s",
        write_shards(_records(spark, tables_dir), "record_id", shards, output),
    )
    return read_folder(
        spark, output, "record_id bigint, businessdate date, custnum string, shard int"
    )


def current_cover_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None, feed: int = 1
) -> DataFrame:
    """Upsert a feed into the table of each cover's latest record, initialized from the stored history.

    One row per cover, with its ``outcome``: inserted, updated or kept. Late records never overwrite newer ones.
    """
    output = output or new_output_folder(spark, "covers")
    return covers.upsert_covers(
        _records(spark, tables_dir),
        _read_accepted_records(spark, tables_dir, [feed]),
        output,
    )


def records_append_new(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Append new incoming records to the history at ``output``, initialized from the stored history if empty.

    One row per appended record, so a rerun on the same ``output`` returns no rows.
    """
    output = output or new_output_folder(spark, "history")
    if not filesystem.has_data(spark, output):
        replace_folder(_records(spark, tables_dir), output)
    return maintenance.append_new(
        _read_accepted_records(spark, tables_dir), output, defaults.RUN_TIME
    ).select(*RECORD_FIELDS)


def business_date_reload(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    dates: Collection[date] = defaults.BUSINESS_DATES,
    feed: int = 1,
) -> DataFrame:
    """Reload selected date partitions from a feed into ``output``, initialized from the stored history if empty.

    One row per business date in the updated history, with its record and issuer counts.
    """
    output = output or new_output_folder(spark, "history_by_date")
    if not filesystem.has_data(spark, output):
        maintenance.store_by_date(_records(spark, tables_dir), output)
    history_df = maintenance.reload_dates(
        _read_accepted_records(spark, tables_dir, [feed]),
        output,
        dates,
        defaults.RUN_TIME,
    )
    return reports.compute_daily_volume(history_df, dates)


def sql_network_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the ``clean_name`` SQL function and report the spelling variants it merges.

    One row per cleaned network name, with its variant count and most frequent spelling.
    """
    return issuers.find_network_name_variants(_records(spark, tables_dir))


def issuer_protocol_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each issuer's records by URL protocol: HTTPS, HTTP or none.

    One row per issuer, including null, with its number of distinct HTTP URLs.
    """
    return issuers.compute_protocol_shares(_records(spark, tables_dir))


def approx_customers_per_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct customers each issuer has ever covered.

    One row per issuer. The record count is exact; the customer count has a standard error of 1.6%.
    """
    return issuers.estimate_distinct_customers(_records(spark, tables_dir))


def issuer_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group issuers into families, the connected components of the parent-affiliate graph.

    One row per ID in either issuer column. A family is identified by its smallest ID.
    """
    return issuers.find_issuer_families(_records(spark, tables_dir))


def market_coverage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing market segments so that the affected records do not have to be dropped.

    One row per imputed record and per holdout record. Accuracy on the holdout set is logged.
    """
    imputation = coverage_model.impute_market_coverage(_records(spark, tables_dir))
    log.info(
        "held-out accuracy: %s (commonest label: %s)",
        imputation.accuracy,
        imputation.baseline_accuracy,
    )
    return imputation.predictions.withColumnRenamed("predicted", "predicted_coverage")
