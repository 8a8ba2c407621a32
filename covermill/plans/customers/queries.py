"""Named queries on customers, states and the mixed files that contain both.

Each query reads its input from ``tables_dir``. Queries that write use ``output``, which defaults to a new
folder under the shared folder. Customer numbers and state codes are always compared as exact strings.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermill.plans import defaults
from covermill.plans.customers import audits, maintenance, mixed_files, retention
from covermill.sinks.catalog import replace_table
from covermill.sources.tables import read_table, table_path
from covermill.workspace import new_output_folder

log = logging.getLogger(__name__)


def _read_mixed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_files.read_mixed_files(
        spark, table_path(tables_dir, "cust_state_lines")
    )


def _read_records_and_customers(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "insurance_records"), read_table(
        spark, tables_dir, "policyholders"
    )


def mixed_route_by_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify mixed lines as customer, state or unrouted by field count.

    One row per line. Customer lines have five fields and state lines have two, ignoring trailing empty fields.
    """
    routed = mixed_files.route_lines_by_field_count(
        read_table(spark, tables_dir, "cust_state_lines")
    )
    log.info("lines per route: %s", mixed_files.count_lines_by_route(routed))
    return routed


def mixed_route_by_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify mixed lines as customer, state or unrouted by the null pattern of their CSV cells.

    One row per non-blank line. Customer lines have five non-null cells; state lines have none after the second.
    """
    return _read_mixed_lines(spark, tables_dir).select(
        "line_id", "route", *mixed_files.CELLS
    )


def mixed_route_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the mixed lines on which the two routing strategies disagree.

    One row per mismatched line, with both routes. These lines need manual review.
    """
    return mixed_files.find_routing_mismatches(
        read_table(spark, tables_dir, "cust_state_lines")
    )


def customer_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming customers into the customer table, which is initialized from the stored policyholders.

    One row per customer number, with its ``outcome``: inserted, updated or unchanged.
    """
    policyholders = read_table(spark, tables_dir, "policyholders")
    incoming = _read_mixed_lines(spark, tables_dir)
    output = output or new_output_folder(spark, "customers")
    return maintenance.upsert_customers(
        policyholders, mixed_files.select_customers(incoming), output
    )


def customer_history(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    table: str = "customer_versions",
) -> DataFrame:
    """Write each customer's age and profession history to an SCD Type 2 table.

    One row per version, valid from its arrival until the next version arrives. The current version is open-ended.
    """
    versions = maintenance.customer_versions(
        mixed_files.select_customers(_read_mixed_lines(spark, tables_dir))
    )
    return replace_table(
        versions, table, output or new_output_folder(spark, "customer_versions")
    )


def unknown_customer_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List customer numbers in records that match no customer, flagging those that differ only by padding.

    One row per unmatched number, with its record count and first and last business dates.
    """
    return audits.find_unknown_customer_numbers(
        *_read_records_and_customers(spark, tables_dir)
    )


def record_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List records whose state or customer lookup fails only because the join key is padded or lowercase.

    One row per repairable record, with its corrected keys. A corrected key is null if the original is
    already valid or cannot be repaired.
    """
    records, customers = _read_records_and_customers(spark, tables_dir)
    return audits.find_repairable_keys(
        records, read_table(spark, tables_dir, "state_names"), customers
    )


def customers_without_records(
    spark: SparkSession, tables_dir: str, cut_off: date = defaults.ACTIVITY_CUT_OFF
) -> DataFrame:
    """List customers with no records on or after the cut-off date.

    One row per inactive customer number, with its record count and last business date.
    """
    return audits.find_inactive_customers(
        *_read_records_and_customers(spark, tables_dir), cut_off
    )


def lapsed_customer_purge(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    cut_off: date = defaults.ACTIVITY_CUT_OFF,
) -> DataFrame:
    """Purge customers whose latest record predates the cut-off from copies of the history and customer tables.

    One row per customer number in either table, with its row counts in each before and after the purge.
    """
    output = output or new_output_folder(spark, "retained")
    return retention.purge_lapsed_customers(
        *_read_records_and_customers(spark, tables_dir), output, cut_off
    )


def conflicting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List duplicate customer numbers and the join fan-out they would cause.

    One row per duplicated number; ``variants`` is 1 if its rows are exact duplicates.
    """
    return audits.find_duplicate_customers(
        *_read_records_and_customers(spark, tables_dir)
    )


def state_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored and incoming state lists, and count the records each change would affect.

    One row per code in either list or in a record, with its status: same, renamed, new, not_delivered or unlisted.
    """
    records = read_table(spark, tables_dir, "insurance_records")
    states = read_table(spark, tables_dir, "state_names")
    return audits.compare_state_lists(
        records, states, mixed_files.select_states(_read_mixed_lines(spark, tables_dir))
    )
