"""Named queries that join records to states and customers. Each takes the directory of stored tables.

Join keys are compared as exact strings and nulls never match. Unless a query says otherwise, unmatched
records are dropped, and duplicate state or customer keys make a record count once per match.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from covermill.plans import defaults
from covermill.plans.customers.mixed_files import select_customers, read_mixed_files
from covermill.plans.enrichment import age_reports, enrich
from covermill.plans.extracts.feeds import get_archive_locations
from covermill.sinks.database import SETTINGS_PREFIX, Database
from covermill.sources.tables import read_table, table_path
from covermill.workspace import new_output_folder

log = logging.getLogger(__name__)


def _read_input_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, tables_dir, name)
        for name in ("insurance_records", "state_names", "policyholders")
    ]


def insurance_enrich_store(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    run_time: datetime = defaults.RUN_TIME,
    compress: bool = True,
) -> DataFrame:
    """Run the enrichment job and return the stored extract rows with their state and customer details.

    One row per combination of extract line, matching state line and matching customer line in the delivered files.
    """
    output = output or new_output_folder(spark, "enriched")
    mixed_files_path = table_path(tables_dir, "cust_state_lines")
    row_count = enrich.enrich_and_store(
        spark,
        get_archive_locations(tables_dir),
        mixed_files_path,
        output,
        run_time,
        compress,
    )
    log.info("enriched rows: %d", row_count)
    return spark.read.parquet(output)


def age_profession_report(
    spark: SparkSession,
    tables_dir: str,
    database: Database | None = None,
    table: str = "age_report",
) -> DataFrame:
    """Compute average age and row count per state, protocol and profession, and publish them to a database.

    One row per group in the delivered files, numbered within each protocol by ascending row count.
    ``database`` defaults to the one in the session config (see ``Database.from_session``).
    """
    mixed_files_path = table_path(tables_dir, "cust_state_lines")
    report = age_reports.build_report_from_files(
        spark, get_archive_locations(tables_dir), mixed_files_path
    )
    if database := database or Database.from_session(spark):
        log.info(
            "rows published to %s: %d", table, database.replace_table(report, table)
        )
    else:
        log.warning(
            "the report is not published to a database, as %surl is not set",
            SETTINGS_PREFIX,
        )
    return report


def enrich_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich stored records with state and customer details, keeping unmatched records.

    At least one row per record; ``state_found`` and ``customer_found`` distinguish no match from a null value.
    """
    return enrich.enrich_keeping_unmatched(*_read_input_tables(spark, tables_dir))


def enrich_as_of_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each line of feed 1 with the customer details as of its arrival time.

    Exactly one row per data line; later customer corrections neither change nor duplicate it.
    """
    customers = select_customers(
        read_mixed_files(spark, table_path(tables_dir, "cust_state_lines"))
    )
    return enrich.enrich_point_in_time(
        read_table(spark, tables_dir, "extract1_lines"), customers
    )


def enrich_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stored records that enrichment would drop or duplicate.

    One row per reporting source, with dropped records by cause and the row count the joins would produce.
    """
    return enrich.count_enrichment_losses(*_read_input_tables(spark, tables_dir))


def age_report_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ages over the stored history, with subtotals per protocol and state and a grand total.

    One row per group; ``depth`` ranges from 3 (state, protocol, profession) to 0 (grand total).
    """
    return age_reports.build_report_with_subtotals(
        age_reports.compute_age_totals(*_read_input_tables(spark, tables_dir))
    )


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute age quartiles over the stored history; outliers like 999 affect them less than an average.

    One row per state and protocol. Despite the name, the quartiles are exact because they use an age histogram.
    """
    return age_reports.compute_age_quartiles(*_read_input_tables(spark, tables_dir))


def top_professions_per_state(
    spark: SparkSession, tables_dir: str, count: int = 3
) -> DataFrame:
    """Return the professions with the most covered customers in each state and market segment.

    Up to ``count`` ranked rows per state and segment; a customer with multiple records is counted once.
    """
    return age_reports.get_top_professions(
        *_read_input_tables(spark, tables_dir), count
    )
