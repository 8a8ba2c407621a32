"""The publishing job: reshape the extracts and write the complete rows as a table, JSON and delimited text."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from covermill.formats import JSON_LINES, delimited_format
from covermill.functions.parsing import ISO_DATE
from covermill.functions.text import clean_name, composite_key
from covermill.functions.times import timestamp_literal
from covermill.plans.extracts.feeds import FeedLocations, load_leniently
from covermill.session import run_concurrently
from covermill.sinks.catalog import replace_table
from covermill.sinks.files import replace_folder


@dataclass(frozen=True)
class PublishingSummary:
    """Row counts before and after dropping incomplete rows."""

    rows_read: int
    rows_published: int


def read_extract_rows(
    spark: SparkSession, feed_locations: FeedLocations, feed_dates: bool = False
) -> DataFrame:
    """Read all extract rows with a single shared schema.

    By default only ISO dates are parsed, so day-first dates become null; downstream consumers
    expect this. Set ``feed_dates`` to parse each feed with its own date format instead.
    """
    return load_leniently(spark, feed_locations, None if feed_dates else ISO_DATE)


def reshape(records: DataFrame, run_time: datetime) -> DataFrame:
    """Project records to the published schema: short column names, composite issuer key and run timestamp."""
    run_timestamp = timestamp_literal(run_time)
    return records.select(
        "issuerid",
        "issuerid2",
        composite_key(col("issuerid"), col("issuerid2")).alias("issueridcomposite"),
        "businessdate",
        col("statecode").alias("stcd"),
        col("sourcename").alias("srcnm"),
        "networkname",
        "networkurl",
        "custnum",
        "marketcoverage",
        run_timestamp.cast("date").alias("sysdt"),
        run_timestamp.alias("systs"),
    )


def curate(records: DataFrame) -> DataFrame:
    """Drop rows containing any null and remove special characters from network names."""
    return records.dropna().withColumn("networkname", clean_name("networkname"))


def curate_and_publish(
    spark: SparkSession,
    feed_locations: FeedLocations,
    output: str,
    table: str,
    run_time: datetime,
    single_file: bool = False,
    feed_dates: bool = False,
) -> PublishingSummary:
    """Overwrite the catalog ``table`` and the directories ``table``, ``json`` and ``delimited`` under ``output``.

    The extracts are parsed once and written to the table; both text outputs are exported from it.
    """
    input_metrics = Observation()
    records = reshape(read_extract_rows(spark, feed_locations, feed_dates), run_time)
    published = replace_table(
        curate(records.observe(input_metrics, expr("count(*) AS rows"))),
        table,
        f"{output}/table",
    )
    rows_published, _ = run_concurrently(
        spark,
        lambda: replace_folder(published, f"{output}/json", JSON_LINES),
        lambda: replace_folder(
            published, f"{output}/delimited", delimited_format("~"), single_file
        ),
    )
    return PublishingSummary(input_metrics.get["rows"], rows_published)
