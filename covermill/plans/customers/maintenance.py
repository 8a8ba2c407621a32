"""Customer table upserts and SCD Type 2 history. ``incoming`` holds customer lines with their arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from covermill.functions.parsing import strict_integer
from covermill.operators.dedup import first_per_key, last_per_key
from covermill.operators.temporal import build_scd2_versions
from covermill.schemas import CUSTOMER
from covermill.sinks.keyed_table import KeyedTable

# Columns whose change history is needed for reporting.
TRACKED_DETAILS = ["age", "profession"]


def customer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the customer table at ``path``, keyed by customer number."""
    return KeyedTable(spark, path, CUSTOMER, ["custnum"])


def deduplicate_customers(policyholders: DataFrame) -> DataFrame:
    """Keep the row with the highest age for each non-null customer number.

    Ties are broken by profession, last name and first name in ascending order. Nulls sort last.
    """
    sort_keys = [isnull("age"), expr("-bigint(age)")]
    for column in ("profession", "lastname", "firstname"):
        sort_keys += [isnull(column), column]
    return first_per_key(
        policyholders.filter("custnum IS NOT NULL"), ["custnum"], sort_keys
    )


def upsert_customers(
    policyholders: DataFrame, incoming: DataFrame, path: str
) -> DataFrame:
    """Upsert incoming customers into the table at ``path``, and return its rows with their ``outcome``.

    A new table is initialized from ``policyholders``. Each customer's latest line replaces the stored row if
    it differs. Non-integer ages become null. No rows are deleted.
    """
    table = customer_table(policyholders.sparkSession, path)
    if not table.exists():
        table.create(deduplicate_customers(policyholders))
    latest = last_per_key(incoming, ["custnum"], ["arrived_at", "line"])
    updates = latest.withColumn("age", strict_integer(col("age")))
    table.merge(updates, replaces=lambda source, target: source != target)
    return table.read_outcomes(untouched="unchanged")


def build_customer_snapshots(incoming: DataFrame) -> DataFrame:
    """Return the tracked columns per customer and arrival time, keeping the last line if there are duplicates."""
    tracked = incoming.select("custnum", "arrived_at", "line", *TRACKED_DETAILS)
    return last_per_key(tracked, ["custnum", "arrived_at"], ["line"]).drop("line")


def customer_versions(incoming: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per period in which a customer's age and profession were unchanged."""
    return build_scd2_versions(
        build_customer_snapshots(incoming), ["custnum"], "arrived_at", TRACKED_DETAILS
    )
