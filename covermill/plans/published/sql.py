"""Publish the delivered records, customers and states as named tables, and run SQL on published data only."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from covermill.functions.text import register_clean_name
from covermill.plans.customers.mixed_files import (
    select_customers,
    read_mixed_files,
    select_states,
)
from covermill.plans.extracts.feeds import FeedLocations
from covermill.plans.extracts.publishing import read_extract_rows
from covermill.schemas import CUSTOMER, RECORD_FIELDS, STATE
from covermill.session import run_concurrently
from covermill.sinks.catalog import register_tables, write_table_metadata
from covermill.sinks.files import replace_folder
from covermill.sizing import materialize_unless_small


def _publish(rows: DataFrame, name: str, output: str) -> int:
    row_count = replace_folder(rows, f"{output}/{name}")
    write_table_metadata(rows.sparkSession, f"{output}/{name}", name, rows.schema)
    return row_count


def publish_deliveries(
    spark: SparkSession,
    extracts: FeedLocations,
    mixed_files: str,
    output: str,
    feed_dates: bool = False,
) -> dict[str, int]:
    """Overwrite the ``records``, ``customers`` and ``states`` tables under ``output`` and return their row counts.

    All extract rows are kept, with unparseable values set to null. Customer and state fields remain strings.
    """
    routed_df = materialize_unless_small(read_mixed_files(spark, mixed_files))
    tables = {
        "records": read_extract_rows(spark, extracts, feed_dates).select(
            "feed", *RECORD_FIELDS
        ),
        "customers": select_customers(routed_df).select(
            *CUSTOMER.fieldNames(), "arrived_at"
        ),
        "states": select_states(routed_df).select(*STATE.fieldNames(), "arrived_at"),
    }
    row_counts = run_concurrently(
        spark, *(partial(_publish, df, name, output) for name, df in tables.items())
    )
    return dict(zip(tables, row_counts))


def run_sql(
    spark: SparkSession, published_dirs: Sequence[str], statement: str
) -> DataFrame:
    """Run a SQL statement against the tables under ``published_dirs`` and return the full result.

    The statement may call ``clean_name``.
    """
    if not register_tables(spark, *published_dirs):
        raise FileNotFoundError(
            f"no table has been published under {', '.join(published_dirs)}"
        )
    register_clean_name(spark)
    return spark.sql(statement)
