"""The enrichment job and related transformations that add state and customer details to records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, month, year

from covermill.formats import PARQUET, UNCOMPRESSED_PARQUET
from covermill.functions.text import clean_name, register_clean_name, url_protocol
from covermill.operators.joins import lookup_join, weighted_join
from covermill.operators.temporal import as_of_join
from covermill.operators.validation import (
    skip_blank_lines,
    skip_first_lines,
    with_csv_cells,
)
from covermill.plans.customers.maintenance import (
    TRACKED_DETAILS,
    build_customer_snapshots,
)
from covermill.plans.customers.mixed_files import (
    select_customers,
    read_mixed_files,
    select_states,
)
from covermill.plans.extracts.feeds import FeedLocations
from covermill.plans.extracts.publishing import read_extract_rows, reshape
from covermill.schemas import RECORD_FIELDS
from covermill.sinks.catalog import write_table_metadata
from covermill.sinks.files import replace_folder
from covermill.sizing import materialize_unless_small


def enrich(records: DataFrame, states: DataFrame, customers: DataFrame) -> DataFrame:
    """Join reshaped extract rows to states and customers, and derive the report's columns.

    Both are inner joins on exact keys: unmatched rows are dropped, and duplicate state or customer
    keys produce one row per match. Incomplete rows are not filtered out beforehand.
    """
    state_names = states.selectExpr("statecode AS stcd", "statedesc")
    joined = lookup_join(records, state_names, ["stcd"], costly_facts=True)
    joined = lookup_join(
        joined,
        customers.select("custnum", *TRACKED_DETAILS),
        ["custnum"],
        costly_facts=True,
    )
    return joined.select(
        "issuerid",
        "issuerid2",
        "issueridcomposite",
        month("businessdate").alias("mth"),
        year("businessdate").alias("yr"),
        "stcd",
        "srcnm",
        "networkname",
        clean_name("networkname").alias("cleannetworkname"),
        "networkurl",
        url_protocol(col("networkurl")).alias("protocal"),
        "custnum",
        "marketcoverage",
        col("sysdt").alias("curdt"),
        col("systs").alias("curts"),
        "statedesc",
        *TRACKED_DETAILS,
    )


def enrich_and_store(
    spark: SparkSession,
    feed_locations: FeedLocations,
    mixed_files_path: str,
    output: str,
    run_time: datetime,
    compress: bool = True,
    feed_dates: bool = False,
) -> int:
    """Overwrite the Parquet directory ``output`` with the enriched extract rows and return the row count.

    Registers the temp views ``extract_records``, ``delivered_customers`` and ``delivered_states`` and
    the function ``clean_name`` for ad hoc SQL queries. Later sessions can query the output as the
    table ``enriched_records``.
    """
    records = reshape(read_extract_rows(spark, feed_locations, feed_dates), run_time)
    mixed_rows = materialize_unless_small(read_mixed_files(spark, mixed_files_path))
    customers = select_customers(mixed_rows)
    states = select_states(mixed_rows)

    records.createOrReplaceTempView("extract_records")
    customers.createOrReplaceTempView("delivered_customers")
    states.createOrReplaceTempView("delivered_states")
    register_clean_name(spark)
    enriched = enrich(records, states, customers)
    row_count = replace_folder(
        enriched, output, PARQUET if compress else UNCOMPRESSED_PARQUET
    )
    write_table_metadata(spark, output, "enriched_records", enriched.schema)
    return row_count


def enrich_keeping_unmatched(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join stored records to states and customers, adding a match flag for each join."""
    state_names = states.selectExpr("statecode", "statedesc", "true AS state_found")
    customer_details = customers.selectExpr(
        "custnum", *TRACKED_DETAILS, "true AS customer_found"
    )
    key_cols = ["record_id", "statecode", "custnum"]
    joined = lookup_join(records.select(*key_cols), state_names, ["statecode"], "left")
    joined = lookup_join(joined, customer_details, ["custnum"], "left")
    flag_cols = ["state_found", "customer_found"]
    return joined.fillna(False, flag_cols).select(
        *key_cols, "statedesc", *TRACKED_DETAILS, *flag_cols
    )


def enrich_point_in_time(
    extract_lines: DataFrame, delivered_customers: DataFrame
) -> DataFrame:
    """Join each extract line to the customer details as of its arrival time, returning exactly one row per line."""
    parsed = with_csv_cells(
        skip_blank_lines(skip_first_lines(extract_lines)), RECORD_FIELDS
    )
    snapshots = build_customer_snapshots(delivered_customers).withColumnRenamed(
        "arrived_at", "known_since"
    )
    lines = parsed.select("line_id", "custnum", "arrived_at")
    joined = as_of_join(lines, snapshots, ["custnum"], "arrived_at", "known_since")
    return joined.select("line_id", "custnum", *TRACKED_DETAILS, "known_since")


def count_enrichment_losses(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count records per source that the inner joins would drop or duplicate, without materializing the fan-out."""
    state_counts = states.groupBy("statecode").agg(count("*").alias("states"))
    customer_counts = customers.groupBy("custnum").agg(count("*").alias("customers"))
    weighted = records.selectExpr("sourcename", "statecode", "custnum", "1L AS weight")
    weighted = weighted_join(weighted, state_counts, ["statecode"], "left").drop(
        "statecode"
    )
    weighted = weighted_join(weighted, customer_counts, ["custnum"], "left").fillna(
        0, ["states", "customers"]
    )
    return weighted.groupBy("sourcename").agg(
        expr("sum(weight) AS records"),
        expr("sum(if(states = 0, weight, 0)) AS no_state"),
        expr("sum(if(customers = 0, weight, 0)) AS no_customer"),
        expr("sum(if(states * customers = 0, weight, 0)) AS lost"),
        expr("sum(if(states * customers > 1, weight, 0)) AS multiplied"),
        expr("sum(states * customers * weight) AS joined_rows"),
    )
