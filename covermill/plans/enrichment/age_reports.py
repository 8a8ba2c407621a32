"""Reports on the ages and professions of covered customers.

The reports aggregate records joined to states and customers, where duplicate keys cause fan-out. To
avoid materializing that join, each side is pre-aggregated and the row counts are multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from covermill.functions.parsing import plain_decimal
from covermill.functions.text import url_protocol
from covermill.operators.joins import lookup_join, weighted_join
from covermill.operators.profiling import histogram_percentiles
from covermill.operators.ranking import add_group_row_numbers, top_per_group
from covermill.plans.customers.mixed_files import (
    select_customers,
    read_mixed_files,
    select_states,
)
from covermill.plans.extracts.feeds import FeedLocations, union_feeds
from covermill.schemas import RECORD_FIELDS
from covermill.sizing import materialize_unless_small
from covermill.sources.lines import read_csv_cells

REPORT_KEY = ["statedesc", "protocal", "profession"]
REPORT_SCHEMA = "seq_num int, avgage double, countage bigint, statedesc string, protocal string, profession string"

# Additive measures of the report: joined row count, non-null age count and sum of ages.
AGE_TOTALS = ["countage", "aged_rows", "age_sum"]

_AVERAGE_AGE = "try_divide(age_sum, aged_rows) AS avgage"


def _join_state_names(records: DataFrame, states: DataFrame) -> DataFrame:
    """Return each record's ``custnum``, ``protocal`` and ``statedesc``, weighted by the state's row count."""
    state_counts = states.groupBy("statecode", "statedesc").agg(
        count("*").alias("weight")
    )
    record_keys = records.select(
        "statecode", "custnum", url_protocol(col("networkurl")).alias("protocal")
    )
    return lookup_join(record_keys, state_counts, ["statecode"]).drop("statecode")


def _sum_ages(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        expr("count(*) AS countage"),
        expr("count(age) AS aged_rows"),
        expr("sum(double(age)) AS age_sum"),
    )


def _with_numeric_age(df: DataFrame) -> DataFrame:
    return df.withColumn("age", plain_decimal(col("age")))


def compute_age_totals(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the :data:`AGE_TOTALS` per state, protocol and profession. Ages must be numeric."""
    joined = weighted_join(
        _join_state_names(records, states),
        _sum_ages(customers, "custnum", "profession"),
        ["custnum"],
    )
    return joined.groupBy(*REPORT_KEY).agg(
        *(expr(f"sum(weight * {name}) AS {name}") for name in AGE_TOTALS)
    )


def build_numbered_report(totals: DataFrame) -> DataFrame:
    """Build the published report of average age and row count, numbered per protocol by ascending count.

    The totals are materialized first unless small, so the report is cheap to read more than once.
    """
    numbered = add_group_row_numbers(
        materialize_unless_small(totals),
        ["protocal"],
        ["countage", "statedesc", "profession"],
    )
    return numbered.selectExpr(
        "int(seq_num) AS seq_num", _AVERAGE_AGE, "countage", *REPORT_KEY
    )


def build_report_from_enriched(enriched: DataFrame) -> DataFrame:
    """Build the numbered report from the enrichment job's output."""
    return build_numbered_report(_sum_ages(_with_numeric_age(enriched), *REPORT_KEY))


def build_report_from_files(
    spark: SparkSession, feed_locations: FeedLocations, mixed_files_path: str
) -> DataFrame:
    """Build the numbered report directly from delivered files. Averages exclude non-numeric ages."""
    records = union_feeds(
        {
            feed_id: read_csv_cells(spark, path, RECORD_FIELDS, header=True)
            for feed_id, path in feed_locations.items()
        }
    )
    mixed_rows = materialize_unless_small(read_mixed_files(spark, mixed_files_path))
    return build_numbered_report(
        compute_age_totals(
            records,
            select_states(mixed_rows),
            _with_numeric_age(select_customers(mixed_rows)),
        )
    )


def build_report_with_subtotals(totals: DataFrame) -> DataFrame:
    """Roll up the report with subtotals and a grand total; ``depth`` is the number of grouping columns."""
    rolled_up = totals.rollup(*REPORT_KEY).agg(
        expr(f"{len(REPORT_KEY)} - bit_count(grouping_id()) AS depth"),
        *(F.sum(name).alias(name) for name in AGE_TOTALS),
    )
    return rolled_up.selectExpr("depth", *REPORT_KEY, _AVERAGE_AGE, "countage")


def compute_age_quartiles(
    records: DataFrame, states: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute quartiles of the non-null ages per state and protocol.

    Age has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    age_counts = (
        customers.filter("age IS NOT NULL")
        .groupBy("custnum", "age")
        .agg(count("*").alias("listings"))
    )
    group_cols = ["statedesc", "protocal"]
    histogram = (
        weighted_join(_join_state_names(records, states), age_counts, ["custnum"])
        .groupBy(*group_cols, "age")
        .agg(expr("sum(weight * listings) AS joined_rows"))
    )
    quartiles = {"age_p25": 25, "age_p50": 50, "age_p75": 75}
    row_count = F.sum("joined_rows").alias("countage")
    return histogram_percentiles(
        histogram, group_cols, "age", "joined_rows", quartiles, row_count
    )


def get_top_professions(
    records: DataFrame, states: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` professions by distinct covered customers, per state and market segment."""
    group_cols = ["statedesc", "marketcoverage"]
    with_states = lookup_join(
        records.select("statecode", "marketcoverage", "custnum"),
        states.distinct(),
        ["statecode"],
    )
    professions = customers.select("custnum", "profession").dropna().distinct()
    customer_counts = (
        with_states.select(*group_cols, "custnum")
        .distinct()
        .join(professions, "custnum")
        .groupBy(*group_cols, "profession")
        .agg(count("*").alias("customers"))
    )
    ranked = top_per_group(
        customer_counts, group_cols, [desc("customers"), "profession"], top_n
    )
    return ranked.select(*group_cols, "seq_num", "profession", "customers")
