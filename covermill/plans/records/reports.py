"""Time-series reports on the stored insurance records."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    desc,
    desc_nulls_last,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    month,
    size,
    sort_array,
    sqrt,
    unix_date,
    year,
)

from covermill.functions.times import GREGORIAN_CUTOVER_GAP, date_literal, is_in_dates
from covermill.operators.profiling import histogram_percentiles
from covermill.operators.ranking import top_rows
from covermill.schemas import RECORD_FIELDS
from covermill.sizing import is_small
from covermill.workspace import materialize_with_metrics

# Fields required for a record to be published.
REQUIRED_FIELDS = [name for name in RECORD_FIELDS if name != "dentalonlyplan"]

# Fields likely to be used as partition or join keys.
CANDIDATE_PARTITION_KEYS = [
    "record_id",
    "issuerid",
    "businessdate",
    "statecode",
    "custnum",
]

# Records are normally loaded on the day after their business date.
EXPECTED_DELAY_DAYS = 1

# Lookback in months for the baseline size of a monthly batch. A rolling window tracks a source's growth.
RUN_MONTHS = 5

_YEAR_MONTH_EXPRS = ["year(businessdate) AS yr", "month(businessdate) AS mth"]


def get_latest_records(records_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most recent records in a deterministic order.

    For a large table, first scan only the date column to find the cutoff date. The cutoff is then pushed
    down as a filter so the main scan can skip files with older dates.
    """
    if not is_small(records_df):
        dates_df = records_df.select("businessdate").dropna()
        cutoff_row = (
            top_rows(dates_df, [desc("businessdate")], limit)
            .filter(col("seq_num") == limit)
            .first()
        )
        if cutoff_row and cutoff_row.businessdate not in GREGORIAN_CUTOVER_GAP:
            records_df = records_df.filter(
                col("businessdate") >= date_literal(cutoff_row.businessdate)
            )
    return top_rows(
        records_df,
        [desc_nulls_last("businessdate"), desc("loaded_at"), "record_id"],
        limit,
    )


def compute_daily_volume(
    records_df: DataFrame, reloaded_dates: Collection[date]
) -> DataFrame:
    """Count records and distinct issuers per business date, flagging the dates in ``reloaded_dates``."""
    counts_df = records_df.groupBy("businessdate").agg(
        count("*").alias("records"), count_distinct("issuerid").alias("issuers")
    )
    return counts_df.withColumn(
        "reloaded", is_in_dates(col("businessdate"), reloaded_dates)
    ).fillna({"reloaded": False})


def compute_monthly_state_volume(records_df: DataFrame) -> DataFrame:
    """Count records and distinct customers per state and month, with previous-month and year-to-date record counts."""
    monthly_df = (
        records_df.filter("businessdate IS NOT NULL AND statecode IS NOT NULL")
        .selectExpr("statecode", *_YEAR_MONTH_EXPRS, "custnum")
        .groupBy("statecode", "yr", "mth")
        .agg(count("*").alias("records"), count_distinct("custnum").alias("customers"))
    )
    previous_month_window = (
        Window.partitionBy("statecode")
        .orderBy(expr("yr * 12 + mth"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("statecode", "yr").orderBy("mth")
    return monthly_df.withColumns(
        {
            "previous_records": coalesce(
                F.sum("records").over(previous_month_window), lit(0)
            ),
            "year_to_date": F.sum("records").over(ytd_window),
        }
    )


def compute_load_delays(records_df: DataFrame) -> DataFrame:
    """Compute late record counts and the p99 and maximum load delay in days, per source and business month."""
    group_keys = ["sourcename", "yr", "mth"]
    histogram_df = (
        records_df.filter("businessdate IS NOT NULL")
        .selectExpr(
            "sourcename",
            *_YEAR_MONTH_EXPRS,
            "datediff(date(loaded_at), businessdate) AS delay",
        )
        .groupBy(*group_keys, "delay")
        .count()
    )
    return histogram_percentiles(
        histogram_df,
        group_keys,
        "delay",
        "count",
        {"p99_delay": 99, "max_delay": 100},
        expr("sum(count) AS records"),
        expr(f"sum(if(delay > {EXPECTED_DELAY_DAYS}, count, 0)) AS late_records"),
    )


def detect_volume_anomalies(
    records_df: DataFrame, weeks: int, min_ratio: float, z_threshold: float
) -> DataFrame:
    """Flag dates on which a source's volume deviates from its same-weekday median over the previous ``weeks``.

    An anomaly differs from this baseline by a factor of at least ``min_ratio`` in either direction, and by more
    than ``z_threshold`` standard deviations for a count of that size, so noise in small sources does not trigger
    alerts. Dates without records count as zero. Weekdays with a zero baseline, as for a new source, are skipped.
    A spike that also occurred on the same day of the previous month is treated as a monthly batch and suppressed,
    but only if it is within ``min_ratio`` of the baseline batch size: the lower median of the source's spikes on
    that day of the month over the previous :data:`RUN_MONTHS` months.
    """
    daily_df, metrics = materialize_with_metrics(
        records_df.filter("businessdate IS NOT NULL")
        .groupBy("sourcename", "businessdate")
        .count(),
        last=F.max(unix_date("businessdate")),
    )
    # Exploding each count into the following weeks also creates rows for dates without records.
    lookback_df = (
        daily_df.selectExpr("*", f"explode(sequence(0, {7 * weeks}, 7)) AS days_on")
        .groupBy(
            "sourcename", date_add("businessdate", "days_on").alias("businessdate")
        )
        .agg(
            expr("sum(if(days_on = 0, count, 0)) AS records"),
            expr(
                "sort_array(collect_list(if(days_on > 0, count, NULL)), false) AS earlier"
            ),
        )
    )
    median_expr = f"(nvl(get(earlier, {(weeks - 1) // 2}), 0) + nvl(get(earlier, {weeks // 2}), 0)) / 2 AS usual_records"
    # The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean.
    is_significant = 2 * F.abs(sqrt("records") - sqrt("usual_records")) > z_threshold
    alerts_df = (
        lookback_df.selectExpr("sourcename", "businessdate", "records", median_expr)
        .filter(
            (unix_date("businessdate") <= metrics["last"])
            & (col("usual_records") > 0)
            & is_significant
        )
        .filter(
            greatest("records", "usual_records")
            >= least("records", "usual_records") * min_ratio
        )
        .withColumn(
            "alert",
            expr(
                "if(records = 0, 'silent', if(records < usual_records, 'low', 'high'))"
            ),
        )
    )
    month_index = year("businessdate") * 12 + month("businessdate")
    same_day_window = Window.partitionBy(
        "sourcename", "alert", dayofmonth("businessdate")
    ).orderBy(month_index)
    is_recurring = lag(month_index).over(same_day_window).eqNullSafe(month_index - 1)
    batch_sizes = sort_array(
        collect_list("records").over(same_day_window.rangeBetween(-RUN_MONTHS, -1))
    )
    # Use the lower median: the midpoint of a normal and a duplicated batch would be within tolerance of both.
    median_size = get(batch_sizes, floor((size(batch_sizes) - 1) / 2).cast("int"))
    is_monthly = is_recurring & (
        greatest("records", median_size) < least("records", median_size) * min_ratio
    )
    return (
        alerts_df.withColumn("monthly", is_monthly)
        .filter("NOT (monthly AND alert = 'high')")
        .drop("monthly")
    )


def compute_cohort_retention(records_df: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by cohort (month of first record) and month offset.

    Records are first deduplicated by customer and month, so window partitions are bounded by the number of months.
    """
    customer_months_df = (
        records_df.selectExpr("custnum", "trunc(businessdate, 'month') AS month")
        .dropna()
        .distinct()
    )
    cohorts_df = (
        customer_months_df.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("custnum"))
        )
        .groupBy(
            "first_month",
            expr("int(months_between(month, first_month)) AS months_since"),
        )
        .agg(count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return cohorts_df.withColumn("share", col("customers") / cohort_size)
