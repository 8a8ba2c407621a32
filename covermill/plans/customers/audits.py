"""Data quality audits that reconcile insurance records with the customer and state tables.

Each side is reduced to one row per join key before joining, so neither a group account with a third of the
records nor a heavily duplicated customer number can skew a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    isnull,
    lit,
    ltrim,
    trim,
    upper,
)

from covermill.operators.dedup import last_per_key
from covermill.operators.joins import lookup_join
from covermill.sizing import materialize_unless_small


def _summarize_customer_activity(records: DataFrame) -> DataFrame:
    return (
        records.filter("custnum IS NOT NULL")
        .groupBy("custnum")
        .agg(
            count("*").alias("records"),
            F.min("businessdate").alias("first_date"),
            F.max("businessdate").alias("last_date"),
        )
    )


def _get_distinct_customer_numbers(policyholders: DataFrame) -> DataFrame:
    return policyholders.filter("custnum IS NOT NULL").select("custnum").distinct()


def _normalize_customer_number() -> Column:
    return ltrim(trim("custnum"), lit("0"))


def find_unknown_customer_numbers(
    records: DataFrame, policyholders: DataFrame
) -> DataFrame:
    """Return customer numbers that appear in ``records`` but not in ``policyholders``.

    ``padded_match`` is the known customer number, if any, that matches once padding is stripped.
    """
    known_keys = _get_distinct_customer_numbers(policyholders)
    unmatched = _summarize_customer_activity(records).join(
        known_keys, "custnum", "left_anti"
    )
    return unmatched.join(
        known_keys.toDF("padded_match"),
        _normalize_customer_number() == col("padded_match"),
        "left",
    )


def find_repairable_keys(
    records: DataFrame, states: DataFrame, policyholders: DataFrame
) -> DataFrame:
    """Return records with a join key that matches only after normalization, along with the ``repaired_`` keys.

    State codes are trimmed and uppercased; customer numbers are trimmed and stripped of leading zeros.
    """
    rules = {
        "statecode": (upper(trim("statecode")), states),
        "custnum": (_normalize_customer_number(), policyholders),
    }
    has_dirty_key = array_contains(
        array(*(normalized != col(key) for key, (normalized, _) in rules.items())), True
    )
    candidates = repaired = materialize_unless_small(
        records.filter(has_dirty_key).select("record_id", *rules)
    )
    for key, (normalized, lookup) in rules.items():
        known_keys = lookup.select(key).distinct()
        column = f"repaired_{key}"
        unmatched = (
            candidates.select(key, normalized.alias(column))
            .distinct()
            .join(known_keys, key, "left_anti")
        )
        repaired = lookup_join(
            repaired,
            unmatched.join(known_keys.toDF(column), column, "left_semi"),
            [key],
            "left",
        )
    repaired_columns = [f"repaired_{key}" for key in rules]
    return repaired.dropna(how="all", subset=repaired_columns).select(
        *candidates.columns, *repaired_columns
    )


def find_inactive_customers(
    records: DataFrame, policyholders: DataFrame, cut_off: date
) -> DataFrame:
    """Return known customers with no record on or after ``cut_off``, with their record count and last date."""
    joined = _get_distinct_customer_numbers(policyholders).join(
        _summarize_customer_activity(records), "custnum", "left"
    )
    inactive = joined.filter(isnull("last_date") | (col("last_date") < cut_off))
    return inactive.selectExpr(
        "custnum", "coalesce(records, 0) AS records", "last_date"
    )


def find_duplicate_customers(records: DataFrame, policyholders: DataFrame) -> DataFrame:
    """Return duplicate customer numbers and the number of extra rows each would add through join fan-out."""
    duplicates = (
        policyholders.filter("custnum IS NOT NULL")
        .groupBy(*policyholders.columns)
        .count()
        .groupBy("custnum")
        .agg(F.sum("count").alias("listings"), count("*").alias("variants"))
        .filter("listings > 1")
    )
    joined = duplicates.join(
        _summarize_customer_activity(records), "custnum", "left"
    ).fillna({"records": 0})
    return joined.selectExpr(
        "custnum",
        "listings",
        "variants",
        "records",
        "records * (listings - 1) AS surplus_rows",
    )


def compare_state_lists(
    records: DataFrame, stored_states: DataFrame, incoming_states: DataFrame
) -> DataFrame:
    """Compare each state code's stored name with its latest incoming name, and count the records that use it.

    If a code has several stored names, the first in code point order is used.
    """
    existing = stored_states.groupBy("statecode").agg(
        expr("min(statedesc) AS stored_name"), expr("true AS is_stored")
    )
    latest = last_per_key(
        incoming_states, ["statecode"], ["arrived_at", "line"]
    ).selectExpr("statecode", "statedesc AS delivered_name", "true AS is_delivered")
    joined = existing.join(latest, "statecode", "full").join(
        records.groupBy("statecode").count(), "statecode", "full"
    )
    status_expr = """
        CASE WHEN is_stored AND is_delivered THEN if(stored_name <=> delivered_name, 'same', 'renamed')
             WHEN is_delivered THEN 'new'
             WHEN is_stored THEN 'not_delivered'
             ELSE 'unlisted' END AS status
    """
    return joined.filter("statecode IS NOT NULL").selectExpr(
        "statecode",
        status_expr,
        "stored_name",
        "delivered_name",
        "coalesce(count, 0) AS records",
    )
