"""Track changes to covers over time. A cover is keyed by a pair of issuer IDs and a customer number."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import StructType

from covermill.functions.times import DAY, date_literal, is_in_dates
from covermill.operators.dedup import last_per_key
from covermill.operators.temporal import sessionize, build_scd2_versions
from covermill.plans.records.maintenance import to_stored_format
from covermill.schemas import (
    COVER_KEY,
    RECORD_FIELDS,
    RECORD_TEXT_FIELDS,
    STORED_RECORD,
)
from covermill.sinks.keyed_table import KeyedTable

_COVER_SCHEMA = StructType([STORED_RECORD[name] for name in RECORD_FIELDS])
_DETAIL_COLUMNS = [name for name in RECORD_TEXT_FIELDS if name not in COVER_KEY]
_PLAN_COLUMNS = ["networkname", "marketcoverage", "dentalonlyplan"]


def cover_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the latest record for each cover."""
    return KeyedTable(spark, path, _COVER_SCHEMA, COVER_KEY)


def _drop_null_keys_and_dates(records: DataFrame) -> DataFrame:
    return records.dropna(subset=[*COVER_KEY, "businessdate"])


def _get_latest_per_cover(records: DataFrame, *tiebreakers: str) -> DataFrame:
    candidates_df = _drop_null_keys_and_dates(records).select(
        *RECORD_FIELDS, *tiebreakers
    )
    return last_per_key(candidates_df, COVER_KEY, ["businessdate", *tiebreakers]).drop(
        *tiebreakers
    )


def upsert_covers(
    history_df: DataFrame, incoming_df: DataFrame, path: str
) -> DataFrame:
    """Upsert incoming records into the cover table at ``path`` and return its rows with their ``outcome``.

    A new table is initialized with each cover's latest record in ``history_df``. An incoming record replaces
    the stored one unless the stored one is newer. Extra columns in ``incoming_df``, such as ``line_id``,
    break ties between incoming records, with the highest values taking precedence.
    """
    table = cover_table(history_df.sparkSession, path)
    if not table.exists():
        table.create(_get_latest_per_cover(history_df, "record_id"))
    lineage_columns = [
        name for name in incoming_df.columns if name not in RECORD_FIELDS
    ]
    changes_df = _get_latest_per_cover(to_stored_format(incoming_df), *lineage_columns)
    table.merge(
        changes_df,
        replaces=lambda source, target: source["businessdate"]
        >= target["businessdate"],
    )
    return table.read_outcomes(untouched="kept")


def diff_covers(records: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the covers that were added, removed or changed between two business dates.

    Uses the record with the highest ID for each cover and date. Both dates are handled in a single
    scan and aggregation to avoid a join.
    """
    date_col = col("businessdate")
    old_lit = date_literal(old_date)
    new_lit = date_literal(new_date)
    record = struct("record_id", struct(*_DETAIL_COLUMNS).alias("details"))
    covers_df = (
        _drop_null_keys_and_dates(
            records.filter(is_in_dates(date_col, [old_date, new_date]))
        )
        .groupBy(*COVER_KEY)
        .agg(
            F.max(when(date_col == old_lit, record)).alias("old"),
            F.max(when(date_col == new_lit, record)).alias("new"),
        )
    )
    return covers_df.filter("old.details IS DISTINCT FROM new.details").selectExpr(
        *COVER_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.record_id AS old_record_id",
        "new.record_id AS new_record_id",
    )


def build_plan_versions(records: DataFrame) -> DataFrame:
    """Build each cover's SCD Type 2 plan history, using the record with the highest ID for each date."""
    valid_df = _drop_null_keys_and_dates(records).select(
        *COVER_KEY, "businessdate", "record_id", *_PLAN_COLUMNS
    )
    daily_df = last_per_key(valid_df, [*COVER_KEY, "businessdate"], ["record_id"])
    return build_scd2_versions(daily_df, COVER_KEY, "businessdate", _PLAN_COLUMNS)


def find_continuous_periods(records: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize records by customer and issuer into periods with no gap longer than ``max_gap_days``."""
    keys = ["custnum", "issuerid"]
    events_df = records.selectExpr(
        *keys, "CAST(businessdate AS TIMESTAMP_NTZ) AS midnight"
    ).dropna()
    periods_df = sessionize(
        events_df, keys, "midnight", max_gap_days * DAY, records=count("*")
    )
    return periods_df.selectExpr(
        *keys,
        "date(started_at) AS covered_from",
        "date(ended_at) AS covered_to",
        "records",
    )
