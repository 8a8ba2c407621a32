"""Idempotent loads of incoming records into the history table.

The history is a Parquet directory, either unpartitioned or partitioned by business date. ``incoming_df``
holds accepted extract records, as returned by :func:`covermill.plans.extracts.feeds.select_accepted_records`.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, xxhash64

from covermill import filesystem
from covermill.functions.parsing import empty_to_null
from covermill.functions.times import is_in_dates, timestamp_literal
from covermill.operators.dedup import first_per_key
from covermill.operators.ranking import add_row_numbers, sort_and_checkpoint
from covermill.schemas import RECORD_FIELDS, RECORD_TEXT_FIELDS, STORED_RECORD
from covermill.session import run_concurrently
from covermill.sinks.files import replace_partitions
from covermill.sinks.layouts import write_partitioned
from covermill.sources.tables import read_folder, read_partitions
from covermill.workspace import materialize, materialize_with_metrics

_MAX_RECORD_ID = 2**63 - 1


def to_stored_format(incoming_df: DataFrame) -> DataFrame:
    """Convert incoming records to the history format: bigint issuer IDs and nulls instead of empty strings."""
    id_columns = {name: col(name).cast("bigint") for name in ("issuerid", "issuerid2")}
    return incoming_df.withColumns(
        id_columns | {name: empty_to_null(name) for name in RECORD_TEXT_FIELDS}
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history at ``path``, whether or not it is partitioned by business date."""
    return read_folder(spark, path, STORED_RECORD).select(*STORED_RECORD.fieldNames())


def store_by_date(records_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the given stored records, partitioned by business date."""
    write_partitioned(records_df, "businessdate", path)


def _is_partitioned_by_date(spark: SparkSession, path: str) -> bool:
    return any(
        name.startswith("businessdate=") for name in filesystem.list_names(spark, path)
    )


def _assign_record_ids(
    records_df: DataFrame, history_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Assign record IDs unused in ``history_df``, ordered by field values so they do not depend on partitioning.

    IDs continue from the current maximum. If that would overflow, the lowest unused positive IDs are assigned.
    """
    spark = records_df.sparkSession
    sorted_df, (max_id, history_count) = run_concurrently(
        spark,
        lambda: sort_and_checkpoint(
            records_df.select(*RECORD_FIELDS), ["businessdate", *RECORD_FIELDS]
        ),
        history_df.selectExpr("nvl(max(record_id), 0)", "count(*)").first,
    )
    numbered_df = add_row_numbers(sorted_df, "serial")
    new_count = sorted_df.count()
    if max_id + new_count <= _MAX_RECORD_ID:
        with_ids_df = numbered_df.withColumn("record_id", col("serial") + max_id)
    else:
        candidate_ids_df = spark.range(1, history_count + new_count + 1).toDF(
            "record_id"
        )
        unused_ids_df = candidate_ids_df.join(
            history_df.select("record_id").hint("merge"), "record_id", "left_anti"
        )
        with_ids_df = numbered_df.join(
            add_row_numbers(
                sort_and_checkpoint(unused_ids_df, ["record_id"]), "serial"
            ).hint("merge"),
            "serial",
        )
    return with_ids_df.select(
        "record_id", *RECORD_FIELDS, timestamp_literal(loaded_at).alias("loaded_at")
    )


def remove_repeats(records_df: DataFrame) -> DataFrame:
    """Deduplicate stored records, keeping the earliest-loaded row and its occurrence count in ``copies``."""
    # This is a sort-based aggregation, and a leading hash column short-circuits nearly all key comparisons.
    hashed_df = records_df.withColumn("_hash", xxhash64(*RECORD_FIELDS))
    return first_per_key(
        hashed_df,
        ["_hash", *RECORD_FIELDS],
        ["loaded_at", "record_id"],
        count_as="copies",
    ).drop("_hash")


def append_new(incoming_df: DataFrame, path: str, loaded_at: datetime) -> DataFrame:
    """Append incoming records that are not already in the history at ``path``, and return the appended rows.

    Only history rows for the incoming business dates are compared. Both sides are unioned and aggregated,
    which makes the comparison null-safe and collapses duplicates before the shuffle.
    """
    spark = incoming_df.sparkSession
    history_df = read_history(spark, path)
    staged_df, metrics = materialize_with_metrics(
        to_stored_format(incoming_df), dates=expr("collect_set(string(businessdate))")
    )
    existing_df = history_df.filter(
        is_in_dates(col("businessdate"), map(date.fromisoformat, metrics["dates"]))
    )
    new_df = (
        staged_df.selectExpr(*RECORD_FIELDS, "false AS held")
        .unionByName(existing_df.selectExpr(*RECORD_FIELDS, "true AS held"))
        .groupBy(*RECORD_FIELDS)
        .agg(bool_or("held").alias("held"))
        .filter("NOT held")
    )
    inserts_df = _assign_record_ids(new_df, history_df, loaded_at)
    inserts_df.write.parquet(
        path, "append", "businessdate" if _is_partitioned_by_date(spark, path) else None
    )
    return inserts_df


def reload_dates(
    incoming_df: DataFrame, path: str, dates: Collection[date], loaded_at: datetime
) -> DataFrame:
    """Overwrite the history partitions for ``dates``, clearing any that have no incoming records.

    Returns the updated history. Other partitions are not rewritten. New IDs depend only on the incoming
    records and the IDs in the other partitions, so the reload is idempotent.
    """
    spark = incoming_df.sparkSession
    if filesystem.has_data(spark, path) and not _is_partitioned_by_date(spark, path):
        raise ValueError(f"the history at {path} is not divided by business date")
    is_reload_date = coalesce(is_in_dates(col("businessdate"), dates), lit(False))
    unchanged_df = read_history(spark, path).filter(~is_reload_date)
    reloaded_df = _assign_record_ids(
        materialize(to_stored_format(incoming_df).filter(is_reload_date)),
        unchanged_df,
        loaded_at,
    )
    replace_partitions(reloaded_df, path, "businessdate", dates)
    return unchanged_df.unionByName(
        read_partitions(spark, path, STORED_RECORD, "businessdate", dates)
    )
