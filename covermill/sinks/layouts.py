"""Write a table as partitions or as evenly sized shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, pmod, xxhash64

from covermill.formats import FileFormat
from covermill.functions.times import date_literal, is_in_dates
from covermill.operators.skew import HotKeys, deterministic_row_hash
from covermill.session import create_isolated_session
from covermill.sinks.files import replace_partitioned_folder, replace_partitions
from covermill.sources.tables import read_folder
from covermill.workspace import unique_name

# Maximum number of shards that a task writes to concurrently.
_SHARDS_PER_TASK = 32


@contextmanager
def _with_concurrent_writers(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` in an isolated session whose tasks keep one file open per output partition to avoid a sort.

    The setting would affect other in-flight writes in the caller's session. An ``Observation`` reports only in
    its own session, so it must be attached inside the ``with`` block.
    """
    session = create_isolated_session(df.sparkSession)
    view_name = unique_name("rows")
    # A task falls back to sorting its remaining rows as soon as it has this many files open.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _SHARDS_PER_TASK + 1)
    df.createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def write_date_partitions(
    df: DataFrame,
    column: str,
    dates: Iterable[date],
    path: str,
    file_format: FileFormat,
) -> dict[date, int]:
    """Overwrite the ``slice=<date>`` partition for each date, even if it has no rows, and return the row counts.

    The files keep their date column, so each partition is self-contained. All partitions are written in
    one scan without a shuffle. Partitions for other dates are unchanged.
    """
    dates = sorted(set(dates))
    if not dates:
        return {}
    observation = Observation()
    count_exprs = [
        count_if(col(column) == date_literal(day)).alias(day.isoformat())
        for day in dates
    ]
    with _with_concurrent_writers(
        df.filter(is_in_dates(col(column), dates)).withColumn("slice", col(column))
    ) as filtered_df:
        replace_partitions(
            filtered_df.observe(observation, *count_exprs),
            path,
            "slice",
            dates,
            file_format,
        )
        row_counts = observation.get
    return {day: row_counts[day.isoformat()] for day in dates}


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Overwrite a Parquet directory with ``df``, partitioned by ``column``.

    Rows are rebalanced by value to limit the files per partition. Hot keys are salted to spread them across tasks.
    """
    salted_df = df.withColumn(
        "_salt", HotKeys.find(df, [column]).own_salt(deterministic_row_hash(df))
    )
    replace_partitioned_folder(
        salted_df.hint("rebalance", column, "_salt").drop("_salt"), path, column
    )


def write_shards(
    df: DataFrame, id_column: str, num_shards: int, path: str
) -> dict[int, int]:
    """Overwrite a Parquet directory with ``num_shards`` roughly equal shards and return their row counts.

    Rows are assigned by a hash of their unique ID, so data skew cannot unbalance the shards and task
    retries are deterministic. With few shards, every task writes to all of them: there is no shuffle or
    sort, and parallelism is not capped by the shard count. With many shards, the rows are rebalanced
    first to avoid small files.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with _with_concurrent_writers(
        df.withColumn("shard", pmod(xxhash64(id_column), num_shards).cast("int"))
    ) as sharded_df:
        output_df = (
            sharded_df
            if num_shards <= _SHARDS_PER_TASK
            else sharded_df.hint("rebalance", "shard")
        )
        replace_partitioned_folder(output_df, path, "shard")
    row_counts = dict(
        read_folder(df.sparkSession, path, f"{id_column} bigint, shard int")
        .groupBy("shard")
        .count()
        .collect()
    )
    return {shard_id: row_counts.get(shard_id, 0) for shard_id in range(num_shards)}
