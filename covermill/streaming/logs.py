"""Parquet tables with idempotent micro-batch appends.

Spark replays a micro-batch with the same ID and rows if the job fails before committing it.
Each micro-batch therefore writes to its own partitions, which a retry overwrites.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from covermill import filesystem
from covermill.sinks.files import overwrite_partitions, replace_partitioned_folder
from covermill.sources.tables import read_if_exists, read_partitions


def repartition_by_period(df: DataFrame) -> DataFrame:
    """Rebalance before a write so each period's file count depends on its size, not the number of tasks."""
    return df.hint("rebalance", "period")


def list_periods(spark: SparkSession, path: str) -> list[int]:
    """Return the sorted ``period`` partition values under ``path``."""
    return sorted(
        int(name.removeprefix("period=")) for name in filesystem.list_names(spark, path)
    )


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by micro-batch. ``schema`` is its DDL; streams sharing it each need a unique ``writer``."""

    spark: SparkSession
    path: str
    schema: str
    writer: str = "main"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's rows."""
        df.write.mode("overwrite").parquet(
            f"{self.path}/micro_batch={self.writer}-{batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows from all micro-batches and writers."""
        return read_if_exists(self.spark, self.path, self.schema).drop("micro_batch")


@dataclass(frozen=True)
class PeriodLog:
    """A table partitioned as ``period=<start>/micro_batch=<id>``, so each period can be read independently.

    A period is identified by its start in epoch seconds. ``schema`` is the DDL of the non-partition columns.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> list[int]:
        """Append a micro-batch's rows, which must have a ``period`` column, and return the periods written."""
        observation = Observation()
        observed_df = repartition_by_period(df).observe(
            observation, expr("collect_set(period) AS periods")
        )
        overwrite_partitions(
            observed_df.withColumn("micro_batch", lit(batch_id)),
            self.path,
            "period",
            "micro_batch",
        )
        return sorted(observation.get["periods"])

    def start_over(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire log with a micro-batch's rows."""
        replace_partitioned_folder(
            df.withColumn("micro_batch", lit(batch_id)),
            self.path,
            "period",
            "micro_batch",
        )

    def periods(self) -> list[int]:
        """Return the periods that contain rows."""
        return list_periods(self.spark, self.path)

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (all by default), including the ``period`` and ``micro_batch`` columns."""
        schema = f"{self.schema}, period bigint, micro_batch bigint"
        if periods is None:
            return read_if_exists(self.spark, self.path, schema)
        return read_partitions(self.spark, self.path, schema, "period", periods)
