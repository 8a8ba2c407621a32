"""Estimate and measure DataFrame sizes to choose join strategies and decide when to materialize."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from covermill.session import get_shuffle_partitions, get_size_setting_bytes
from covermill.workspace import materialize, materialize_with_metrics

# Overrides the maximum size at which a table is considered small, e.g. "64m".
BROADCAST_LIMIT_SETTING = "spark.covermill.broadcastLimit"

_DEFAULT_THRESHOLD_BYTES = 10 * 1024 * 1024
_ALWAYS_SMALL_BYTES = 64 * 1024
# The broadcast limit applies to compressed files; uncompressed rows may be this many times larger.
_DECOMPRESSION_FACTOR = 4
# Maximum uncompressed partition size for building a hash table, which cannot spill.
_HASH_TABLE_BYTES = 32 * 1024 * 1024
_MAX_FAN_IN_TASKS = 8_192


def broadcast_limit(spark: SparkSession) -> int:
    """Return the limit in bytes: the override if set, otherwise Spark's broadcast threshold with a 64 KiB floor."""
    override = get_size_setting_bytes(spark, BROADCAST_LIMIT_SETTING)
    if override is not None:
        return override
    threshold = get_size_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return (
        _DEFAULT_THRESHOLD_BYTES
        if threshold is None
        else max(threshold, _ALWAYS_SMALL_BYTES)
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is small enough to recompute it cheaply. Runs no Spark job.

    This does not make it safe to broadcast: a small file can decompress to any size. Use :func:`weigh` for that.
    """
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is cheap to recompute."""
    return df if is_small(df) else materialize(df)


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to cap its partition count, without shuffling or dropping rows.

    Use this when every task sends a partial result, such as a sketch or its top rows, to a single receiver.
    A scan of a million splits would otherwise overload that receiver.
    """
    return df.coalesce(_MAX_FAN_IN_TASKS)


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its measured size.

    Estimates are unreliable for small aggregates of large inputs and for highly compressed files.
    """

    rows: DataFrame
    row_count: int
    unpacked_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.unpacked_bytes <= _DECOMPRESSION_FACTOR * broadcast_limit(
            self.rows.sparkSession
        )

    @property
    def shuffle_join_hint(self) -> str:
        """Shuffle hash join (no sort) if an average partition fits in memory, otherwise sort-merge (can spill)."""
        bytes_per_partition = self.unpacked_bytes / get_shuffle_partitions(
            self.rows.sparkSession
        )
        return "shuffle_hash" if bytes_per_partition <= _HASH_TABLE_BYTES else "merge"


def _struct_size_sql(prefix: str, schema: StructType) -> str:
    quoted_fields = (
        (f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    )
    return " + ".join(["8L", *(_value_size_sql(*field) for field in quoted_fields)])


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's in-memory size: 8 bytes plus any variable-length payload."""
    if isinstance(data_type, StructType):
        return _struct_size_sql(f"{expr}.", data_type)
    if isinstance(data_type, ArrayType):
        payload_size = f"aggregate({expr}, 8L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, (StringType, BinaryType, MapType)):
        payload_size = (
            f"octet_length(string({expr}))"
            if isinstance(data_type, MapType)
            else f"octet_length({expr})"
        )
    else:
        return "8L"
    return f"8L + coalesce({payload_size}, 0)"


def _measures(df: DataFrame) -> dict[str, Column]:
    row_size_sql = _struct_size_sql("", df.schema)
    return {
        "row_count": F.expr("count(*)"),
        "unpacked_bytes": F.expr(f"nvl(sum({row_size_sql}), 0)"),
    }


def measure_size_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[SizedDataFrame, dict[str, Any]]:
    """Like :func:`weigh`, but also compute global aggregates in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, **_measures(df), **aggregates
    )
    return (
        SizedDataFrame(
            materialized_df, metrics.pop("row_count"), metrics.pop("unpacked_bytes")
        ),
        metrics,
    )


def weigh(df: DataFrame) -> SizedDataFrame:
    """Materialize ``df`` and measure its row count and uncompressed size in the same pass."""
    return measure_size_with_metrics(df)[0]


def measure_size_without_materializing(df: DataFrame) -> SizedDataFrame:
    """Measure a DataFrame that is cheaper to recompute than to materialize."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in _measures(df).items())
    )
    observed_df.write.save(format="noop", mode="overwrite")
    return SizedDataFrame(df, **observation.get)
