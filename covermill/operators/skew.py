"""Detect hot keys that would overload a single task, and salt them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from covermill.operators.sketches import frequent_items
from covermill.session import get_shuffle_partitions

# Row count at which a key is considered hot, regardless of its share of the table.
MAX_KEY_ROWS_SETTING = "spark.covermill.maxRowsPerKey"

_DEFAULT_MAX_KEY_ROWS = 5_000_000
_MIN_HOT_KEY_ROWS = 100
_SALTS_PER_PARTITION = 4
# A reasonably sized sketch detects keys down to this share. Below it, sample about this many rows per hot key.
_SMALLEST_SKETCHED_SHARE = 0.001
_SAMPLED_ROWS_PER_KEY = 200


def _estimate_hot_key_counts(
    df: DataFrame, keys: Sequence[str], min_share: float, max_rows: int
) -> tuple[dict[int, int], int]:
    """Return estimated row counts by hash for keys reaching ``min_share`` or ``max_rows``, and the total row count."""
    key_hash = xxhash64(*keys)
    sketch_share = max(min_share, _SMALLEST_SKETCHED_SHARE)
    estimates = frequent_items(
        df, key_hash, sketch_share, sketch_share / 4, or_total=True
    ).collect()
    total_rows = estimates[0].total if estimates else 0
    threshold = max(min(min_share * total_rows, max_rows), _MIN_HOT_KEY_ROWS)
    if threshold >= sketch_share * total_rows:
        return {
            row.item: row.estimate
            for row in estimates
            if (row.estimate or 0) >= threshold
        }, total_rows
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / threshold)
    counts = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(col("count") >= 0.8 * fraction * threshold)
    )
    return {
        hash_value: round(count / fraction) for hash_value, count in counts.collect()
    }, total_rows


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their salt counts. ``salts`` is indexed by key hash; all other keys use the single salt 0."""

    key_columns: StructType
    salts: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect keys that would fill half a shuffle partition on their own or that exceed the per-key row limit.

        Salt counts are proportional to row counts. Streaming DataFrames cannot be profiled and yield no hot keys.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        max_rows = int(
            df.sparkSession.conf.get(MAX_KEY_ROWS_SETTING, str(_DEFAULT_MAX_KEY_ROWS))
        )
        key_counts, total_rows = (
            ({}, 0)
            if df.isStreaming
            else _estimate_hot_key_counts(df, keys, 0.5 / num_partitions, max_rows)
        )
        rows_per_salt = max(
            min(total_rows / num_partitions, max_rows) / _SALTS_PER_PARTITION, 1
        )
        return cls(
            df.select(*keys).schema,
            {key: 1 + int(count / rows_per_salt) for key, count in key_counts.items()},
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return expr(self._is_among(self.salts) if self else "false")

    def own_salt(self, salt_source: Column) -> Column:
        """Return the row's salt: ``salt_source`` modulo the salt count of its key."""
        return when(self.is_hot(), pmod(salt_source, self._salt_count())).otherwise(0)

    def all_salts(self) -> Column:
        """Return an array of all salts for the row's key."""
        return sequence(
            lit(0), when(self.is_hot(), self._salt_count() - 1).otherwise(0)
        )

    def _is_among(self, key_hashes: Iterable[int]) -> str:
        # Cast first: hashes depend on the input type, which may differ on the other side of a join.
        cast_keys = ", ".join(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.key_columns
        )
        return f"xxhash64({cast_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"

    def _salt_count(self) -> Column:
        """Return the key's salt count. Uses one IN list per count, as Spark hashes those but scans maps linearly."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in sorted(self.salts.items(), key=lambda entry: -entry[1]):
            hashes_by_count[count].append(key_hash)
        cases = " ".join(
            f"WHEN {self._is_among(key_hashes)} THEN {count}"
            for count, key_hashes in hashes_by_count.items()
        )
        return expr(f"CASE {cases} END" if self else "1")


def deterministic_row_hash(df: DataFrame) -> Column:
    """Hash each row's values with its partition ID, so duplicates from different partitions are spread out too.

    The hash uses no randomness and ignores row order, so a retried task sends its rows to the same partitions.
    """
    return F.hash(*df.columns, spark_partition_id())
