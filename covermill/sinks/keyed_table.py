"""A bucketed Parquet table that holds one row per key and supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from covermill import filesystem
from covermill.session import get_shuffle_partitions
from covermill.workspace import unique_name

INSERTED, UPDATED = "inserted", "updated"


@dataclass(frozen=True)
class _Version:
    number: int
    buckets: int


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``path``. Keys must be non-null, and concurrent writers are not supported.

    Rows are bucketed by key, so a merge shuffles only the changes and never the existing rows.
    Versions alternate between two directories and become visible only once their commit marker is written,
    so a merge that fails at any point leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest() is not None

    def create(self, df: DataFrame, buckets: int | None = None) -> None:
        """Create the table from ``df`` (one row per key). ``buckets`` defaults to the shuffle partition count."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        version = _Version(0, buckets or get_shuffle_partitions(self.spark))
        initial_df = df.selectExpr(*self.schema.fieldNames(), "string(NULL) AS outcome")
        self._write(initial_df.repartition(version.buckets, *self.keys), version)

    def merge(
        self, changes_df: DataFrame, replaces: Callable[[Column, Column], Column]
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key.

        Rows with new keys are inserted. A matched row replaces the entire target row if
        ``replaces(source, target)`` is true, where each argument is a struct of the non-key columns.
        """
        version = self._current()
        values = struct(
            *(name for name in self.schema.fieldNames() if name not in self.keys)
        )
        target_df = self._read(version).select(*self.keys, values.alias("stored"))
        source_df = changes_df.to(self.schema).select(
            *self.keys, values.alias("change")
        )
        joined_df = target_df.join(
            source_df.repartition(version.buckets, *self.keys), list(self.keys), "full"
        )

        source, target = col("change"), col("stored")
        outcome = when(target.isNull(), INSERTED).when(
            source.isNotNull() & replaces(source, target), UPDATED
        )
        resolved_df = joined_df.withColumns(
            {
                "outcome": outcome,
                "winner": when(outcome.isNull(), target).otherwise(source),
            }
        )
        merged_df = resolved_df.select(*self.keys, "winner.*", "outcome").select(
            *self.schema.fieldNames(), "outcome"
        )
        self._write(merged_df, _Version(version.number + 1, version.buckets))

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable until the second subsequent merge starts."""
        return self._read(self._current()).drop("outcome")

    def read_outcomes(self, untouched: str) -> DataFrame:
        """Return the current rows with their ``outcome`` in the latest merge: inserted, updated or ``untouched``."""
        return self._read(self._current()).fillna({"outcome": untouched})

    def _latest(self) -> _Version | None:
        for number in sorted(
            map(int, filesystem.list_names(self.spark, f"{self.path}/versions")),
            reverse=True,
        ):
            if buckets := filesystem.read_metadata_file(
                self.spark, f"{self.path}/versions/{number}"
            ):
                return _Version(number, int(buckets))
        return None

    def _current(self) -> _Version:
        if version := self._latest():
            return version
        raise FileNotFoundError(f"no table has been created at {self.path}")

    def _location(self, version: _Version) -> str:
        return filesystem.qualify_path(
            self.spark, f"{self.path}/{'odd' if version.number % 2 else 'even'}"
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. Dropping an external table keeps its files.
        """
        table_name = unique_name("keyed")
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(self, df: DataFrame, version: _Version) -> None:
        with self._catalog_entry() as table_name:
            writer = df.write.bucketBy(version.buckets, *self.keys)
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=self._location(version)
            )
        filesystem.write_metadata_file(
            self.spark, f"{self.path}/versions/{version.number}", str(version.buckets)
        )

    def _read(self, version: _Version) -> DataFrame:
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}, outcome STRING) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {version.buckets} BUCKETS LOCATION :location",
                args={"location": self._location(version)},
            )
            return self.spark.table(table_name)
