"""Publish reports to a SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from covermill.session import is_local

# Session settings with this prefix are JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.covermill.jdbc."

# Derby ships with Spark. It runs in-process, so it only works in local mode.
_EMBEDDED_URL = "jdbc:derby:memory:covermill;create=true"
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds credentials and any other Spark JDBC data source options."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """Return the session's configured database, falling back to embedded Derby in local mode, otherwise None."""
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
            return cls(_EMBEDDED_URL) if is_local(spark) else None
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options)

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table over a single JDBC connection."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def count_rows(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        return int(
            self.read_table(
                spark, f"(SELECT COUNT(*) AS n FROM {table}) counted"
            ).first()[0]
        )

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Overwrite a table with ``df`` and return its row count. ``df`` is evaluated at least twice.

        Each task commits independently, so a task that fails just after committing inserts duplicates
        when it is retried. The row count is therefore validated, and the write is retried on a mismatch.
        """
        properties = {"numPartitions": str(self.max_connections), **self.options}
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            df.write.jdbc(self.url, table, "overwrite", properties)
            if self.count_rows(df.sparkSession, table) == expected_count:
                return expected_count
        raise RuntimeError(
            f"table {table} does not hold the {expected_count} rows written to it"
        )
