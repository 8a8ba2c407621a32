"""Data retention job that atomically deletes lapsed customers from the history and customer tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    zeroifnull,
)

from covermill import filesystem
from covermill.functions.times import date_literal
from covermill.operators.joins import lookup_join
from covermill.schemas import TABLES
from covermill.session import run_concurrently
from covermill.sinks.catalog import write_table_metadata
from covermill.sinks.files import replace_folder
from covermill.sources.tables import read_table, table_path
from covermill.workspace import materialize_with_metrics

HISTORY = "insurance_records"
CUSTOMERS = "policyholders"


@dataclass(frozen=True)
class RetainedTables:
    """Versioned store under ``path`` that updates the history and customer tables in one atomic commit.

    Versions alternate between two folders and become visible once their commit marker is written. The previous
    version is then truncated so that deleted rows are physically removed. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def _version(self) -> int:
        return max(
            map(int, filesystem.list_names(self.spark, f"{self.path}/versions")),
            default=0,
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def exist(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def read(self) -> dict[str, DataFrame]:
        """Return the current version of both tables, keyed by table name."""
        folder = self._folder(self._version())
        return {
            name: read_table(self.spark, folder, name) for name in (HISTORY, CUSTOMERS)
        }

    def _write(self, tables: Mapping[str, DataFrame], version: int) -> None:
        writes = (
            partial(replace_folder, df, table_path(self._folder(version), name))
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Commit ``tables`` as the next version. They may be derived from the current version."""
        version = self._version() + 1
        self._write(tables, version)
        filesystem.write_metadata_file(
            self.spark, f"{self.path}/versions/{version}", "complete"
        )

    def retire_previous(self) -> None:
        """Truncate the previous version and make the current tables queryable by name in SQL. Idempotent."""
        version = self._version()
        current_tables = self.read()
        if version > 1:
            self._write(
                {name: df.limit(0) for name, df in current_tables.items()}, version - 1
            )
        for name in current_tables:
            write_table_metadata(
                self.spark, table_path(self._folder(version), name), name, TABLES[name]
            )


def _count_rows_per_customer(tables: Mapping[str, DataFrame], suffix: str) -> DataFrame:
    """Count rows per customer number, including null, in both tables with a single aggregation."""
    records = tables[HISTORY].selectExpr("custnum", "businessdate", "true AS is_record")
    customers = tables[CUSTOMERS].selectExpr(
        "custnum", "date(NULL) AS businessdate", "false AS is_record"
    )
    counts = expr(f"count_if(is_record) AS records_{suffix}"), expr(
        f"count_if(NOT is_record) AS listings_{suffix}"
    )
    return (
        records.unionByName(customers)
        .groupBy("custnum")
        .agg(*counts, F.max("businessdate").alias("last_date"))
    )


def purge_lapsed_customers(
    records: DataFrame, customers: DataFrame, path: str, cut_off: date
) -> DataFrame:
    """Delete all rows for customers whose latest business date is before ``cut_off``.

    The tables under ``path`` are initialized from ``records`` and ``customers``. Returns one row per customer
    number present before this run, with a ``purged`` flag and its row counts in each table before and after.
    The after counts are recomputed from the stored tables. Null customer numbers and customers without a dated
    record never lapse. If no customer has lapsed, the current tables are not rewritten.
    """
    store = RetainedTables(records.sparkSession, path)
    if not store.exist():
        store.replace({HISTORY: records, CUSTOMERS: customers})
    tables = store.read()
    has_lapsed = isnotnull("custnum") & coalesce(
        col("last_date") < date_literal(cut_off), lit(False)
    )
    counts_before, metrics = materialize_with_metrics(
        _count_rows_per_customer(tables, "before").withColumn("purged", has_lapsed),
        lapsed=count_if("purged"),
    )
    if metrics["lapsed"]:
        lapsed_customers = counts_before.filter("purged")
        retained = {
            name: lookup_join(df, lapsed_customers, ["custnum"], "left_anti")
            for name, df in tables.items()
        }
        store.replace(
            {name: df.select(*tables[name].columns) for name, df in retained.items()}
        )
    store.retire_previous()

    all_counts = counts_before.unionByName(
        _count_rows_per_customer(store.read(), "after"), allowMissingColumns=True
    )
    count_columns = [
        f"{prefix}_{suffix}"
        for prefix in ("records", "listings")
        for suffix in ("before", "after")
    ]
    sum_exprs = (zeroifnull(F.sum(column)).alias(column) for column in count_columns)
    return all_counts.groupBy("custnum").agg(
        bool_or("purged").alias("purged"), *sum_exprs
    )
