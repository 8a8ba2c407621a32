"""Publish DataFrames as tables that later runs can read by name.

A session's catalog may not outlive its process, so each table directory also holds a metadata file with the
table's name and schema. Later sessions use it to register the table without a metastore. While a table is being
overwritten, its metadata file is absent until the write completes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from covermill import filesystem
from covermill.sinks.files import require_replaceable

_TABLE_METADATA_FILE = "_table.json"
# Maximum subdirectory depth searched during table discovery.
_SEARCH_DEPTH = 2


def write_table_metadata(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> None:
    """Write the name and schema that :func:`register_tables` uses for a fully written Parquet directory."""
    filesystem.write_metadata_file(
        spark,
        f"{path}/{_TABLE_METADATA_FILE}",
        json.dumps({"name": name, "schema": schema.jsonValue()}),
    )


def _ensure_database_exists(spark: SparkSession, name: str) -> None:
    if database := name.rpartition(".")[0]:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite the Parquet table ``name`` or ``database.name`` with ``df``, and return the stored table.

    Creates the database if needed. Writes to ``path`` with a metadata file if given, otherwise to the warehouse.
    """
    spark = df.sparkSession
    _ensure_database_exists(spark, name)
    if path:
        require_replaceable(spark, path)
    # Qualify the path, as the catalog would resolve a relative one against its warehouse directory.
    write_options = {"path": filesystem.qualify_path(spark, path)} if path else {}
    df.write.saveAsTable(name, "parquet", "overwrite", **write_options)
    if "." not in name:
        # A temporary view registered over the old files would shadow the new table.
        spark.catalog.dropTempView(name)
    if path:
        write_table_metadata(spark, path, name, df.schema)
    return spark.table(name)


def _register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    if "." not in name:
        spark.read.schema(schema).parquet(path).createOrReplaceTempView(name)
        return
    _ensure_database_exists(spark, name)
    if spark.catalog.tableExists(name):
        # Only external tables are safe to drop; dropping a managed table would delete its files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is not attached, as the catalog has a table of its own by that name"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path, "parquet", schema)


def register_tables(spark: SparkSession, *root_dirs: str) -> dict[str, str]:
    """Register the tables published in or under ``root_dirs``, and return a mapping of name to location.

    Database-qualified names become external catalog tables; unqualified names become temporary views.
    """
    patterns = [
        f"{root_dir}{'/*' * depth}/{_TABLE_METADATA_FILE}"
        for root_dir in root_dirs
        for depth in range(_SEARCH_DEPTH + 1)
    ]
    locations: dict[str, str] = {}
    for metadata_path in sorted(
        {
            metadata_path
            for pattern in patterns
            for metadata_path in filesystem.glob_paths(spark, pattern)
        }
    ):
        if metadata_json := filesystem.read_metadata_file(spark, metadata_path):
            metadata = json.loads(metadata_json)
            path = metadata_path.removesuffix(f"/{_TABLE_METADATA_FILE}")
            if (existing_path := locations.setdefault(metadata["name"], path)) != path:
                raise FileExistsError(
                    f"both {existing_path} and {path} were published as {metadata['name']}"
                )
            _register_external_table(
                spark, metadata["name"], path, StructType.fromJson(metadata["schema"])
            )
    return locations
