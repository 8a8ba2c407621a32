"""Read stored tables. Each table is a ``NAME.parquet`` file or directory under a common root."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from covermill import filesystem
from covermill.formats import PARQUET, FileFormat
from covermill.schemas import TABLES
from covermill.session import get_size_setting_bytes

# Approximate micro-batch size for a file backlog, e.g. "200g". If unset, the backlog is read in one micro-batch.
MICRO_BATCH_SIZE_SETTING = "spark.covermill.microBatchSize"

# By default, Spark ignores new files modified more than a week before the latest file.
_UNLIMITED_FILE_AGE = "36500d"
_MAX_PARTITION_PROBES = 4


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a stored table."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read files with an explicit schema. This skips schema inference, so no file is opened during planning."""
    return spark.read.load(path, file_format.source, schema, **file_format.read_options)


def read_if_exists(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read ``path``, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, path):
        return read_folder(spark, path, schema, file_format)
    return spark.read.schema(schema).parquet()


def list_existing_partitions(
    spark: SparkSession, path: str, column: str, values: Iterable[date | int]
) -> list[date | int]:
    """Return the ``values`` of ``column`` that have a partition directory.

    A few values are checked individually; larger sets use a single directory listing.
    """
    values_by_dir = {f"{column}={value}": value for value in sorted(values)}
    if len(values_by_dir) <= _MAX_PARTITION_PROBES:
        return [
            value
            for name, value in values_by_dir.items()
            if filesystem.exists(spark, f"{path}/{name}")
        ]
    return sorted(
        values_by_dir[name]
        for name in filesystem.list_names(spark, path)
        if name in values_by_dir
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Iterable[date | int],
) -> DataFrame:
    """Read the existing Parquet partitions for ``values`` of ``column``, without listing files in any others."""
    partition_paths = [
        f"{path}/{column}={value}"
        for value in list_existing_partitions(spark, path, column, values)
    ]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*partition_paths)
        if partition_paths
        else reader.parquet()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from :data:`covermill.schemas.TABLES` in schema column order, regardless of partitioning."""
    return read_folder(spark, table_path(tables_dir, name), TABLES[name]).select(
        *TABLES[name].fieldNames()
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    source: str = "parquet",
    at_once: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Create a file stream from a directory, glob pattern or single file.

    ``at_once`` reads all pending files in one micro-batch, and ``max_files`` caps the files per micro-batch.
    """
    if filesystem.is_file(spark, location):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent_dir, _, file_name = location.rpartition("/")
        location = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif not at_once and (
        max_bytes := get_size_setting_bytes(spark, MICRO_BATCH_SIZE_SETTING)
    ):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(location, source, schema)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a stored table's existing and newly added files."""
    return stream_files(spark, table_path(tables_dir, name), TABLES[name]).select(
        *TABLES[name].fieldNames()
    )
