"""Write DataFrames to directories. Writes overwrite existing output, so jobs are safe to rerun."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from covermill import filesystem
from covermill.formats import PARQUET, FileFormat


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but Spark output, as an overwrite would delete it."""
    for name in filesystem.list_names(spark, path):
        if not (name.startswith("part-") or "=" in name):
            raise FileExistsError(
                f"{path} is not replaced, as it holds {name}, which no job has written"
            )


def _build_writer(
    df: DataFrame, file_format: FileFormat, single_file: bool = False
) -> DataFrameWriter:
    writer = df.write.format(file_format.source).mode("overwrite")
    return writer.options(
        maxRecordsPerFile=0 if single_file else file_format.rows_per_file,
        **file_format.write_options,
    )


def replace_folder(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    single_file: bool = False,
) -> int:
    """Overwrite a directory with ``df`` and return the row count observed during the write.

    ``single_file`` is for small exports: upstream stages stay parallel, but a single task writes the output.
    """
    require_replaceable(df.sparkSession, path)
    observation = Observation()
    observed_df = (df.repartition(1) if single_file else df).observe(
        observation, expr("count(*) AS rows")
    )
    _build_writer(observed_df, file_format, single_file).save(path)
    return observation.get["rows"]


def replace_partitioned_folder(
    df: DataFrame, path: str, *columns: str, file_format: FileFormat = PARQUET
) -> None:
    """Overwrite an entire directory with ``df``, partitioned by ``columns``."""
    require_replaceable(df.sparkSession, path)
    _build_writer(df, file_format).save(
        path, partitionBy=list(columns), partitionOverwriteMode="static"
    )


def overwrite_partitions(
    df: DataFrame, path: str, *columns: str, file_format: FileFormat = PARQUET
) -> None:
    """Dynamically overwrite only the partitions present in ``df``, committing once all tasks have succeeded."""
    _build_writer(df, file_format).save(
        path, partitionBy=list(columns), partitionOverwriteMode="dynamic"
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Iterable[date | int],
    file_format: FileFormat = PARQUET,
) -> None:
    """Like :func:`overwrite_partitions`, but also truncate any partition in ``values`` that has no rows in ``df``.

    Each truncation runs a Spark job, so callers with many values should pass only previously written partitions.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, collect_set(col(column).cast("string")).alias("filled")
    )
    overwrite_partitions(observed_df, path, column, file_format=file_format)
    for value in sorted(
        {str(value) for value in values} - set(observation.get["filled"])
    ):
        _build_writer(df.drop(column).limit(0), file_format).save(
            f"{path}/{column}={value}"
        )
