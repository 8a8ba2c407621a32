"""Read raw text files as one row per line.

A location is either text (a file, directory or glob pattern) or, if it ends in ``.parquet``, an archive
of lines with the schema :data:`covermill.schemas.LINES`. Every job accepts both. For text,
``file_name`` is the file path, ``arrived_at`` is its modification time in UTC, and ``line_id`` is
the 1-based line number within the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from covermill.functions.times import to_utc_timestamp_ntz
from covermill.operators.joins import lookup_join
from covermill.operators.validation import (
    skip_blank_lines,
    skip_first_lines,
    with_csv_cells,
)
from covermill.schemas import LINES, STOP_WORD
from covermill.sources.tables import read_folder, stream_files
from covermill.workspace import materialize


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "arrived_at"
        ),
        col("value").alias("raw_line"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to rows that come directly from a text scan. Archived lines keep their IDs.

    A file may be read by many tasks, each seeing only its own split. The lines are therefore materialized with
    their positions in each split, then offset using the line counts of preceding splits. No lines are shuffled.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    split_keys = ["file_name", "split_start"]
    indexed_df = materialize(
        lines_df.withColumn("place", monotonically_increasing_id())
    )
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_id = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_id - col("last_place")).alias("shift")
    )
    return (
        lookup_join(indexed_df, offsets_df, split_keys)
        .withColumn("line_id", expr("place + shift"))
        .select(*LINES.fieldNames())
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all lines at ``location``, including empty ones."""
    if _is_archive(location):
        return read_folder(spark, location, LINES).select(*LINES.fieldNames())
    return with_line_ids(_with_file_metadata(spark.read.text(location)))


def stream_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from ``location``. All lines of an input file arrive in the same micro-batch.

    For text input, ``line_id`` is added later, per micro-batch, by :func:`with_line_ids`.
    """
    if _is_archive(location):
        return stream_files(spark, location, LINES, at_once=True)
    return _with_file_metadata(stream_files(spark, location, "value string", "text"))


def read_csv_cells(
    spark: SparkSession, location: str, column_names: Sequence[str], header: bool
) -> DataFrame:
    """Read CSV files, returning ``line_id`` and the leading fields as string columns named by ``column_names``.

    Blank lines are skipped, as is the first line of each file if ``header`` is set. Empty and missing fields
    are null and extra fields are ignored, regardless of how many fields the first line has.
    """
    lines_df = read_lines(spark, location)
    lines_df = skip_blank_lines(skip_first_lines(lines_df) if header else lines_df)
    return with_csv_cells(lines_df, column_names).select("line_id", *column_names)


def read_stop_words(spark: SparkSession, location: str) -> DataFrame:
    """Read stop words from text with one word per line or from a Parquet table with a ``stopword`` column."""
    if _is_archive(location):
        return read_folder(spark, location, STOP_WORD)
    return spark.read.text(location).toDF("stopword")
