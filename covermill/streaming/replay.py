"""Replay a stored table through a streaming job in chunks, splitting a backfill into several short runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from covermill import filesystem
from covermill.schemas import TABLES
from covermill.sinks.files import replace_partitioned_folder
from covermill.sources.tables import read_folder, read_table, stream_files, table_path
from covermill.streaming.job import StreamJob


def _ensure_multiple_files(
    job: StreamJob, tables_dir: str, name: str, instalments: int
) -> str:
    """Return the directory to stream from. A single-file table is split once, since a stream cannot stop mid-file."""
    source_path = table_path(tables_dir, name)
    split_dir = f"{job.folder}/instalments"
    if not filesystem.is_file(job.spark, source_path):
        return source_path
    if not filesystem.read_metadata_file(job.spark, f"{split_dir}/_complete"):
        partition_id = monotonically_increasing_id() % instalments
        replace_partitioned_folder(
            read_table(job.spark, tables_dir, name).withColumn("part", partition_id),
            split_dir,
            "part",
        )
        filesystem.write_metadata_file(job.spark, f"{split_dir}/_complete", source_path)
    return split_dir


def replay(
    job: StreamJob, tables_dir: str, name: str, instalments: int = 2
) -> DataFrame:
    """Run a job over a stored table, stopping it after each chunk of files, and return its result.

    The job restarts from its checkpoint, so a failed replay resumes with the unprocessed files.
    """
    if instalments < 1:
        raise ValueError("there must be at least one instalment")
    source_path = _ensure_multiple_files(job, tables_dir, name, instalments)
    schema = TABLES[name]
    file_count = filesystem.count_input_files(
        read_folder(job.spark, source_path, schema)
    )
    stream = stream_files(
        job.spark, source_path, schema, max_files=math.ceil(file_count / instalments)
    )
    stream = stream.select(*schema.fieldNames())
    for _ in range(instalments - 1):
        job.advance(stream)
    return job.catch_up(stream)
