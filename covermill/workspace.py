"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from covermill.filesystem import TemporaryFolder
from covermill.session import is_local

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="covermill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a run with no explicit output location."""
    output_dir = f"{shared_folder(spark)}/covermill/{unique_name(prefix)}"
    log.info("writing to %s", output_dir)
    return output_dir


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a new temporary directory on shared storage, removed when the :func:`scratch_scope` or application ends."""
    temp_dir = TemporaryFolder(spark, f"{shared_folder(spark)}/covermill")
    if scope := _current_scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch tables on exit, so they do not accumulate in a long-running job.

    DataFrames built inside the block must not be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage and giving it a known size."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark).location}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute whole-table aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialized_df, observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df``, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
