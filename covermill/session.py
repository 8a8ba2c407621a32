"""SparkSession setup for the CLI, and utilities that work with any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that can only be set at application startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tuning defaults, applied unless the cluster or caller overrides them. Results do not depend on them,
# so the library also works with an externally created session.
_TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_defaults_lock = Lock()


def _get_local_tuning_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one partition per core, and a low open cost as local files are cheap to open."""
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "1m",
    }


def build_session(
    app_name: str = "covermill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_settings = spark.conf.getAll
    for key, value in (_TUNING_SETTINGS | _get_local_tuning_settings(spark)).items():
        if key not in existing_settings:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Holds a lock, so keep the block short."""
    with _defaults_lock:
        missing_keys = settings.keys() - spark.conf.getAll.keys() if settings else ()
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings as ``spark`` but none of its temporary views or functions."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_setting_bytes(spark: SparkSession, key: str) -> int | None:
    """Parse a size setting such as ``500``, ``64m`` or ``2GB`` into bytes, or return None if it is unset."""
    raw_value = spark.conf.get(key, None)
    if raw_value is None:
        return None
    if not (
        size_match := re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", raw_value.strip().lower())
    ):
        raise ValueError(f"{key} must be a size such as 64m, not {raw_value!r}")
    return int(size_match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(size_match[2])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job can start while another's last tasks finish.

    Returns the results in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
