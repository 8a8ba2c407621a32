"""Helpers for shuffling fingerprints instead of full texts and joining the resulting decisions back to the documents.

Intermediate results that are read twice are materialized in the shared folder, so losing an executor only reruns
its in-flight tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, transform, xxhash64

from covermill.sizing import SizedDataFrame, weigh
from covermill.workspace import scratch_scope

_STAGE_CONF = {
    # Clean up a step's shuffle files as soon as its table is written, instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def _use_stage_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STAGE_CONF}
    try:
        for key, value in _STAGE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_stage(
    spark: SparkSession, build_stage: Callable[[], DataFrame]
) -> SizedDataFrame:
    """Materialize the result of ``build_stage``, then clean up its scratch tables and shuffle files."""
    caller_context = copy_context()
    with scratch_scope(), _use_stage_conf(spark):
        return caller_context.run(weigh, build_stage())


def join_by_size(
    facts: DataFrame, lookup: SizedDataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise a shuffle join with Spark's skew handling."""
    return facts.join(
        lookup.rows.hint(
            "broadcast" if lookup.fits_broadcast else lookup.shuffle_join_hint
        ),
        keys,
        how,
    )


def join_without_broadcast(
    facts: DataFrame, table: SizedDataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a table that scales with the corpus. It is never broadcast, so the plan is the same at any size."""
    return facts.join(table.rows.hint(table.shuffle_join_hint), key, how)


def document_key() -> Column:
    """Return a join key that identifies a document across scans, even if its id is null or shared with another text."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``key`` and ``text`` of each document."""
    return docs.select(document_key().alias("key"), "text")


def join_decisions(docs: DataFrame, decisions: SizedDataFrame) -> DataFrame:
    """Left join documents to ``decisions``, nesting their columns in a ``doc`` struct to avoid name collisions."""
    return join_without_broadcast(
        docs.select(document_key().alias("key"), struct("*").alias("doc")),
        decisions,
        "key",
        "left",
    )


def unpack_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``doc`` struct into top-level columns, adding or replacing the given ``columns``."""
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return df.select(doc.alias("doc")).select("doc.*")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
