"""Run Python functions over Arrow batches inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import io
import threading
import typing
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import covermill
from covermill.filesystem import TemporaryFolder, count_input_files, write_bytes
from covermill.sizing import estimated_bytes
from covermill.workspace import shared_folder

# Peak memory is a multiple of the bytes processed at once, so Spark's batches are sliced to this size.
SLICE_BYTES = 4 << 20

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    context = spark.sparkContext
    package_dir = Path(covermill.__file__).parent
    with _ship_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        with zipfile.ZipFile(zip_buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{TemporaryFolder(spark, f'{shared_folder(spark)}/covermill').location}/covermill_tasks.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        context.addPyFile(zip_path)
        _shipped_contexts.add(context)


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a single small file, which would otherwise be processed by one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_mb = estimated_bytes(df) >> 20
    is_single_small_file = count_input_files(df) == 1 and 1 < size_mb < 128
    return df.repartition(min(parallelism, size_mb)) if is_single_small_file else df


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, end) ranges that exceed ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def byte_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    return (
        slice(*bounds)
        for bounds in split_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and arbitrary offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null byte strings to an array of equal length."""
    ship_library(spark)

    def apply_in_slices(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for texts in batches:
            for row_slice in byte_slices(texts):
                yield function(texts[row_slice])

    # Marking the UDF nondeterministic stops Catalyst from evaluating it again for a filter on its result.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()


def map_batches(df: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Flat-map ``function`` over the Arrow record batches of ``df``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (output for batch in batches for output in function(batch)),
        schema,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by the integer ``key`` to about ``target_bytes`` each, without splitting any group."""
    pending: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        target_rows = max(1, target_bytes * len(batch) // max(batch.nbytes, 1))
        split_points = group_starts[
            np.diff(group_starts // target_rows, prepend=-1) > 0
        ].tolist()
        for start, end in pairwise([0, *split_points]):
            if pending or end:
                yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
        pending.append(batch[split_points[-1] if split_points else 0 :])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def group_bounds(batch: pa.RecordBatch, key: str) -> Iterator[tuple[int, int]]:
    """Return the (start, end) of each run of equal values in the integer column ``key``."""
    keys = batch[key].to_numpy()
    return pairwise(
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    )


def map_groups(
    df: DataFrame,
    key: str,
    function: BatchFunction,
    schema: str,
    num_groups: int | None = None,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, grouped and sorted by the integer ``key``.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must ensure that group sizes are bounded.
    For large groups keyed from 0 to ``num_groups - 1``, pass ``num_groups`` to run each in its own task;
    hash partitioning would put several in the same partition.
    """
    ship_library(df.sparkSession)
    partitioned_df = (
        df.repartitionById(num_groups, col(key).cast("int"))
        if num_groups
        else df.repartition(key)
    )
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        lambda batches: (
            output
            for batch in rebatch_by_group(batches, key)
            for output in function(batch)
        ),
        schema,
    )
