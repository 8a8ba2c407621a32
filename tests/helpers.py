"""Helpers for building small test inputs and comparing results with expected rows or DuckDB output."""

from __future__ import annotations

import importlib.util
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covermill.named_queries import Query
from covermill.schemas import LINES, STORED_RECORD, TABLES
from covermill.sinks.database import Database
from covermill.sizing import BROADCAST_LIMIT_SETTING

ARRIVAL_TIME = datetime(2019, 10, 2, 9, 0)

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_tables(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir, scale))


def arrow_table(schema: StructType, data: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.fieldNames(), row)) for row in data], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, schema: StructType | str, data: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, data), schema)


def make_record(record_id: int, **fields: object) -> tuple:
    """Build a stored record. ``loaded_at`` defaults to ``ARRIVAL_TIME``; other omitted fields are null."""
    values = {"record_id": record_id, "loaded_at": ARRIVAL_TIME, **fields}
    return tuple(values.get(name) for name in STORED_RECORD.fieldNames())


def line_rows(
    files: Mapping[str, Sequence[str]],
    arrival_times: Mapping[str, datetime] | None = None,
) -> list[tuple]:
    lines = [
        (name, (arrival_times or {}).get(name, ARRIVAL_TIME), line)
        for name, content in files.items()
        for line in content
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def lines_frame(
    spark: SparkSession, files: Mapping[str, Sequence[str]], **arrival_times: datetime
) -> DataFrame:
    return frame(spark, LINES, line_rows(files, arrival_times))


def write_parquet(path: Path, schema: StructType, data: Iterable[Sequence]) -> str:
    """Write a Parquet file atomically."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(arrow_table(schema, data), staging_path)
    return str(staging_path.replace(path))


def write_tables(tables_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every stored table as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(tables_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(tables_dir)


def write_text_file(
    path: Path, lines: Iterable[str], arrived_at: datetime = ARRIVAL_TIME
) -> str:
    """Write a text file atomically, with its modification time set to ``arrived_at``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    staging_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    mtime = arrived_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(staging_path, (mtime, mtime))
    return str(staging_path.replace(path))


def embedded_database() -> Database:
    """Return an embedded, in-memory Derby database that opens no network port."""
    return Database("jdbc:derby:memory:tests;create=true")


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is meant to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def data_files(directory: Path | str) -> list[Path]:
    """List the Spark part files under a directory, excluding marker and checksum files."""
    return sorted(Path(directory).rglob("part-*"))


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def sort_rows(data: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, data), key=_sort_key)


def _arrow_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame) -> list[tuple]:
    return _arrow_rows(df.toArrow())


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    _assert_close(rows(df), sort_rows(expected))


def assert_column_mapping(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    expected: Mapping,
    input_type: str = "string",
) -> None:
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = frame(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(rows(input_df.select("value", column_fn(col("value")).alias("result"))))
        == expected
    )


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    return _arrow_rows(run_sql(sql, tables_dir))


def equivalent_sql(query: Query) -> str | None:
    """Return the reference SQL for a named query, or None if it has no exact SQL equivalent."""
    module_name = f"{query.__module__.rpartition('.')[0]}.equivalent_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def _column_types(schema: pa.Schema) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type)) for field in schema
    ]


def _are_identical(actual: pa.Table, expected: pa.Table) -> bool:
    """Check for exact row equality in any order, as a fast path. Nested schemas always return False."""
    if any(pa.types.is_nested(field.type) for field in expected.schema):
        return False
    sort_keys = [(name, "ascending") for name in expected.column_names]
    return (
        actual.cast(expected.schema)
        .sort_by(sort_keys)
        .equals(expected.sort_by(sort_keys))
    )


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(sql, tables_dir)
    actual_types = _column_types(to_arrow_schema(df.schema))
    expected_types = _column_types(expected.schema)
    assert (
        actual_types == expected_types
    ), f"found {actual_types}, expected {expected_types}"
    actual = df.toArrow()
    if not _are_identical(actual, expected):
        _assert_close(_arrow_rows(actual), _arrow_rows(expected))
    return expected.num_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def jobs_started(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Call ``run`` concurrently with the parameters of each selected test that uses the fixture.

    Yields a function that waits for one test case's result. On small tables Spark spends most of its time
    on single-threaded query planning, so this is several times faster than running the cases sequentially.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = [pool.submit(run, **case) for case in cases]
    try:
        yield lambda **case: futures[cases.index(case)].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
