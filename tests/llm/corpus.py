"""Test corpus helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame, sort_rows, rows, sample_tables

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key doc row count size digest node start length item bin hash number repeated leads match ticket window a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "é" * 3,
    "😀 中文 é",
    "1234 !?",
    "x\r\ny\tz\x0b\x0c",
    "a b ",
]


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    records = list(
        enumerate(texts) if doc_ids is None else zip(doc_ids, texts, strict=True)
    )
    return frame(spark, "doc_id long, text string", records)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("own").alias(name)
            for name in [*CONFLICTING_COLUMNS, *extra_columns]
            if name not in df.columns
        ),
    )


def preserves_conflicting_columns(df: DataFrame, *excluded_columns: str) -> bool:
    quoted_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in excluded_columns
    ]
    return set(rows(df.select(*quoted_columns))) == {("own",) * len(quoted_columns)}


def sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_tables(scale)}/{table}.parquet").to_pylist()


def assert_matches_corpus_sql(
    df: DataFrame, sql: str, tables_dir: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows(df) == sort_rows(zip(*expected.to_pydict().values())) != []
