from __future__ import annotations

import time
from datetime import date

import pytest

from covermill.formats import delimited_format
from covermill.sinks.catalog import register_tables, replace_table
from covermill.sinks.database import SETTINGS_PREFIX, Database
from covermill.sinks.files import replace_folder
from covermill.sinks.layouts import write_date_partitions, write_shards
from covermill.sources.tables import read_folder
from tests.helpers import (
    assert_rows,
    data_files,
    embedded_database,
    fail_first_attempt,
    frame,
    session_settings,
)

MONDAY = date(2019, 9, 30)
TUESDAY = date(2019, 10, 1)
FRIDAY = date(2019, 10, 4)


def test_task_retry_does_not_duplicate_rows_or_inflate_count(spark, tmp_path):
    assert (
        replace_folder(fail_first_attempt(spark.range(0, 1_000, 1, 2)), str(tmp_path))
        == 1_000
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)), [(row_id,) for row_id in range(1_000)]
    )


def test_refuses_to_overwrite_non_spark_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for wrong_path in (str(tmp_path), str(notes_path)):
        with pytest.raises(FileExistsError, match="notes.txt"):
            replace_folder(spark.range(1), wrong_path)
        with pytest.raises(FileExistsError, match="notes.txt"):
            replace_table(spark.range(1), "mistyped", wrong_path)
    assert notes_path.read_text() == "keep me"


def test_detects_non_spark_file_among_many_part_files(spark, tmp_path):
    for index in range(200):
        (tmp_path / f"part-{index:05}.parquet").touch()
    for name in ("a, b.txt", "notes.txt", "zebra.txt"):
        (tmp_path / name).touch()
        with pytest.raises(FileExistsError, match=name):
            replace_folder(spark.range(1), str(tmp_path))
        (tmp_path / name).unlink()


def test_register_tables_rejects_ambiguous_name_and_preserves_managed_table(
    spark, tmp_path
):
    for subdir in ("one", "two"):
        replace_table(spark.range(1), "attached.twice", f"{tmp_path}/{subdir}")
    with pytest.raises(FileExistsError, match="both"):
        register_tables(spark, str(tmp_path))
    replace_table(spark.range(2), "attached.twice")
    with pytest.raises(FileExistsError, match="of its own"):
        register_tables(spark, f"{tmp_path}/one")
    assert spark.table("attached.twice").count() == 2


def test_replace_table_overwrites_registered_table(spark, tmp_path):
    replace_table(spark.range(1), "republished", str(tmp_path))
    assert list(register_tables(spark, str(tmp_path))) == ["republished"]
    assert replace_table(spark.range(3), "republished", str(tmp_path)).count() == 3


def test_overwrites_only_requested_date_partitions_even_with_no_rows(spark, tmp_path):
    schema = "id int, day date"
    path = str(tmp_path)
    csv_format = delimited_format(",")
    first_df = frame(spark, schema, [(1, MONDAY), (2, TUESDAY), (3, FRIDAY), (4, None)])
    assert write_date_partitions(
        first_df, "day", [MONDAY, TUESDAY], path, csv_format
    ) == {MONDAY: 1, TUESDAY: 1}
    second_df = frame(spark, schema, [(5, FRIDAY), (5, FRIDAY)])
    assert write_date_partitions(
        second_df, "day", [TUESDAY, FRIDAY], path, csv_format
    ) == {TUESDAY: 0, FRIDAY: 2}
    assert_rows(
        read_folder(spark, path, schema, csv_format).drop("slice"),
        [(1, MONDAY), (5, FRIDAY), (5, FRIDAY)],
    )
    assert_rows(
        read_folder(spark, f"{path}/slice={MONDAY}", schema, csv_format), [(1, MONDAY)]
    )


def test_shards_are_balanced_when_ids_share_a_common_factor(spark, tmp_path):
    df = spark.range(0, 160_000, 8).selectExpr("id", "'same' AS value")
    assert (
        len(write_shards(df, "id", 40, str(tmp_path)))
        == len(data_files(tmp_path))
        == 40
    )
    row_counts = write_shards(df, "id", 8, str(tmp_path))
    assert (
        sum(row_counts.values()) == spark.read.parquet(str(tmp_path)).count() == 20_000
    )
    assert list(row_counts.values()) == pytest.approx([2_500] * 8, rel=0.1)


@pytest.mark.parametrize("layout", ["shards", "slices"])
def test_task_writes_incrementally_without_buffering_all_rows(spark, tmp_path, layout):
    def await_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("part-*"))) < 8:
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are held back until the last one has come")
            time.sleep(0.05)

    df = spark.range(0, 80_000, 1, 1).selectExpr(
        "id", "date_add(DATE'2019-10-01', int(id % 8)) AS day"
    )
    instrumented_df = df.mapInArrow(await_files, df.schema)
    days = [date(2019, 10, day) for day in range(1, 9)]
    if layout == "shards":
        row_counts = write_shards(instrumented_df, "id", 8, str(tmp_path))
    else:
        row_counts = write_date_partitions(
            instrumented_df, "day", days, str(tmp_path), delimited_format(",")
        )
    assert len(row_counts) == 8 and sum(row_counts.values()) == 80_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_replace_table_creates_database_and_overwrites_catalog_table(spark):
    replace_table(spark.range(5), "published.example")
    replace_table(frame(spark, "name string", [("only",)]), "published.example")
    assert_rows(spark.sql("SELECT * FROM published.example"), [("only",)])


def test_jdbc_write_overwrites_existing_table(spark):
    database = embedded_database()
    report_rows = [(1, 40.5, "Réseau"), (2, None, None)]
    database.replace_table(spark.range(9), "example")
    assert (
        database.replace_table(
            frame(spark, "n int, age double, name string", report_rows), "example"
        )
        == 2
    )
    assert_rows(database.read_table(spark, "example"), report_rows)


def test_jdbc_write_retries_on_row_count_mismatch(spark, monkeypatch):
    row_counts = iter([4, 3, 4, 4, 4])
    monkeypatch.setattr(Database, "count_rows", lambda *_: next(row_counts))
    assert embedded_database().replace_table(spark.range(3), "doubled") == 3
    with pytest.raises(RuntimeError, match="does not hold"):
        embedded_database().replace_table(spark.range(3), "doubled")


def test_credentials_are_read_from_session_config_and_omitted_from_repr(spark):
    # Dummy credentials for testing only.
    options = {
        "url": "jdbc:example://db.invalid/reports",
        "user": "someone",
        "password": "not-a-real-one",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.from_session(spark)
    assert {"url": database.url, **database.options} == options
    assert not any(value in repr(database) for value in options.values())
