from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import LongType, StructType

from covermill.sinks.keyed_table import KeyedTable
from tests.helpers import assert_rows, data_files, frame, physical_plan

SCHEMA = StructType().add("key", LongType()).add("value", LongType())


def _is_greater(change, stored):
    return change["value"] > stored["value"]


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, f"{tmp_path}/it's a table", SCHEMA, ["key"])
    keyed_table.create(frame(spark, SCHEMA, [(1, 10), (2, 20), (3, None)]), buckets=3)
    return keyed_table


def test_successive_merges_upsert_rows_and_report_outcomes(spark, table):
    table.merge(
        frame(spark, "key int, value int", [(1, 11), (2, 19), (4, None)]), _is_greater
    )
    expected = [
        (1, 11, "updated"),
        (2, 20, "kept"),
        (3, None, "kept"),
        (4, None, "inserted"),
    ]
    assert_rows(table.read_outcomes("kept"), expected)

    table.merge(frame(spark, SCHEMA, [(2, 21)]), _is_greater)
    expected = [
        (1, 11, "kept"),
        (2, 21, "updated"),
        (3, None, "kept"),
        (4, None, "kept"),
    ]
    assert_rows(
        KeyedTable(spark.newSession(), table.path, SCHEMA, ["key"]).read_outcomes(
            "kept"
        ),
        expected,
    )
    assert spark.catalog.listTables(pattern="keyed*") == []


def test_failed_merge_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="power cut"):
        table.merge(
            frame(spark, SCHEMA, [(1, 11)]),
            lambda *_: raise_error("power cut").cast("boolean"),
        )
    assert_rows(table.read(), [(1, 10), (2, 20), (3, None)])
    table.merge(frame(spark, SCHEMA, [(1, 11)]), _is_greater)
    assert_rows(table.read(), [(1, 11), (2, 20), (3, None)])


def test_merge_shuffles_only_changes_and_writes_one_file_per_bucket(
    spark, table, monkeypatch
):
    plans, original_write = [], KeyedTable._write

    def capture_plan_and_write(self, rows, version):
        plans.append(physical_plan(rows))
        original_write(self, rows, version)

    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    table.merge(
        spark.range(0, 500, 1, 8).selectExpr("id AS key", "id AS value"), _is_greater
    )
    assert plans[0].count("Exchange") == 1 and "Bucketed: true" in plans[0]
    assert len(data_files(f"{table.path}/odd")) == 3


def test_creating_existing_table_or_reading_missing_table_raises(
    spark, table, tmp_path
):
    with pytest.raises(FileExistsError):
        table.create(frame(spark, SCHEMA, []))
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{tmp_path}/absent", SCHEMA, ["key"]).read()
