"""Test that table maintenance jobs preserve unaffected data and are idempotent."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from covermill.plans.chats import queries as chats
from covermill.plans.customers import queries as customers
from covermill.plans.records import maintenance
from covermill.plans.records import queries as records
from covermill.schemas import RECORD_FIELDS
from covermill.sources.tables import read_table
from tests.deliveries import (
    ASH_RECORD,
    BIRCH_RECORD,
    EXTRACT1,
    EXTRACT2,
    FIRST,
    MIXED,
    OAK_RECORD,
    SECOND,
)
from tests.helpers import (
    assert_rows,
    data_files,
    line_rows,
    make_record,
    rows,
    sample_tables,
    session_settings,
    write_tables,
)

LATER_DATE = date(2019, 10, 5)


def _make_stored_record(record_id, fields, **overrides):
    return make_record(
        record_id,
        **{name: value or None for name, value in zip(RECORD_FIELDS, fields)}
        | overrides,
    )


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        extract1_lines=line_rows({"one": EXTRACT1}),
        extract2_lines=line_rows({"two": EXTRACT2}),
        cust_state_lines=line_rows({"mixed": MIXED}),
        insurance_records=[
            _make_stored_record(1, BIRCH_RECORD),
            _make_stored_record(2, OAK_RECORD, businessdate=LATER_DATE),
            make_record(3),
        ],
        policyholders=[
            ("701", "Ann", "Li", 54, "Pilot"),
            ("709", "Di", "Wu", 20, None),
            ("709", None, "Wu", 21, None),
        ],
    )


def _get_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in data_files(folder)}


@pytest.mark.parametrize("divided", [False, True])
def test_append_adds_only_new_records_and_is_idempotent(spark, tables, output, divided):
    existing_df = read_table(spark, tables, "insurance_records")
    if divided:
        maintenance.store_by_date(existing_df, output)
    assert_rows(
        records.records_append_new(spark, tables, output), [OAK_RECORD, ASH_RECORD]
    )
    mtimes_before = _get_file_mtimes(output)
    assert_rows(records.records_append_new(spark, tables, output), [])

    history_df = maintenance.read_history(spark, output)
    assert_rows(history_df.filter("record_id <= 3"), rows(existing_df))
    assert history_df.count() == history_df.select("record_id").distinct().count() == 5
    assert mtimes_before.items() <= _get_file_mtimes(output).items()


@pytest.mark.parametrize("day", [date(219, 10, 1), date(1582, 10, 10)])
def test_dates_before_gregorian_cutover_still_match(
    spark, nothing_is_small, tmp_path, day
):
    lines = line_rows({"one": [EXTRACT1[0], EXTRACT1[1].replace(str(FIRST), str(day))]})
    existing_rows = [_make_stored_record(1, BIRCH_RECORD, businessdate=day)]
    tables = write_tables(
        tmp_path / "tables", extract1_lines=lines, insurance_records=existing_rows
    )
    assert_rows(records.records_append_new(spark, tables), [])
    assert_rows(
        records.business_date_reload(spark, tables, dates=[day]), [(day, 1, 1, True)]
    )
    assert records.business_date_slices(spark, tables, dates=[day]).count() == 1
    assert records.latest_records_preview(spark, tables, count=1).count() == 1


def test_append_assigns_unique_ids_when_max_int64_id_exists(spark, tmp_path, output):
    lines = line_rows({"one": EXTRACT1})
    existing_rows = [make_record(2**63 - 1)]
    tables = write_tables(
        tmp_path / "tables", extract1_lines=lines, insurance_records=existing_rows
    )
    assert records.records_append_new(spark, tables, output).count() == 2
    assert (
        maintenance.read_history(spark, output).select("record_id").distinct().count()
        == 3
    )


def test_reload_overwrites_only_target_partitions_and_is_idempotent(
    spark, tables, output
):
    expected = [
        (FIRST, 2, 1, True),
        (SECOND, 1, 1, True),
        (LATER_DATE, 1, 1, False),
        (None, 1, 0, False),
    ]
    assert_rows(records.business_date_reload(spark, tables, output), expected)
    history = rows(maintenance.read_history(spark, output))
    mtimes_before = _get_file_mtimes(f"{output}/businessdate={LATER_DATE}")
    assert len({record_id for record_id, *_ in history}) == 5

    assert_rows(records.business_date_reload(spark, tables, output), expected)
    assert_rows(maintenance.read_history(spark, output), history)
    assert _get_file_mtimes(f"{output}/businessdate={LATER_DATE}") == mtimes_before


@pytest.mark.parametrize("highest_id", [9, 2**63 - 1])
def test_reloaded_ids_are_independent_of_input_partitioning(
    spark, fixed_partitions, tmp_path, output, highest_id
):
    tables = write_tables(
        tmp_path / "tables",
        insurance_records=[make_record(2), make_record(4), make_record(highest_id)],
    )
    lines_df = read_table(spark, sample_tables("sf0.001"), "extract1_lines")
    lines_df.repartition(6).write.parquet(
        f"{tables}/extract1_lines.parquet", "overwrite"
    )

    def reload_and_read_history(split_size, num_partitions):
        split_settings = {
            "spark.sql.files.maxPartitionBytes": split_size,
            "spark.sql.files.minPartitionNum": "1",
        }
        with session_settings(
            spark, split_settings | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            records.business_date_reload(spark, tables, output)
        return rows(maintenance.read_history(spark, output))

    history = reload_and_read_history("1g", "2")
    assert history == reload_and_read_history("4k", "5")
    assert len({record_id for record_id, *_ in history}) == len(history) > 50


def test_purge_deletes_all_lapsed_customer_rows_and_is_idempotent(
    spark, tmp_path, output
):
    before_cutoff = date(2019, 6, 30)
    cutoff = date(2019, 7, 1)
    activity = [
        ("gone", before_cutoff),
        ("gone", None),
        ("stays", before_cutoff),
        ("stays", cutoff),
        ("undated", None),
        (None, before_cutoff),
    ]
    history = [
        make_record(i, custnum=custnum, businessdate=day)
        for i, (custnum, day) in enumerate(activity)
    ]
    policyholders = [
        (custnum, None, None, 30, None) for custnum in ("gone", "gone", "gone ", None)
    ]
    tables = write_tables(
        tmp_path / "tables", insurance_records=history, policyholders=policyholders
    )
    retained = [
        ("stays", 2, 2, 0, 0),
        ("undated", 1, 1, 0, 0),
        ("gone ", 0, 0, 1, 1),
        (None, 1, 1, 1, 1),
    ]
    retained = [(custnum, False, *counts) for custnum, *counts in retained]

    assert_rows(
        customers.lapsed_customer_purge(spark, tables, output),
        [("gone", True, 2, 0, 2, 0), *retained],
    )
    assert_rows(
        spark.read.parquet(f"{output}/*/insurance_records.parquet"), history[2:]
    )
    assert_rows(
        spark.read.parquet(f"{output}/*/policyholders.parquet"), policyholders[2:]
    )
    mtimes_before = _get_file_mtimes(f"{output}/even")
    assert_rows(customers.lapsed_customer_purge(spark, tables, output), retained)
    assert _get_file_mtimes(f"{output}/even") == mtimes_before


def test_reload_clears_partition_for_date_missing_from_feed(spark, tables):
    assert_rows(
        records.business_date_reload(spark, tables, dates=[LATER_DATE]),
        [(FIRST, 1, 1, False), (None, 1, 0, False)],
    )


def test_reload_rejects_unpartitioned_history(spark, tables, output):
    read_table(spark, tables, "insurance_records").write.parquet(output)
    with pytest.raises(ValueError, match="not divided"):
        records.business_date_reload(spark, tables, output)


def test_cover_upsert_ignores_stale_records_and_is_idempotent(spark, tables, output):
    first_df = records.current_cover_upsert(spark, tables, output)
    assert_rows(
        first_df.select("issuerid", "businessdate", "outcome"),
        [(11, FIRST, "updated"), (12, LATER_DATE, "kept")],
    )
    assert_rows(
        records.current_cover_upsert(spark, tables, output).drop("outcome"),
        rows(first_df.drop("outcome")),
    )
    other_feed_df = records.current_cover_upsert(spark, tables, output, feed=2)
    assert_rows(
        other_feed_df.select("issuerid", "outcome"),
        [(5, "inserted"), (11, "kept"), (12, "kept")],
    )


def test_customer_upsert_is_idempotent(spark, tables, output):
    first_df = customers.customer_upsert(spark, tables, output).select(
        "custnum", "age", "outcome"
    )
    assert_rows(
        first_df,
        [("701", 55, "updated"), ("703", 34, "inserted"), ("709", 21, "unchanged")],
    )
    second_df = customers.customer_upsert(spark, tables, output).select(
        "custnum", "age", "outcome"
    )
    assert_rows(
        second_df,
        [("701", 55, "unchanged"), ("703", 34, "unchanged"), ("709", 21, "unchanged")],
    )


@pytest.mark.parametrize(
    "export",
    [
        records.records_json_export,
        records.records_delimited_export,
        records.balanced_export,
    ],
)
def test_export_overwrites_previous_output(spark, tables, output, export):
    assert (
        export(spark, tables, output).count()
        == export(spark, tables, output).count()
        == 3
    )


def test_backfill_overwrites_target_days_even_with_empty_results(
    spark, tmp_path, output
):
    def backfill(name, texts):
        # The chat texts are synthetic.
        messages = [
            (day, 1, datetime(2019, 10, day), text, "c") for day, text in texts.items()
        ]
        return chats.chat_keyword_backfill(
            spark, write_tables(tmp_path / name, chat_messages=messages), output
        )

    backfill("old", {1: "card card", 2: "late late", 5: "claim claim"})
    assert_rows(
        backfill("new", {2: "paid paid paid", 5: "claim"}),
        [(FIRST, "card", 2), (SECOND, "paid", 3)],
    )
