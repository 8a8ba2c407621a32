"""Audit query tests on hand-built tables with known anomalies. The chat texts are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from covermill.plans.chats.queries import keyword_typos
from covermill.plans.records.equivalent_sql import SOURCE_VOLUME_ALERTS
from covermill.plans.records.queries import source_volume_alerts
from tests.helpers import ARRIVAL_TIME, assert_rows, make_record, sql_rows, write_tables


def test_volume_alerts_flag_missing_and_doubled_days_but_ignore_weekend_dips(
    spark, tmp_path
):
    missing_day = date(2019, 2, 12)
    doubled_day = date(2019, 3, 2)
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(80)]
    volumes = {
        day: (24 if day.weekday() > 4 else 60)
        * {missing_day: 0, doubled_day: 2}.get(day, 1)
        for day in days
    }
    record_dates = list(
        enumerate(day for day, volume in volumes.items() for _ in range(volume))
    )
    tables = write_tables(
        tmp_path,
        archived_records=[
            (i, day, "PORTAL", None, ARRIVAL_TIME)
            for i, day in record_dates
            if day < missing_day
        ],
        insurance_records=[
            make_record(i, businessdate=day, sourcename="PORTAL")
            for i, day in record_dates
            if day > missing_day
        ],
    )
    expected = [
        ("PORTAL", missing_day, 0, 60.0, "silent"),
        ("PORTAL", doubled_day, 48, 24.0, "high"),
    ]
    assert_rows(source_volume_alerts(spark, tables), expected)


def test_recurring_monthly_spike_alerts_only_on_first_occurrence(spark, tmp_path):
    days = [date(2019, 1, 2) + timedelta(offset) for offset in range(100)]
    record_dates = enumerate(
        day for day in days for _ in range(60 if day.day == 1 else 10)
    )
    tables = write_tables(
        tmp_path,
        insurance_records=[make_record(i, businessdate=day) for i, day in record_dates],
    )
    assert_rows(
        source_volume_alerts(spark, tables),
        [(None, date(2019, 2, 1), 60, 10.0, "high")],
    )


def test_volume_alerts_flag_anomalous_monthly_runs_but_not_later_normal_runs(
    spark, tmp_path
):
    monthly_volumes = {
        2: 60,
        3: 120,
        4: 120,
        5: 62,
        6: 58,
        7: 61,
        8: 180,
        9: 60,
        10: 30,
        11: 63,
    }
    days = [date(2018, 12, 2) + timedelta(offset) for offset in range(340)]
    record_dates = enumerate(
        day
        for day in days
        for _ in range(monthly_volumes.get(day.month, 60) if day.day == 1 else 10)
    )
    tables = write_tables(
        tmp_path,
        insurance_records=[make_record(i, businessdate=day) for i, day in record_dates],
    )
    expected = [
        (None, date(2019, month, 1), monthly_volumes.get(month, 60), 10.0, "high")
        for month in (1, 3, 4, 8, 10)
    ]
    assert_rows(source_volume_alerts(spark, tables), expected)
    assert_rows(
        source_volume_alerts(spark, tables), sql_rows(SOURCE_VOLUME_ALERTS, tables)
    )


def test_detects_typos_regardless_of_word_length_case_and_script(spark, tmp_path):
    typos = {"hte": "the", "si": "is", "Calim": "Claim", "ügltig": "gültig", "ад": "да"}
    typos["ba" + "c" * 99] = "ab" + "c" * 99
    texts = [" ".join([*typos.values(), "12", "stop"])] * 10 + [
        " ".join([*typos, "21", "pots"])
    ]
    tables = write_tables(
        tmp_path,
        chat_messages=[(i, 1, None, text, "c") for i, text in enumerate(texts)],
    )
    assert_rows(
        keyword_typos(spark, tables),
        [(typo, 1, word, 10) for typo, word in typos.items()],
    )
