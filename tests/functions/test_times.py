from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import timestamp_seconds

from covermill.functions import times
from tests.helpers import assert_column_mapping, assert_rows, session_settings


@pytest.fixture(autouse=True)
def zone_with_summer_time(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


def test_period_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 50): 50,
        datetime(1970, 1, 1, 0, 0, 49, 999_999): 0,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -50,
        None: None,
    }
    assert_column_mapping(
        spark, lambda ts: times.period_start(ts, 50), expected, "timestamp_ntz"
    )


def test_period_start_ignores_session_time_zone_dst_gap(spark):
    expected = {
        datetime(2019, 3, 10, 2, 30): datetime(2019, 3, 10, 2),
        datetime.max: datetime(9999, 12, 31, 23),
    }
    assert_column_mapping(
        spark,
        lambda ts: times.from_epoch_seconds(times.period_start(ts, times.HOUR)),
        expected,
        "timestamp_ntz",
    )


def test_timestamps_and_aware_datetimes_convert_to_utc(spark):
    aware_datetime = datetime(2019, 10, 9, 8, tzinfo=timezone(timedelta(hours=2)))
    utc_df = spark.range(1).select(
        times.timestamp_literal(aware_datetime),
        times.to_utc_timestamp_ntz(timestamp_seconds("id")),
    )
    assert_rows(utc_df, [(datetime(2019, 10, 9, 6), datetime(1970, 1, 1))])
