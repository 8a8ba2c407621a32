"""Column expressions for dates and UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, pmod, unix_date, unix_micros

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Spark rebases these dates during predicate pushdown, causing the scan to skip the wrong files.
GREGORIAN_CUTOVER_GAP = frozenset(date(1582, 10, day) for day in range(5, 15))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(value: date) -> Column:
    """Create a date literal without ``lit``, which uses the Julian calendar and fails on mistyped years like 0219."""
    return expr(f"DATE '{value.isoformat()}'")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Return whether ``date_col`` is in ``dates``, allowing predicate pushdown where safe. Null dates yield null."""
    dates = sorted(dates)
    if GREGORIAN_CUTOVER_GAP.intersection(dates):
        return unix_date(date_col).isin(
            [unix_date(date_literal(value)) for value in dates]
        )
    return date_col.isin([date_literal(value) for value in dates])


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp + expr("INTERVAL 1 SECOND") * seconds


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``period_seconds`` and return it as Unix epoch seconds."""
    epoch_seconds = floor(seconds_between(_epoch(), timestamp)).cast("long")
    return epoch_seconds - pmod(epoch_seconds, period_seconds)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return add_seconds(_epoch(), seconds)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
