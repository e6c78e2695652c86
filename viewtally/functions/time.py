"""Epoch-aligned time periods, computed with integer arithmetic to be independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, size_ms: int) -> Column:
    """Return the index of the period containing `timestamp`. Period 0 starts at the epoch."""
    return floor_div(F.unix_micros(timestamp), size_ms * 1000)


def period_start(index: Column, size_ms: int) -> Column:
    return F.timestamp_millis(index * size_ms)


def floor_time(timestamp: Column | str, size_ms: int) -> Column:
    """Round `timestamp` down to the start of its period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_ms * 1000)))


def shift_time(timestamp: Column | str, offset_ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_ms * 1000)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def epoch_millis(dt: datetime) -> int:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    return F.timestamp_millis(F.lit(epoch_millis(dt)))
