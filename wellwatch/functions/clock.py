"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def timestamp_literal(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` down to a multiple of `step` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(step)))


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` up to a multiple of `step` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, to_micros(step)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_time(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`."""
    return micros_between(start, end) / to_micros(unit)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(ts, DAY)) / to_micros(DAY)).cast("int")
    )
