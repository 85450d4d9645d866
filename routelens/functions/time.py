"""Epoch-aligned time buckets and UTC calendar helpers.

Buckets are computed with integer arithmetic on microseconds since the Unix
epoch, so they are exact, independent of the session time zone, and round
pre-1970 instants down like a tumbling window does.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
FIVE_MINUTES = 300
ONE_HOUR = 3600
ONE_DAY = 86400

_UNITS = {
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
    "day": 86400,
    "days": 86400,
}


def width_seconds(width: int | float | str | timedelta) -> int:
    """A bucket width as whole seconds: 300, timedelta(minutes=5) or '5 minutes'."""
    if isinstance(width, timedelta):
        seconds = width.total_seconds()
    elif isinstance(width, str):
        amount, unit = width.split()
        seconds = float(amount) * _UNITS[unit.lower()]
    else:
        seconds = float(width)
    if seconds <= 0 or seconds != int(seconds):
        raise ValueError(f"bucket width must be a positive whole number of seconds: {width!r}")
    return int(seconds)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, width: int | str | timedelta) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ts."""
    w = width_seconds(width) * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def shift(ts: Column | str, seconds: int | float) -> Column:
    """ts plus a fixed number of seconds (negative to go back)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def hour_start(ts: Column | str) -> Column:
    return bucket_start(ts, ONE_HOUR)


def day_start(ts: Column | str) -> Column:
    """UTC midnight of the day holding ts."""
    return bucket_start(ts, ONE_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ts, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(ONE_DAY * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from earlier to later."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc(value: datetime | str) -> datetime:
    """An aware UTC datetime from an aware or naive (taken as UTC) datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant, always interpreted as UTC."""
    return F.lit(utc(value))


def hours_between(start: datetime, end: datetime) -> list[datetime]:
    """The whole hours [h, h + 1 h) starting in [start, end)."""
    start, end = utc(start), utc(end)
    first = start.replace(minute=0, second=0, microsecond=0)
    if first < start:
        first += timedelta(hours=1)
    out = []
    h = first
    while h < end:
        out.append(h)
        h += timedelta(hours=1)
    return out
