"""Event-time range selection for a run."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.functions.time import ts_lit, utc


def in_range(log: DataFrame, start: datetime, end: datetime, column: str = "timestamp") -> DataFrame:
    """Rows with start <= column < end (half-open; null times never match).

    The bounds are typed timestamp literals, so the comparison is pushed into
    the Parquet or JDBC scan.
    """
    start, end = utc(start), utc(end)
    if end < start:
        raise ValueError(f"range end {end} is before its start {start}")
    c = F.col(column)
    return log.where((c >= ts_lit(start)) & (c < ts_lit(end)))


def within_hours(hours: list[datetime], column: str = "timestamp") -> Column:
    """Whether the column lies in one of the ascending hours.

    Hours that follow each other become one range of literals, so that the scan can
    skip what lies outside. No hours match nothing."""
    ranges: list[list[datetime]] = []
    for h in map(utc, hours):
        if ranges and ranges[-1][1] == h:
            ranges[-1][1] = h + timedelta(hours=1)
        else:
            ranges.append([h, h + timedelta(hours=1)])
    at = F.col(column)
    return reduce(lambda a, b: a | b, [(at >= ts_lit(start)) & (at < ts_lit(end)) for start, end in ranges], F.lit(False))


def trailing_range(run_end: datetime, length: timedelta = timedelta(hours=1)) -> tuple[datetime, datetime]:
    """The range of length ending at run_end cut to whole seconds."""
    end = utc(run_end).replace(microsecond=0)
    return end - length, end


def aligned_range(run_end: datetime, width: timedelta = timedelta(hours=1)) -> tuple[datetime, datetime]:
    """The last whole range of the given width ending at or before run_end.

    Aligning run ends to bucket edges keeps adjacent runs from splitting a
    bucket between them.
    """
    end = utc(run_end)
    w = int(width.total_seconds())
    epoch = int(end.timestamp()) // w * w
    aligned_end = datetime.fromtimestamp(epoch, tz=end.tzinfo)
    return aligned_end - width, aligned_end
