"""Reading a time range of the log from a relational database over JDBC.

The range is split into equal sub-ranges, one JDBC partition each, every one
an explicit half-open predicate on the time column. Unlike lowerBound and
upperBound (which only split and leave the first and last partitions open
ended), the predicates are the range filter itself: together they cover
[start, end) exactly, so partitioning can neither drop nor repeat a row nor
widen the range. The result is cast to the declared 11-column schema.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routelens.functions.time import utc
from routelens.sources.schema import typed_access_log

_COLUMN = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_TABLE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    time_column: str = "timestamp"
    quote: str = '"'

    def __post_init__(self):
        if not _TABLE.match(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")
        if not _COLUMN.match(self.time_column):
            raise ValueError(f"not a plain column name: {self.time_column!r}")


def _literal(t: datetime) -> str:
    return "TIMESTAMP '" + utc(t).strftime("%Y-%m-%d %H:%M:%S.%f") + "'"


def range_predicates(column: str, start: datetime, end: datetime, partitions: int) -> list[str]:
    """Half-open predicates on column splitting [start, end) into equal parts."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    start, end = utc(start), utc(end)
    if end <= start:
        return ["1 = 0"]
    step = (end - start) / partitions
    cuts = [start + step * i for i in range(partitions)] + [end]
    return [f"{column} >= {_literal(a)} AND {column} < {_literal(b)}" for a, b in zip(cuts, cuts[1:]) if a < b]


def read_jdbc_range(
    spark: SparkSession,
    source: JdbcSource,
    start: datetime,
    end: datetime,
    partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The typed access-log rows of [start, end) read in parallel partitions.

    The database's session time zone must be UTC for the timestamp literals
    to mean UTC instants.
    """
    props = {"fetchsize": str(fetch_size)}
    if source.user is not None:
        props["user"] = source.user
    if source.password is not None:
        props["password"] = source.password
    if source.driver:
        props["driver"] = source.driver
    column = f"{source.quote}{source.time_column}{source.quote}"
    df = spark.read.jdbc(
        source.url, source.table, predicates=range_predicates(column, start, end, partitions), properties=props
    )
    return typed_access_log(df)
