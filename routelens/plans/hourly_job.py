"""The hourly rollup job: one time range of the log into two metrics tables.

One run:

1. ensures the tables' namespace exists (failures propagate);
2. reads the range [start, end) through the typed 11-column schema, keeping
   only the seven columns the rollups use, so the scan prunes the rest and
   the range filter is pushed into it;
3. rolls that slice up once, per bucket, route, host and status, into a small
   table in the cluster's checkpoint folder, which is removed after the run. Both
   metrics tables and the input count come from it, so they agree even if late
   rows land or an executor is lost meanwhile; an empty range ends the run
   without creating or appending anything;
4. merges it into the route and status rollups with one processed_at stamp;
5. writes each table - create on first write, append afterwards, or replace
   the run's range in replace mode - counting the rows written while writing.

A failed source read raises; the job never substitutes stand-in rows.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from routelens.functions.time import utc
from routelens.operators.ranges import aligned_range, in_range
from routelens.operators.rollups import route_rollup_of_shared, shared_rollup, status_rollup_of_shared
from routelens.plans.sinks import (
    BY_HOUR,
    PARQUET_ZSTD,
    Partitioning,
    TableFormat,
    ensure_namespace,
    namespace_of,
    replace_range,
    write_table,
)
from routelens.session import scratch_table
from routelens.sources.schema import typed_access_log

ROLLUP_INPUT_COLUMNS = [
    "timestamp",
    "http_route",
    "hostname",
    "status_code",
    "response_time_ms",
    "bytes_sent",
    "bytes_received",
]


@dataclass(frozen=True)
class RunReport:
    range_start: datetime
    range_end: datetime
    input_rows: int
    route_rows: int
    status_rows: int
    tables_written: bool

    def as_row(self) -> dict:
        return asdict(self)


def _write_counted(df: DataFrame, write) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def run_hourly_rollup(
    spark: SparkSession,
    source: DataFrame,
    range_start: datetime,
    range_end: datetime,
    run_time: datetime | None,
    route_table: str,
    status_table: str,
    namespace_location: str | None = None,
    table_format: TableFormat = PARQUET_ZSTD,
    mode: str = "append",
    partitioning: Partitioning | None = None,
    route_only: bool = False,
) -> RunReport:
    """Run the rollup job for [range_start, range_end) and report its counts.

    source is any DataFrame carrying the log's 11 columns (a Parquet table,
    a JDBC relation, ...); a missing column fails the run. run_time is the
    processed_at stamp of both tables (the current time when None). mode is
    'append' or 'replace'; replace swaps out the tables' rows for the range.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"unknown write mode {mode!r}")
    for ns in {namespace_of(route_table), namespace_of(status_table)}:
        ensure_namespace(spark, ns, namespace_location)

    start, end = utc(range_start), utc(range_end)
    stamp = utc(run_time) if run_time is not None else datetime.now(tz=start.tzinfo).replace(microsecond=0)
    sliced = in_range(typed_access_log(source), start, end).select(*ROLLUP_INPUT_COLUMNS)
    tables = [(route_table, route_rollup_of_shared)] + ([] if route_only else [(status_table, status_rollup_of_shared)])

    def sink(df: DataFrame, table: str) -> None:
        if mode == "replace":
            replace_range(df, table, start, end, table_format, partitioning or BY_HOUR)
        else:
            write_table(df, table, table_format, partitioning)

    with scratch_table(shared_rollup(sliced), "hourly-rollup") as shared:
        input_rows = int(shared.agg(F.sum("requests")).first()[0] or 0)
        if input_rows == 0:
            for table, rollup in tables if mode == "replace" else ():
                if spark.catalog.tableExists(table):  # a rerun that finds nothing leaves nothing in its range
                    sink(rollup(shared, processed_at=stamp), table)
            return RunReport(start, end, 0, 0, 0, False)
        written = [_write_counted(rollup(shared, processed_at=stamp), lambda df: sink(df, table)) for table, rollup in tables]
        return RunReport(start, end, input_rows, written[0], sum(written[1:]), True)


def run_latest_hour(
    spark: SparkSession,
    source: DataFrame,
    now: datetime,
    route_table: str,
    status_table: str,
    **options,
) -> RunReport:
    """Scheduled run: the last whole UTC hour ending at or before `now`.

    Aligning the range to hour edges keeps consecutive runs from splitting a
    5-minute bucket between them or overlapping; `now` also stamps both tables.
    """
    start, end = aligned_range(now)
    return run_hourly_rollup(spark, source, start, end, utc(now), route_table, status_table, **options)
