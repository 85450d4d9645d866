"""Runs of the rollup job and its table maintenance, end to end.

Each function runs a job against the given tables folder into a fresh
namespace below the session's checkpoint folder, and returns what the job
leaves behind, read back from the catalog. Times default to the standard
runs over the 14-day log span; every one is an argument.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelens.functions.time import FIVE_MINUTES, utc
from routelens.operators.ranges import in_range, trailing_range, within_hours
from routelens.operators.rollups import ROUTE_METRICS_COLUMNS, route_rollup, route_rollup_of_shared, shared_rollup, status_rollup_of_shared
from routelens.plans.hourly_job import ROLLUP_INPUT_COLUMNS, RunReport, run_hourly_rollup
from routelens.plans.run_history import backfill_hours, compact, replay
from routelens.plans.sinks import (
    BY_DAY,
    BY_HOUR,
    PARQUET_ZSTD,
    ensure_namespace,
    replace_partitions,
    replace_range,
    rewrite_table,
    write_table,
)
from routelens.session import fresh_location, fresh_name, scratch_table
from routelens.sources.schema import ACCESS_LOG_COLUMNS, JOB_RUNS_SCHEMA
from routelens.sources.tables import access_log, job_runs, raw_access_log

UTC = timezone.utc
PEAK_HOUR = (datetime(2026, 2, 9, 17, tzinfo=UTC), datetime(2026, 2, 9, 18, tzinfo=UTC))
PEAK_RUN_TIME = datetime(2026, 2, 9, 18, 5, tzinfo=UTC)
REPORT_STAMP = datetime(2026, 2, 16, 1, tzinfo=UTC)


class Catalog:
    """A fresh namespace with its own location below the checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str = "routelens"):
        self.spark = spark
        self.namespace = fresh_name(label)
        self.location = fresh_location(spark, label)
        ensure_namespace(spark, self.namespace, self.location)

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def access_log_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log store's table as the typed 11-column input relation."""
    return access_log(spark, tables_dir)


def trailing_hour_slice(
    spark: SparkSession, tables_dir: str, run_end: datetime = datetime(2026, 2, 9, 18, 0, 0, 750000, tzinfo=UTC)
) -> DataFrame:
    """The hour before run_end (cut to whole seconds), as the job reads it."""
    start, end = trailing_range(run_end)
    return in_range(access_log(spark, tables_dir), start, end)


def _run_peak_hour(spark: SparkSession, tables_dir: str) -> tuple[Catalog, RunReport]:
    cat = Catalog(spark)
    report = run_hourly_rollup(
        spark,
        raw_access_log(spark, tables_dir),
        *PEAK_HOUR,
        PEAK_RUN_TIME,
        cat.table("route_metrics"),
        cat.table("status_metrics"),
    )
    return cat, report


def hourly_rollup_route_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the hourly job; the route metrics table it wrote."""
    cat, _ = _run_peak_hour(spark, tables_dir)
    return spark.table(cat.table("route_metrics"))


def hourly_rollup_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the hourly job; the status metrics table it wrote."""
    cat, _ = _run_peak_hour(spark, tables_dir)
    return spark.table(cat.table("status_metrics"))


RUN_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("route_rows", T.LongType()),
        T.StructField("status_rows", T.LongType()),
        T.StructField("tables_written", T.BooleanType()),
    ]
)


def hourly_rollup_run_counts(
    spark: SparkSession,
    tables_dir: str,
    ranges: tuple = (PEAK_HOUR, (datetime(2026, 2, 20, tzinfo=UTC), datetime(2026, 2, 20, 1, tzinfo=UTC))),
) -> DataFrame:
    """The counts the job reports for consecutive runs into one catalog (a
    populated hour and an empty one by default)."""
    cat = Catalog(spark)
    source = raw_access_log(spark, tables_dir)
    reports = [
        run_hourly_rollup(spark, source, a, b, b + timedelta(minutes=5), cat.table("route_metrics"), cat.table("status_metrics"))
        for a, b in ranges
    ]
    return spark.createDataFrame([tuple(r.as_row().values()) for r in reports], RUN_COUNTS_SCHEMA)


def sink_create_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two consecutive hourly route rollups into a new table: create, then append."""
    cat = Catalog(spark)
    log = raw_access_log(spark, tables_dir)
    table = cat.table("route_metrics")
    for start, stamp in ((datetime(2026, 2, 9, 16, tzinfo=UTC), datetime(2026, 2, 9, 17, 5, tzinfo=UTC)),
                         (datetime(2026, 2, 9, 17, tzinfo=UTC), datetime(2026, 2, 9, 18, 5, tzinfo=UTC))):
        rows = route_rollup(in_range(log, start, start + timedelta(hours=1)), FIVE_MINUTES, stamp)
        write_table(rows, table, PARQUET_ZSTD)
    return spark.table(table)


def rollup_rerun_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two hourly runs, then a rerun of the second hour in replace mode."""
    cat = Catalog(spark)
    log = raw_access_log(spark, tables_dir)
    table = cat.table("route_metrics")
    h16, h17, h18 = (datetime(2026, 2, 9, h, tzinfo=UTC) for h in (16, 17, 18))
    runs = [
        (h16, h17, datetime(2026, 2, 9, 17, 5, tzinfo=UTC), "append"),
        (h17, h18, datetime(2026, 2, 9, 18, 5, tzinfo=UTC), "append"),
        (h17, h18, datetime(2026, 2, 9, 19, 0, tzinfo=UTC), "replace"),
    ]
    for start, end, stamp, mode in runs:
        rows = route_rollup(in_range(log, start, end), FIVE_MINUTES, stamp)
        if mode == "replace":
            replace_range(rows, table, start, end, PARQUET_ZSTD, BY_HOUR)
        else:
            write_table(rows, table, PARQUET_ZSTD, BY_HOUR)
    return spark.table(table).select(*ROUTE_METRICS_COLUMNS)


def _write_partitioned_route_metrics(spark: SparkSession, tables_dir: str) -> tuple[Catalog, str]:
    cat = Catalog(spark)
    table = cat.table("route_metrics_by_day")
    rows = route_rollup(raw_access_log(spark, tables_dir), FIVE_MINUTES, REPORT_STAMP)
    write_table(rows, table, PARQUET_ZSTD, BY_DAY)
    return cat, table


def partitioned_rollup_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-log route rollup written partitioned by UTC bucket date, read back."""
    _, table = _write_partitioned_route_metrics(spark, tables_dir)
    return spark.table(table).select(*ROUTE_METRICS_COLUMNS, "bucket_date")


def day_partition_overwrite(
    spark: SparkSession,
    tables_dir: str,
    day: datetime = datetime(2026, 2, 9, tzinfo=UTC),
    stamp: datetime = datetime(2026, 2, 16, 2, tzinfo=UTC),
) -> DataFrame:
    """Recompute one UTC day of the partitioned table and replace only that day."""
    _, table = _write_partitioned_route_metrics(spark, tables_dir)
    start, end = utc(day), utc(day) + timedelta(days=1)
    rows = route_rollup(in_range(raw_access_log(spark, tables_dir), start, end), FIVE_MINUTES, stamp)
    replace_range(rows, table, start, end, PARQUET_ZSTD, BY_DAY)
    return spark.table(table).select(*ROUTE_METRICS_COLUMNS, "bucket_date")


def route_history_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the appended route history the runs produced, then compact it in
    place (latest run per key) with an atomic table swap, and read it back."""
    cat = Catalog(spark)
    table = cat.table("route_history")
    write_table(replay(raw_access_log(spark, tables_dir), job_runs(spark, tables_dir)), table, PARQUET_ZSTD)
    rewrite_table(spark, compact, table, fresh_location(spark, "route_history_compacted"))
    return spark.table(table)


def run_backfill(
    spark: SparkSession,
    plan: DataFrame,
    source: DataFrame,
    route_table: str,
    status_table: str,
    history_table: str,
    run_time: datetime,
    job_name: str = "access_rollup_backfill",
) -> int:
    """Rerun the rollups for every planned hour except those still running.

    All hours are recomputed in one pass: only the planned hours of the log are
    read, and rolled up once for both tables, whose partitions of these hours are
    replaced. Each rerun hour is then recorded in the run history.
    Returns the number of hours rerun.
    """
    hours = [r["hour_start"] for r in plan.where(F.col("reason") != "running").select("hour_start").collect()]
    if not hours:
        return 0
    hour_ids = sorted(int(utc(h).timestamp()) // 3600 for h in hours)
    sliced = source.select(*ROLLUP_INPUT_COLUMNS).where(within_hours(sorted(hours)))
    with scratch_table(shared_rollup(sliced), "backfill-rollup") as shared:
        for table, rollup in ((route_table, route_rollup_of_shared), (status_table, status_rollup_of_shared)):
            replace_partitions(rollup(shared, processed_at=run_time), table, hour_ids, PARQUET_ZSTD, BY_HOUR)
    next_id = spark.table(history_table).agg(F.max("run_id")).first()[0] or 0
    finished = datetime.now(tz=UTC).replace(microsecond=0)
    records = [
        (next_id + i + 1, job_name, datetime.fromtimestamp(h * 3600, UTC), datetime.fromtimestamp((h + 1) * 3600, UTC),
         utc(run_time), finished, "succeeded", 1, None)
        for i, h in enumerate(hour_ids)
    ]
    write_table(spark.createDataFrame(records, JOB_RUNS_SCHEMA), history_table, PARQUET_ZSTD)
    return len(records)


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours the run history leaves incomplete, with why; the plan is then
    executed: every hour not still running is rerun in replace mode into the
    rollup tables and recorded in the run history."""
    runs = job_runs(spark, tables_dir)
    plan = backfill_hours(runs).cache()
    cat = Catalog(spark)
    history = cat.table("job_runs")
    write_table(runs, history, PARQUET_ZSTD)
    run_backfill(
        spark,
        plan,
        raw_access_log(spark, tables_dir),
        cat.table("route_metrics"),
        cat.table("status_metrics"),
        history,
        datetime(2026, 2, 16, 3, tzinfo=UTC),
    )
    return plan


_TYPED_COLUMNS = ", ".join(f'"{c}"' for c in ACCESS_LOG_COLUMNS)

ACCESS_LOG_TYPED_SQL = f"SELECT {_TYPED_COLUMNS} FROM access_log"

TRAILING_HOUR_SLICE_SQL = f"""
SELECT {_TYPED_COLUMNS} FROM access_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 17:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-02-09 18:00:00+00'
"""


def _route_hour_sql(start: str, end: str, stamp: str) -> str:
    return f"""
SELECT http_route, hostname, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms,
    min(response_time_ms) AS min_response_time_ms, max(response_time_ms) AS max_response_time_ms,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent, CAST(sum(bytes_received) AS BIGINT) AS total_bytes_received,
    to_timestamp(b * 300) AS window_start, to_timestamp((b + 1) * 300) AS window_end,
    TIMESTAMPTZ '{stamp}+00' AS processed_at
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b FROM access_log
      WHERE "timestamp" >= TIMESTAMPTZ '{start}+00' AND "timestamp" < TIMESTAMPTZ '{end}+00')
GROUP BY b, http_route, hostname"""


HOURLY_ROLLUP_ROUTE_TABLE_SQL = _route_hour_sql("2026-02-09 17:00:00", "2026-02-09 18:00:00", "2026-02-09 18:05:00")

HOURLY_ROLLUP_STATUS_TABLE_SQL = """
SELECT http_route, status_code, count(*) AS count, to_timestamp(b * 300) AS window_start,
    to_timestamp((b + 1) * 300) AS window_end, TIMESTAMPTZ '2026-02-09 18:05:00+00' AS processed_at
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b FROM access_log
      WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 17:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-02-09 18:00:00+00')
GROUP BY b, http_route, status_code
"""

SINK_CREATE_APPEND_SQL = (
    _route_hour_sql("2026-02-09 16:00:00", "2026-02-09 17:00:00", "2026-02-09 17:05:00")
    + "\nUNION ALL"
    + _route_hour_sql("2026-02-09 17:00:00", "2026-02-09 18:00:00", "2026-02-09 18:05:00")
)

ROLLUP_RERUN_REPLACE_SQL = (
    _route_hour_sql("2026-02-09 16:00:00", "2026-02-09 17:00:00", "2026-02-09 17:05:00")
    + "\nUNION ALL"
    + _route_hour_sql("2026-02-09 17:00:00", "2026-02-09 18:00:00", "2026-02-09 19:00:00")
)

_WHOLE_LOG_ROUTE_SQL = """
SELECT http_route, hostname, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms,
    min(response_time_ms) AS min_response_time_ms, max(response_time_ms) AS max_response_time_ms,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent, CAST(sum(bytes_received) AS BIGINT) AS total_bytes_received,
    to_timestamp(b * 300) AS window_start, to_timestamp((b + 1) * 300) AS window_end,
    CASE WHEN b // 288 = 20493 THEN TIMESTAMPTZ '{day_stamp}+00'
         ELSE TIMESTAMPTZ '2026-02-16 01:00:00+00' END AS processed_at,
    CAST(to_timestamp(b // 288 * 86400) AT TIME ZONE 'UTC' AS DATE) AS bucket_date
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY b, http_route, hostname
"""

PARTITIONED_ROLLUP_WRITE_SQL = _WHOLE_LOG_ROUTE_SQL.format(day_stamp="2026-02-16 01:00:00")

# 2026-02-09 is day 20493 since the epoch; its rows carry the recompute stamp.
DAY_PARTITION_OVERWRITE_SQL = _WHOLE_LOG_ROUTE_SQL.format(day_stamp="2026-02-16 02:00:00")


def incremental_route_rollup_upsert(
    spark: SparkSession,
    tables_dir: str,
    first_cutoff: datetime = datetime(2026, 2, 2, 1, tzinfo=UTC),
    last_cutoff: datetime = datetime(2026, 2, 20, tzinfo=UTC),
    hourly_runs_before_stop: int = 6,
) -> DataFrame:
    """Hourly incremental runs from first_cutoff; after a few runs the job is
    stopped, and on resuming it catches up the remaining cutoffs up to
    last_cutoff from its remembered progress. Returns the route table."""
    from routelens.plans.incremental import IncrementalRouteRollup, hourly_cutoffs

    log = raw_access_log(spark, tables_dir)
    job = IncrementalRouteRollup(spark, Catalog(spark).table("route_metrics"), fresh_location(spark, "progress"))
    for cutoff in hourly_cutoffs(first_cutoff, last_cutoff)[:hourly_runs_before_stop]:
        job.run(log, cutoff)
    resumed = IncrementalRouteRollup(spark, job.table_name, job.progress_path)
    resumed.catch_up(log, last_cutoff)
    return resumed.table()


INCREMENTAL_ROUTE_ROLLUP_UPSERT_SQL = """
SELECT http_route, hostname, count(*) AS request_count, avg(response_time_ms) AS avg_response_time_ms,
    min(response_time_ms) AS min_response_time_ms, max(response_time_ms) AS max_response_time_ms,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent, CAST(sum(bytes_received) AS BIGINT) AS total_bytes_received,
    to_timestamp(b * 300) AS window_start, to_timestamp((b + 1) * 300) AS window_end
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b FROM access_log
      WHERE "timestamp" IS NOT NULL AND ingested_at <= TIMESTAMPTZ '2026-02-20 00:00:00+00')
GROUP BY b, http_route, hostname
"""
