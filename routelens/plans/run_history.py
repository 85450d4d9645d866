"""Jobs driven by the rollup job's run history.

The run history says which ranges were read and when. Joined with the log's
arrival times it tells which requests each run missed, which stretches were
covered by no run or by several, which hours need a rerun, and what the
appended route table holds.

Log rows are matched to runs through the hours a run's range overlaps: runs
are expanded to (run, hour) rows and joined to the log on the hour, then the
exact range is applied. Each log row meets only the one or two runs of its
hour, never the whole history.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.functions.time import ONE_HOUR, ts_lit, utc
from routelens.operators.rollups import ROUTE_METRICS_COLUMNS, route_rollup
from routelens.sources.tables import job_runs, raw_access_log

SPAN_START = datetime(2026, 2, 2, tzinfo=timezone.utc)
SPAN_END = datetime(2026, 2, 16, tzinfo=timezone.utc)
_HOUR_US = ONE_HOUR * 1_000_000


def _hour_id(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_HOUR_US))


def runs_by_hour(runs: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """One row per (run, hour id) for every hour the run's [start, end) overlaps."""
    last = F.floor((F.unix_micros(end) - F.lit(1)) / F.lit(_HOUR_US))
    hours = F.when(F.col(end) > F.col(start), F.sequence(_hour_id(F.col(start)), last)).otherwise(
        F.array().cast("array<bigint>")
    )
    return runs.withColumn("hour_id", F.explode(hours))


def _log_in_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    timed = log.where(F.col("timestamp").isNotNull()).withColumn("hour_id", _hour_id(F.col("timestamp")))
    return timed.join(runs_by_hour(runs), "hour_id").where(
        (F.col("timestamp") >= F.col("range_start")) & (F.col("timestamp") < F.col("range_end"))
    )


def succeeded(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "succeeded")


def missed_late_rows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per succeeded run: rows of its range now, rows it could have seen
    (ingested before it started), and the difference it missed."""
    ok = succeeded(runs).select("run_id", "range_start", "range_end", "started_at")
    matched = _log_in_runs(log.select("timestamp", "ingested_at"), ok)
    counts = matched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_now"),
        F.count(F.when(F.col("ingested_at") < F.col("started_at"), 1)).alias("rows_seen"),
    )
    return ok.join(counts, "run_id", "left").select(
        "run_id",
        "range_start",
        "range_end",
        F.coalesce("rows_seen", F.lit(0)).cast("bigint").alias("rows_seen"),
        F.coalesce("rows_now", F.lit(0)).cast("bigint").alias("rows_now"),
        (F.coalesce("rows_now", F.lit(0)) - F.coalesce("rows_seen", F.lit(0))).cast("bigint").alias("missed_rows"),
    )


def missed_late_rows_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_late_rows(raw_access_log(spark, tables_dir), job_runs(spark, tables_dir))


def coverage_intervals(runs: DataFrame, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """Maximal stretches of [start, end) with a constant number of covering
    succeeded runs, as (interval_start, interval_end, coverage).

    A sweep over the runs' start (+1) and end (-1) points. It works on two
    rows per run - the run history, not the log - so it runs as one ordered
    window.
    """
    s, e = ts_lit(start), ts_lit(end)
    ok = succeeded(runs).select(
        F.greatest(F.col("range_start"), s).alias("a"), F.least(F.col("range_end"), e).alias("b")
    ).where(F.col("a") < F.col("b"))
    spark = runs.sparkSession
    bounds = spark.createDataFrame([(utc(start), 0), (utc(end), 0)], "t timestamp, d int")
    events = (
        ok.select(F.col("a").alias("t"), F.lit(1).alias("d"))
        .unionByName(ok.select(F.col("b").alias("t"), F.lit(-1).alias("d")))
        .unionByName(bounds)
        .groupBy("t")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.orderBy("t")
    pieces = events.select(
        "t",
        F.lead("t").over(w).alias("next_t"),
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("coverage"),
    ).where(F.col("next_t").isNotNull())
    change = F.when(F.lag("coverage").over(w) == F.col("coverage"), 0).otherwise(1)
    grouped = pieces.withColumn("grp", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("grp", "coverage").agg(
        F.min("t").alias("interval_start"), F.max("next_t").alias("interval_end")
    ).select("interval_start", "interval_end", "coverage")


def coverage_gaps(runs: DataFrame, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """Stretches covered by no succeeded run (0) or by several (2+)."""
    return coverage_intervals(runs, start, end).where(F.col("coverage") != 1)


def run_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_gaps(job_runs(spark, tables_dir))


def backfill_hours(runs: DataFrame, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """Whole hours of [start, end) not fully covered by succeeded runs, with
    the first reason that applies: 'running', 'partial', 'failed', 'not_run'."""
    cov = runs_by_hour(coverage_intervals(runs, start, end), "interval_start", "interval_end")
    per_hour = cov.groupBy("hour_id").agg(
        F.min("coverage").alias("min_cov"), F.max("coverage").alias("max_cov")
    )
    flagged = runs_by_hour(runs.where(F.col("status").isin("running", "failed"))).groupBy("hour_id").agg(
        F.max(F.col("status") == "running").alias("running"), F.max(F.col("status") == "failed").alias("failed")
    )
    reason = (
        F.when(F.coalesce(F.col("running"), F.lit(False)), F.lit("running"))
        .when(F.col("max_cov") >= 1, F.lit("partial"))
        .when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("not_run"))
    )
    return (
        per_hour.where(F.col("min_cov") < 1)
        .join(flagged, "hour_id", "left")
        .select(
            F.timestamp_seconds(F.col("hour_id") * ONE_HOUR).alias("hour_start"),
            F.timestamp_seconds((F.col("hour_id") + 1) * ONE_HOUR).alias("hour_end"),
            reason.alias("reason"),
        )
    )


def replay(log: DataFrame, runs: DataFrame) -> DataFrame:
    """The route rows each succeeded run appended: its range as it was when
    the run started (rows ingested before started_at), stamped with the run."""
    ok = succeeded(runs).select("run_id", "range_start", "range_end", "started_at")
    seen = _log_in_runs(log, ok).where(F.col("ingested_at") < F.col("started_at"))
    rolled = route_rollup(seen, processed_at=F.col("started_at"), extra_keys=["run_id", "started_at"])
    return rolled.select("run_id", *ROUTE_METRICS_COLUMNS)


def run_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(raw_access_log(spark, tables_dir), job_runs(spark, tables_dir))


def compact(history: DataFrame) -> DataFrame:
    """One row per (window_start, http_route, hostname): the latest run's.

    The winner per key is a max over (processed_at, run_id, row), which Spark
    combines map-side, so keys written by many reruns cost one row per task.
    """
    keys = ["window_start", "http_route", "hostname"]
    rest = [c for c in history.columns if c not in keys and c not in ("processed_at", "run_id")]
    best = history.groupBy(*keys).agg(F.max(F.struct("processed_at", "run_id", *rest)).alias("w"))
    return best.select(
        *[
            F.col(f"w.{c}").alias(c) if c not in keys else F.col(c)
            for c in history.columns
        ]
    )


def reconcile(published: DataFrame, log: DataFrame) -> DataFrame:
    """Where a published route table and the log disagree, per (bucket, http_route, hostname).

    `published` holds the rows of all runs, with run_id. Groups in which requests and
    bytes sent agree are left out. missing_requests is negative where requests were
    counted twice; over all rows it adds up to the log's requests less the published
    ones. Both sides are added up in one aggregation, in which nulls are values, rather
    than joined.
    """
    keys = ["window_start", "http_route", "hostname"]
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    stored = published.select(*keys, "run_id", "request_count", "total_bytes_sent", zero.alias("log_requests"), none.alias("log_bytes_sent"))
    logged = route_rollup(log).select(
        *keys, none.alias("run_id"), zero.alias("request_count"), none.alias("total_bytes_sent"),
        F.col("request_count").alias("log_requests"), F.col("total_bytes_sent").alias("log_bytes_sent"),
    )
    both = stored.unionByName(logged).groupBy(*keys).agg(
        F.countDistinct("run_id").alias("runs"),
        F.sum("request_count").alias("published_requests"),
        F.sum("log_requests").alias("log_requests"),
        F.coalesce(F.sum("total_bytes_sent"), zero).alias("published_bytes_sent"),
        F.coalesce(F.sum("log_bytes_sent"), zero).alias("log_bytes_sent"),
    )
    missing = F.col("log_requests") - F.col("published_requests")
    return both.where((missing != 0) | (F.col("log_bytes_sent") != F.col("published_bytes_sent"))).select(
        *keys, "runs", "published_requests", "log_requests", missing.alias("missing_requests"), "published_bytes_sent", "log_bytes_sent"
    )


def published_metrics_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route rows that all runs appended, compared with the log as it is now."""
    log = raw_access_log(spark, tables_dir)
    return reconcile(replay(log, job_runs(spark, tables_dir)), log)


MISSED_LATE_ROWS_PER_RUN_SQL = """
SELECT r.run_id, r.range_start, r.range_end,
    count(a."timestamp") FILTER (WHERE a.ingested_at < r.started_at) AS rows_seen,
    count(a."timestamp") AS rows_now,
    count(a."timestamp") - count(a."timestamp") FILTER (WHERE a.ingested_at < r.started_at) AS missed_rows
FROM job_runs r LEFT JOIN access_log a ON a."timestamp" >= r.range_start AND a."timestamp" < r.range_end
WHERE r.status = 'succeeded'
GROUP BY r.run_id, r.range_start, r.range_end
"""

_SECONDS = """WITH s AS (SELECT TIMESTAMPTZ '2026-02-02 00:00:00+00' AS s0, TIMESTAMPTZ '2026-02-16 00:00:00+00' AS s1),
ok AS (SELECT greatest(range_start, s0) AS a, least(range_end, s1) AS b FROM job_runs, s
       WHERE status = 'succeeded' AND greatest(range_start, s0) < least(range_end, s1)),
pts AS (SELECT a AS t FROM ok UNION SELECT b FROM ok UNION SELECT s0 FROM s UNION SELECT s1 FROM s),
seg AS (SELECT t, lead(t) OVER (ORDER BY t) AS nt FROM pts),
cov AS (SELECT t, nt, (SELECT count(*) FROM ok WHERE ok.a <= seg.t AND seg.t < ok.b) AS c
        FROM seg WHERE nt IS NOT NULL),
chg AS (SELECT *, CASE WHEN lag(c) OVER (ORDER BY t) = c THEN 0 ELSE 1 END AS f FROM cov),
grp AS (SELECT *, sum(f) OVER (ORDER BY t) AS g FROM chg),
iv AS (SELECT min(t) AS interval_start, max(nt) AS interval_end, CAST(any_value(c) AS INTEGER) AS coverage
       FROM grp GROUP BY g)"""

RUN_COVERAGE_GAPS_SQL = f"""{_SECONDS}
SELECT interval_start, interval_end, coverage FROM iv WHERE coverage != 1
"""

BACKFILL_PLAN_SQL = f"""{_SECONDS},
h AS (SELECT to_timestamp(1769990400 + 3600 * k) AS hs, to_timestamp(1769990400 + 3600 * (k + 1)) AS he
      FROM range(336) t(k))
SELECT hs AS hour_start, he AS hour_end,
    CASE WHEN EXISTS (SELECT 1 FROM job_runs r WHERE r.status = 'running' AND r.range_start < he AND r.range_end > hs)
            THEN 'running'
         WHEN EXISTS (SELECT 1 FROM iv WHERE coverage >= 1 AND interval_start < he AND interval_end > hs)
            THEN 'partial'
         WHEN EXISTS (SELECT 1 FROM job_runs r WHERE r.status = 'failed' AND r.range_start < he AND r.range_end > hs)
            THEN 'failed'
         ELSE 'not_run' END AS reason
FROM h WHERE EXISTS (SELECT 1 FROM iv WHERE coverage = 0 AND interval_start < he AND interval_end > hs)
"""

RUN_HISTORY_REPLAY_SQL = """
SELECT r.run_id, a.http_route, a.hostname, count(*) AS request_count,
    avg(a.response_time_ms) AS avg_response_time_ms, min(a.response_time_ms) AS min_response_time_ms,
    max(a.response_time_ms) AS max_response_time_ms, CAST(sum(a.bytes_sent) AS BIGINT) AS total_bytes_sent,
    CAST(sum(a.bytes_received) AS BIGINT) AS total_bytes_received,
    to_timestamp(floor(epoch_us(a."timestamp") / 300000000)::BIGINT * 300) AS window_start,
    to_timestamp(floor(epoch_us(a."timestamp") / 300000000)::BIGINT * 300 + 300) AS window_end,
    r.started_at AS processed_at
FROM job_runs r JOIN access_log a ON a."timestamp" >= r.range_start AND a."timestamp" < r.range_end
    AND a.ingested_at < r.started_at
WHERE r.status = 'succeeded'
GROUP BY r.run_id, r.started_at, a.http_route, a.hostname, floor(epoch_us(a."timestamp") / 300000000)::BIGINT
"""

ROUTE_HISTORY_COMPACT_SQL = f"""
WITH h AS ({RUN_HISTORY_REPLAY_SQL})
SELECT run_id, http_route, hostname, request_count, avg_response_time_ms, min_response_time_ms,
    max_response_time_ms, total_bytes_sent, total_bytes_received, window_start, window_end, processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, http_route, hostname
                                   ORDER BY processed_at DESC, run_id DESC) AS rn FROM h)
WHERE rn = 1
"""

PUBLISHED_METRICS_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT window_start, http_route, hostname, count(DISTINCT run_id) AS runs, CAST(sum(request_count) AS BIGINT) AS n,
      CAST(coalesce(sum(total_bytes_sent), 0) AS BIGINT) AS sent
  FROM ({RUN_HISTORY_REPLAY_SQL}) GROUP BY ALL),
l AS (
  SELECT to_timestamp(epoch_us("timestamp") // 300000000 * 300) AS window_start, http_route, hostname, count(*) AS n,
      CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS sent
  FROM access_log WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.window_start, l.window_start) AS window_start, coalesce(p.http_route, l.http_route) AS http_route,
    coalesce(p.hostname, l.hostname) AS hostname, coalesce(runs, 0) AS runs, coalesce(p.n, 0) AS published_requests,
    coalesce(l.n, 0) AS log_requests, coalesce(l.n, 0) - coalesce(p.n, 0) AS missing_requests,
    coalesce(p.sent, 0) AS published_bytes_sent, coalesce(l.sent, 0) AS log_bytes_sent
FROM p FULL JOIN l ON p.window_start = l.window_start AND p.http_route IS NOT DISTINCT FROM l.http_route
    AND p.hostname IS NOT DISTINCT FROM l.hostname
WHERE coalesce(l.n, 0) != coalesce(p.n, 0) OR coalesce(l.sent, 0) != coalesce(p.sent, 0)
"""
