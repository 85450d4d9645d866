"""Per-route time series: ranks, running totals, period-over-period change
and gaps. Each works on per-route bucket counts, so its windows hold one row
per bucket of a route rather than the route's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.functions.time import FIVE_MINUTES, ONE_DAY, ONE_HOUR, bucket_start, day_start
from routelens.sources.tables import raw_access_log


def _routed(log: DataFrame) -> DataFrame:
    return log.where(F.col("timestamp").isNotNull() & F.col("http_route").isNotNull())


def route_counts(log: DataFrame, width: int) -> DataFrame:
    """Requests per (route, epoch-aligned bucket) with time and route set."""
    return (
        _routed(log)
        .groupBy("http_route", bucket_start("timestamp", width).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def daily_rank(log: DataFrame) -> DataFrame:
    """Routes dense-ranked by requests within each UTC day, with day shares."""
    daily = route_counts(log, ONE_DAY).withColumnRenamed("window_start", "day_start")
    by_day = Window.partitionBy("day_start")
    return daily.select(
        "day_start",
        "http_route",
        "requests",
        F.dense_rank().over(by_day.orderBy(F.col("requests").desc())).cast("int").alias("rank"),
        (F.col("requests") / F.sum("requests").over(by_day)).alias("share"),
    )


def daily_route_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rank(raw_access_log(spark, tables_dir))


def cumulative_daily(log: DataFrame) -> DataFrame:
    """Hourly requests per route with the running total through the UTC day."""
    hourly = route_counts(log, ONE_HOUR).withColumn("day", day_start("window_start"))
    day = Window.partitionBy("http_route", "day")
    running = day.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        "http_route",
        "window_start",
        "requests",
        F.sum("requests").over(running).cast("bigint").alias("cumulative"),
        (F.sum("requests").over(running) / F.sum("requests").over(day)).alias("day_share"),
    )


def route_cumulative_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_daily(raw_access_log(spark, tables_dir))


def period_change(log: DataFrame) -> DataFrame:
    """Hourly requests per route beside the hour before and the same hour a day earlier."""
    hourly = route_counts(log, ONE_HOUR)
    secs = F.unix_seconds("window_start")
    w = Window.partitionBy("http_route").orderBy(secs)
    prev_hour = F.coalesce(F.sum("requests").over(w.rangeBetween(-ONE_HOUR, -ONE_HOUR)), F.lit(0))
    prev_day = F.coalesce(F.sum("requests").over(w.rangeBetween(-ONE_DAY, -ONE_DAY)), F.lit(0))
    return hourly.select(
        "http_route",
        "window_start",
        "requests",
        prev_hour.cast("bigint").alias("prev_hour"),
        prev_day.cast("bigint").alias("prev_day"),
        (F.col("requests") - prev_day).cast("bigint").alias("change_vs_prev_day"),
    )


def hour_over_hour_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_change(raw_access_log(spark, tables_dir))


def gap_runs(log: DataFrame, width: int = FIVE_MINUTES) -> DataFrame:
    """Runs of consecutive empty buckets between a route's first and last busy bucket."""
    busy = (
        _routed(log)
        .select("http_route", F.floor(F.unix_micros("timestamp") / F.lit(width * 1_000_000)).alias("b"))
        .distinct()
    )
    w = Window.partitionBy("http_route").orderBy("b")
    prev = F.lag("b").over(w)
    return (
        busy.select("http_route", "b", prev.alias("prev"))
        .where(F.col("b") - F.col("prev") > 1)
        .select(
            "http_route",
            F.timestamp_seconds((F.col("prev") + 1) * width).alias("gap_start"),
            F.timestamp_seconds(F.col("b") * width).alias("gap_end"),
            (F.col("b") - F.col("prev") - 1).cast("bigint").alias("empty_buckets"),
        )
    )


def traffic_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_runs(raw_access_log(spark, tables_dir))


def _counts_sql(us: int) -> str:
    return f"""SELECT http_route, floor(epoch_us("timestamp") / {us})::BIGINT AS b, count(*) AS requests
        FROM access_log WHERE "timestamp" IS NOT NULL AND http_route IS NOT NULL GROUP BY ALL"""


DAILY_ROUTE_RANK_SQL = f"""
WITH c AS ({_counts_sql(86_400_000_000)})
SELECT to_timestamp(b * 86400) AS day_start, http_route, requests,
    CAST(dense_rank() OVER (PARTITION BY b ORDER BY requests DESC) AS INTEGER) AS rank,
    requests / sum(requests) OVER (PARTITION BY b) AS share
FROM c
"""

ROUTE_CUMULATIVE_DAILY_SQL = f"""
WITH c AS ({_counts_sql(3_600_000_000)})
SELECT http_route, to_timestamp(b * 3600) AS window_start, requests,
    CAST(sum(requests) OVER (PARTITION BY http_route, b // 24 ORDER BY b
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
    sum(requests) OVER (PARTITION BY http_route, b // 24 ORDER BY b
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(requests) OVER (PARTITION BY http_route, b // 24)
         AS day_share
FROM c
"""

HOUR_OVER_HOUR_CHANGE_SQL = f"""
WITH c AS ({_counts_sql(3_600_000_000)})
SELECT c.http_route, to_timestamp(c.b * 3600) AS window_start, c.requests,
    coalesce(p.requests, 0) AS prev_hour, coalesce(d.requests, 0) AS prev_day,
    c.requests - coalesce(d.requests, 0) AS change_vs_prev_day
FROM c LEFT JOIN c p ON p.http_route = c.http_route AND p.b = c.b - 1
       LEFT JOIN c d ON d.http_route = c.http_route AND d.b = c.b - 24
"""

TRAFFIC_GAP_RUNS_SQL = """
WITH b AS (SELECT DISTINCT http_route, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b
           FROM access_log WHERE "timestamp" IS NOT NULL AND http_route IS NOT NULL),
l AS (SELECT http_route, b, lag(b) OVER (PARTITION BY http_route ORDER BY b) AS prev FROM b)
SELECT http_route, to_timestamp((prev + 1) * 300) AS gap_start, to_timestamp(b * 300) AS gap_end,
    CAST(b - prev - 1 AS BIGINT) AS empty_buckets
FROM l WHERE b - prev > 1
"""
