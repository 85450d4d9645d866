"""Latency reports: percentiles, histograms, slowest requests, and per-route
baselines over time-ordered buckets (rolling mean, z-score, EWMA)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelens.functions.time import FIVE_MINUTES, bucket_start, day_start, hour_start
from routelens.operators.quantiles import nearest_rank
from routelens.sources.tables import raw_access_log

# Histogram bucket edges in milliseconds, lowest to highest.
LATENCY_EDGES_MS = [0, 1, 2, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000, 10000, 30000]


def percentiles_exact(log: DataFrame) -> DataFrame:
    """Nearest-rank p50/p95/p99 latency per (UTC hour, route).

    Uses the distributed nearest-rank operator, so an hour of a hot route is
    ranked across many tasks rather than gathered in one.
    """
    timed = log.where(F.col("timestamp").isNotNull()).select(
        hour_start("timestamp").alias("window_start"), "http_route", "response_time_ms"
    )
    return nearest_rank(
        timed,
        ["window_start", "http_route"],
        "response_time_ms",
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        count_name="n",
    )


def latency_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentiles_exact(raw_access_log(spark, tables_dir))


def percentiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per (UTC hour, route) from mergeable quantile
    summaries; the rank error is at most n / accuracy and each result is a
    latency that occurs in its group."""
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        log.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("window_start"), "http_route")
        .agg(F.count("response_time_ms").alias("n"), q.alias("q"))
        .select(
            "window_start",
            "http_route",
            "n",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentiles_approx(raw_access_log(spark, tables_dir))


def histogram_lower(v) -> F.Column:
    """Largest edge <= v (null for negative latencies)."""
    expr = F.when(v < 0, F.lit(None).cast("double"))
    for edge in reversed(LATENCY_EDGES_MS):
        expr = expr.when(v >= edge, F.lit(float(edge)))
    return expr


def histogram_upper(lower) -> F.Column:
    expr = F.when(lower.isNull(), F.lit(None).cast("double"))
    for lo, hi in zip(LATENCY_EDGES_MS, LATENCY_EDGES_MS[1:]):
        expr = expr.when(lower == float(lo), F.lit(float(hi)))
    return expr.otherwise(F.lit(None).cast("double"))


def histogram(log: DataFrame) -> DataFrame:
    """Daily request counts per route and fixed latency bucket."""
    lat = F.col("response_time_ms")
    counted = (
        log.where(F.col("timestamp").isNotNull() & lat.isNotNull())
        .groupBy(day_start("timestamp").alias("day_start"), "http_route", histogram_lower(lat).alias("lower_ms"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.select(
        "day_start", "http_route", "lower_ms", histogram_upper(F.col("lower_ms")).alias("upper_ms"), "requests"
    )


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(raw_access_log(spark, tables_dir))


def slowest_requests(log: DataFrame, k: int = 5) -> DataFrame:
    """Each day's k slowest requests per route.

    The rank filter lets Spark keep only the top k per group in each map task
    before the shuffle, so a hot route sends k rows per task, not its traffic.
    """
    rows = log.where(
        F.col("timestamp").isNotNull() & F.col("http_route").isNotNull() & F.col("response_time_ms").isNotNull()
    ).withColumn("day_start", day_start("timestamp"))
    w = Window.partitionBy("day_start", "http_route").orderBy(
        F.col("response_time_ms").desc(), F.col("timestamp").asc(), F.col("request_id").asc_nulls_last()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day_start", "http_route", "rank", "timestamp", "path", "status_code", "response_time_ms", "request_id")
    )


def slowest_requests_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_requests(raw_access_log(spark, tables_dir))


def route_bucket_means(log: DataFrame, width: int = FIVE_MINUTES) -> DataFrame:
    """Mean latency per (route, bucket) over rows with time, route and latency."""
    return (
        log.where(
            F.col("timestamp").isNotNull() & F.col("http_route").isNotNull() & F.col("response_time_ms").isNotNull()
        )
        .groupBy("http_route", bucket_start("timestamp", width).alias("window_start"))
        .agg(F.avg("response_time_ms").alias("bucket_avg"))
    )


def rolling_baseline(log: DataFrame, prior: int = 12) -> DataFrame:
    """Each route's 5-minute mean latency beside the plain mean of its
    previous `prior` measured buckets.

    The window runs over one route's buckets, so its size is bounded by the
    time span covered, not by the route's traffic.
    """
    means = route_bucket_means(log)
    w = Window.partitionBy("http_route").orderBy("window_start").rowsBetween(-prior, -1)
    return means.select(
        "http_route",
        "window_start",
        "bucket_avg",
        F.avg("bucket_avg").over(w).alias("baseline_avg"),
        F.count("bucket_avg").over(w).cast("int").alias("prior_buckets"),
    )


def rolling_latency_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_baseline(raw_access_log(spark, tables_dir))


def zscore_anomalies(log: DataFrame, min_hours: int = 12, threshold: float = 3.0) -> DataFrame:
    """Hourly route latency scored against the route's previous 24 hours."""
    hourly = route_bucket_means(log, 3600).withColumnRenamed("bucket_avg", "hour_avg")
    secs = F.unix_seconds("window_start")
    w = Window.partitionBy("http_route").orderBy(secs).rangeBetween(-86400, -1)
    scored = hourly.select(
        "http_route",
        "window_start",
        "hour_avg",
        F.count("hour_avg").over(w).cast("int").alias("baseline_hours"),
        F.avg("hour_avg").over(w).alias("baseline_mean"),
        F.stddev_samp("hour_avg").over(w).alias("baseline_std"),
    ).where(F.col("baseline_hours") >= min_hours)
    z = F.when(F.col("baseline_std") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("hour_avg") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.withColumn("z", z).withColumn("anomaly", F.coalesce(F.col("z") > threshold, F.lit(False)))


def latency_anomaly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zscore_anomalies(raw_access_log(spark, tables_dir))


_EWMA_SCHEMA = T.StructType(
    [
        T.StructField("http_route", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("bucket_avg", T.DoubleType()),
        T.StructField("ewma", T.DoubleType()),
    ]
)


def ewma(log: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed 5-minute mean latency per route.

    ewma_1 = bucket_avg_1, ewma_k = alpha * bucket_avg_k + (1 - alpha) * ewma_(k-1)
    over the route's measured buckets in time order. The recurrence runs per
    route in pandas over that route's bucket series (one row per bucket, so
    bounded by the time span); the log itself is reduced by Spark first.
    """

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_start")
        pdf["ewma"] = pdf["bucket_avg"].ewm(alpha=alpha, adjust=False).mean()
        return pdf[["http_route", "window_start", "bucket_avg", "ewma"]]

    return route_bucket_means(log).groupBy("http_route").applyInPandas(smooth, _EWMA_SCHEMA)


def ewma_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ewma(raw_access_log(spark, tables_dir))


_BASE = """FROM access_log WHERE "timestamp" IS NOT NULL"""

LATENCY_PERCENTILES_EXACT_SQL = f"""
SELECT to_timestamp(h * 3600) AS window_start, http_route, count(response_time_ms) AS n,
    quantile_disc(response_time_ms, 0.5) AS p50_ms,
    quantile_disc(response_time_ms, 0.95) AS p95_ms,
    quantile_disc(response_time_ms, 0.99) AS p99_ms
FROM (SELECT *, floor(epoch_us("timestamp") / 3600000000)::BIGINT AS h {_BASE})
GROUP BY h, http_route
"""

_EDGE_ROWS = ", ".join(
    f"({lo}.0, {str(hi) + '.0' if hi is not None else 'NULL'})"
    for lo, hi in zip(LATENCY_EDGES_MS, LATENCY_EDGES_MS[1:] + [None])
)

LATENCY_HISTOGRAM_SQL = f"""
WITH e(lo, hi) AS (VALUES {_EDGE_ROWS}),
t AS (SELECT floor(epoch_us("timestamp") / 86400000000)::BIGINT AS d, http_route, response_time_ms AS v
      {_BASE} AND response_time_ms IS NOT NULL)
SELECT to_timestamp(d * 86400) AS day_start, http_route, CAST(lo AS DOUBLE) AS lower_ms, CAST(hi AS DOUBLE) AS upper_ms,
    count(*) AS requests
FROM t LEFT JOIN e ON t.v >= e.lo AND (e.hi IS NULL OR t.v < e.hi)
GROUP BY d, http_route, lo, hi
"""

SLOWEST_REQUESTS_PER_ROUTE_SQL = f"""
SELECT * FROM (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 86400000000)::BIGINT * 86400) AS day_start, http_route,
      CAST(row_number() OVER (PARTITION BY floor(epoch_us("timestamp") / 86400000000), http_route
          ORDER BY response_time_ms DESC, "timestamp" ASC, request_id ASC NULLS LAST) AS INTEGER) AS rank,
      "timestamp", path, status_code, response_time_ms, request_id
  {_BASE} AND http_route IS NOT NULL AND response_time_ms IS NOT NULL)
WHERE rank <= 5
"""

_BUCKET_MEANS = f"""
SELECT http_route, b, avg(response_time_ms) AS bucket_avg
FROM (SELECT *, floor(epoch_us("timestamp") / {{us}})::BIGINT AS b {_BASE}
      AND http_route IS NOT NULL AND response_time_ms IS NOT NULL)
GROUP BY http_route, b
"""

ROLLING_LATENCY_BASELINE_SQL = f"""
WITH m AS ({_BUCKET_MEANS.format(us=300_000_000)})
SELECT http_route, to_timestamp(b * 300) AS window_start, bucket_avg,
    avg(bucket_avg) OVER w AS baseline_avg, CAST(count(bucket_avg) OVER w AS INTEGER) AS prior_buckets
FROM m WINDOW w AS (PARTITION BY http_route ORDER BY b ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

LATENCY_ANOMALY_ZSCORE_SQL = f"""
WITH m AS ({_BUCKET_MEANS.format(us=3_600_000_000)}),
s AS (SELECT http_route, b, bucket_avg AS hour_avg,
        CAST(count(bucket_avg) OVER w AS INTEGER) AS baseline_hours,
        avg(bucket_avg) OVER w AS baseline_mean, stddev_samp(bucket_avg) OVER w AS baseline_std
      FROM m WINDOW w AS (PARTITION BY http_route ORDER BY b RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT http_route, to_timestamp(b * 3600) AS window_start, hour_avg, baseline_hours, baseline_mean, baseline_std,
    CASE WHEN baseline_std = 0 THEN NULL ELSE (hour_avg - baseline_mean) / baseline_std END AS z,
    coalesce(CASE WHEN baseline_std = 0 THEN NULL ELSE (hour_avg - baseline_mean) / baseline_std END > 3, false)
        AS anomaly
FROM s WHERE baseline_hours >= 12
"""

EWMA_LATENCY_SQL = f"""
WITH RECURSIVE m AS ({_BUCKET_MEANS.format(us=300_000_000)}),
o AS (SELECT *, row_number() OVER (PARTITION BY http_route ORDER BY b) AS k FROM m),
r AS (SELECT http_route, b, bucket_avg, k, bucket_avg AS ewma FROM o WHERE k = 1
      UNION ALL
      SELECT o.http_route, o.b, o.bucket_avg, o.k, 0.2 * o.bucket_avg + 0.8 * r.ewma
      FROM o JOIN r ON o.http_route = r.http_route AND o.k = r.k + 1)
SELECT http_route, to_timestamp(b * 300) AS window_start, bucket_avg, ewma FROM r
"""
