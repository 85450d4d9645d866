"""Traffic rollups: the metrics tables at several bucket widths and the
breakdowns around them (status classes, error rates, hosts, methods,
grouping-set totals and the daily balance audit)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.functions.hosts import normalized_host
from routelens.functions.requests import count_where, is_client_error, is_server_error
from routelens.functions.time import FIVE_MINUTES, ONE_DAY, ONE_HOUR, bucket_start, day_start, hour_start
from routelens.operators.rollups import route_rollup, status_class_rollup, status_rollup
from routelens.sources.tables import raw_access_log

# Stamp of the whole-log report runs (one hour after the log span closes).
REPORT_STAMP = datetime(2026, 2, 16, 1, 0, tzinfo=timezone.utc)


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("timestamp").isNotNull())


def route_metrics(spark: SparkSession, tables_dir: str, processed_at: datetime = REPORT_STAMP) -> DataFrame:
    """Route rollup in 5-minute buckets over the whole log."""
    return route_rollup(raw_access_log(spark, tables_dir), FIVE_MINUTES, processed_at)


def route_metrics_hourly(spark: SparkSession, tables_dir: str, processed_at: datetime = REPORT_STAMP) -> DataFrame:
    """Route rollup in 1-hour buckets, computed from the log itself so averages
    are over the hour's latencies rather than means of 5-minute means."""
    return route_rollup(raw_access_log(spark, tables_dir), ONE_HOUR, processed_at)


def route_metrics_daily(spark: SparkSession, tables_dir: str, processed_at: datetime = REPORT_STAMP) -> DataFrame:
    """Route rollup in UTC-day buckets."""
    return route_rollup(raw_access_log(spark, tables_dir), ONE_DAY, processed_at)


def status_metrics(spark: SparkSession, tables_dir: str, processed_at: datetime = REPORT_STAMP) -> DataFrame:
    """Status rollup in 5-minute buckets over the whole log."""
    return status_rollup(raw_access_log(spark, tables_dir), FIVE_MINUTES, processed_at)


def status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per 5-minute bucket, route and status class."""
    return status_class_rollup(raw_access_log(spark, tables_dir), FIVE_MINUTES)


def status_class_pivot(log: DataFrame) -> DataFrame:
    """Hourly requests per route with one count column per status class."""
    s = F.col("status_code")
    return (
        _timed(log)
        .groupBy(hour_start("timestamp").alias("window_start"), "http_route")
        .agg(
            count_where(s.between(200, 299)).alias("c2xx"),
            count_where(s.between(300, 399)).alias("c3xx"),
            count_where(s.between(400, 499)).alias("c4xx"),
            count_where(s.between(500, 599)).alias("c5xx"),
            count_where(s.isNotNull() & ~s.between(200, 599)).alias("c_other"),
            count_where(s.isNull()).alias("c_null"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def status_class_pivot_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_class_pivot(raw_access_log(spark, tables_dir))


def error_rates(log: DataFrame) -> DataFrame:
    """Hourly 4xx and 5xx counts and the server-error rate per route."""
    return (
        _timed(log)
        .groupBy(hour_start("timestamp").alias("window_start"), "http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(is_client_error()).alias("errors_4xx"),
            count_where(is_server_error()).alias("errors_5xx"),
        )
        .withColumn("error_rate", F.col("errors_5xx") / F.col("requests"))
    )


def error_rate_by_route_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rates(raw_access_log(spark, tables_dir))


def grouping_set_totals(log: DataFrame) -> DataFrame:
    """Hourly request and byte totals per (route, host), per route, and overall.

    The log is aggregated once at the finest level; the coarser levels are
    rolled up from that small result, so the log is scanned and shuffled once.
    """
    fine = (
        _timed(log)
        .groupBy(hour_start("timestamp").alias("window_start"), "http_route", "hostname")
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("bytes_sent").alias("total_bytes_sent"))
    )
    rolled = fine.rollup("window_start", "http_route", "hostname").agg(
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.sum("total_bytes_sent").cast("bigint").alias("total_bytes_sent"),
        F.grouping_id("window_start", "http_route", "hostname").alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("route_host"))
        .when(F.col("gid") == 1, F.lit("route"))
        .when(F.col("gid") == 3, F.lit("all"))
    )
    return rolled.where(F.col("gid") != 7).select(
        "window_start",
        level.alias("level"),
        "http_route",
        "hostname",
        "request_count",
        "total_bytes_sent",
    )


def route_host_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouping_set_totals(raw_access_log(spark, tables_dir))


def rollup_audit(log: DataFrame) -> DataFrame:
    """Per UTC day: do both rollups add up to the log's requests and bytes?

    The route and status sides are computed by the production rollup
    operators and summed per day; the input side straight from the log.
    """
    timed = _timed(log)
    inputs = timed.groupBy(day_start("timestamp").alias("day_start")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("input_bytes_sent"),
        F.coalesce(F.sum("bytes_received"), F.lit(0)).alias("input_bytes_received"),
    )
    route = (
        route_rollup(timed, FIVE_MINUTES, REPORT_STAMP)
        .groupBy(day_start("window_start").alias("day_start"))
        .agg(
            F.sum("request_count").cast("bigint").alias("route_requests"),
            F.coalesce(F.sum("total_bytes_sent"), F.lit(0)).cast("bigint").alias("route_bytes_sent"),
            F.coalesce(F.sum("total_bytes_received"), F.lit(0)).cast("bigint").alias("route_bytes_received"),
        )
    )
    status = (
        status_rollup(timed, FIVE_MINUTES, REPORT_STAMP)
        .groupBy(day_start("window_start").alias("day_start"))
        .agg(F.sum("count").cast("bigint").alias("status_requests"))
    )
    joined = inputs.join(route, "day_start", "left").join(status, "day_start", "left")
    balanced = (
        F.coalesce(
            (F.col("route_requests") == F.col("input_rows"))
            & (F.col("status_requests") == F.col("input_rows"))
            & (F.col("route_bytes_sent") == F.col("input_bytes_sent"))
            & (F.col("route_bytes_received") == F.col("input_bytes_received")),
            F.lit(False),
        )
    )
    return joined.select(
        "day_start",
        "input_rows",
        "route_requests",
        "status_requests",
        F.col("input_bytes_sent").cast("bigint").alias("input_bytes_sent"),
        "route_bytes_sent",
        F.col("input_bytes_received").cast("bigint").alias("input_bytes_received"),
        "route_bytes_received",
        balanced.alias("balanced"),
    )


def rollup_totals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_audit(raw_access_log(spark, tables_dir))


def status_inventory(log: DataFrame) -> DataFrame:
    """Every status code (null included) with its request count and validity."""
    s = F.col("status_code")
    return log.groupBy("status_code").agg(F.count(F.lit(1)).alias("requests")).select(
        "status_code", "requests", F.when(s.isNull(), F.lit(None)).otherwise(s.between(100, 599)).alias("valid")
    )


def status_code_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_inventory(raw_access_log(spark, tables_dir))


def extremes(log: DataFrame) -> DataFrame:
    """Global row count and min/max of latency and byte measures."""
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("response_time_ms").alias("min_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        F.min("bytes_sent").alias("min_bytes_sent"),
        F.max("bytes_sent").alias("max_bytes_sent"),
        F.min("bytes_received").alias("min_bytes_received"),
        F.max("bytes_received").alias("max_bytes_received"),
    )


def measure_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes(raw_access_log(spark, tables_dir))


def method_mix(log: DataFrame) -> DataFrame:
    """Share of each exact method in each route's traffic (null values included)."""
    from pyspark.sql import Window

    counts = log.groupBy("http_route", "method").agg(F.count(F.lit(1)).alias("requests"))
    # One row per (route, method): a route's window holds only its few methods.
    route_total = F.sum("requests").over(Window.partitionBy("http_route"))
    return counts.select("http_route", "method", "requests", (F.col("requests") / route_total).alias("share"))


def method_mix_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return method_mix(raw_access_log(spark, tables_dir))


def host_rollup(log: DataFrame) -> DataFrame:
    """Hourly requests, raw host spellings and bytes per normalized host."""
    return (
        _timed(log)
        .groupBy(hour_start("timestamp").alias("window_start"), normalized_host("hostname").alias("host"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("hostname").alias("raw_forms"),
            F.sum("bytes_sent").alias("total_bytes_sent"),
        )
    )


def normalized_host_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_rollup(raw_access_log(spark, tables_dir))


def sliding_rates(log: DataFrame, length_buckets: int = 3, slide: int = FIVE_MINUTES) -> DataFrame:
    """Requests per route in windows of length_buckets x slide, sliding by slide.

    Rows are first counted per (slide bucket, route); each bucket count is
    then added to the length_buckets windows that contain it, so the
    expansion works on aggregated rows, not on the log.
    """
    per_bucket = (
        _timed(log)
        .groupBy(bucket_start("timestamp", slide).alias("b"), "http_route")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offsets = F.array(*[F.lit(k * slide) for k in range(length_buckets)])
    expanded = per_bucket.select(
        "http_route",
        "n",
        F.explode(offsets).alias("back"),
        "b",
    ).select(
        "http_route",
        "n",
        F.timestamp_seconds(F.unix_seconds("b") - F.col("back")).alias("window_start"),
    )
    length = length_buckets * slide
    return (
        expanded.groupBy("window_start", "http_route")
        .agg(F.sum("n").cast("bigint").alias("requests"))
        .select(
            "window_start",
            F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(length)).alias("window_end"),
            "http_route",
            "requests",
            (F.col("requests") / F.lit(float(length))).alias("requests_per_second"),
        )
    )


def sliding_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_rates(raw_access_log(spark, tables_dir))


_ROUTE_AGGS_SQL = """
    count(*) AS request_count,
    avg(response_time_ms) AS avg_response_time_ms,
    min(response_time_ms) AS min_response_time_ms,
    max(response_time_ms) AS max_response_time_ms,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
    CAST(sum(bytes_received) AS BIGINT) AS total_bytes_received"""


def _route_metrics_sql(width: int) -> str:
    return f"""
SELECT http_route, hostname, {_ROUTE_AGGS_SQL},
    to_timestamp(b * {width}) AS window_start,
    to_timestamp((b + 1) * {width}) AS window_end,
    TIMESTAMPTZ '2026-02-16 01:00:00+00' AS processed_at
FROM (SELECT *, floor(epoch_us("timestamp") / {width * 1_000_000})::BIGINT AS b
      FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY b, http_route, hostname
"""


ROUTE_METRICS_SQL = _route_metrics_sql(FIVE_MINUTES)
ROUTE_METRICS_HOURLY_SQL = _route_metrics_sql(ONE_HOUR)
ROUTE_METRICS_DAILY_SQL = _route_metrics_sql(ONE_DAY)

STATUS_METRICS_SQL = """
SELECT http_route, status_code, count(*) AS count,
    to_timestamp(b * 300) AS window_start, to_timestamp((b + 1) * 300) AS window_end,
    TIMESTAMPTZ '2026-02-16 01:00:00+00' AS processed_at
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b
      FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY b, http_route, status_code
"""

STATUS_CLASS_ROLLUP_SQL = """
SELECT to_timestamp(b * 300) AS window_start, to_timestamp((b + 1) * 300) AS window_end,
    http_route, status_class, count(*) AS count
FROM (SELECT *, floor(epoch_us("timestamp") / 300000000)::BIGINT AS b,
        CASE WHEN status_code IS NULL THEN 'unknown'
             WHEN status_code BETWEEN 100 AND 599 THEN CAST(status_code // 100 AS VARCHAR) || 'xx'
             ELSE 'other' END AS status_class
      FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY ALL
"""

_HOUR = """floor(epoch_us("timestamp") / 3600000000)::BIGINT"""

STATUS_CLASS_PIVOT_HOURLY_SQL = f"""
SELECT to_timestamp(h * 3600) AS window_start, http_route,
    count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS c2xx,
    count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS c3xx,
    count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS c4xx,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS c5xx,
    count(*) FILTER (WHERE status_code IS NOT NULL AND NOT status_code BETWEEN 200 AND 599) AS c_other,
    count(*) FILTER (WHERE status_code IS NULL) AS c_null,
    count(*) AS total
FROM (SELECT *, {_HOUR} AS h FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY h, http_route
"""

ERROR_RATE_BY_ROUTE_HOUR_SQL = f"""
SELECT to_timestamp(h * 3600) AS window_start, http_route, count(*) AS requests,
    count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS errors_4xx,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors_5xx,
    (count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM (SELECT *, {_HOUR} AS h FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY h, http_route
"""

ROUTE_HOST_GROUPING_SETS_SQL = f"""
WITH t AS (SELECT *, {_HOUR} AS h FROM access_log WHERE "timestamp" IS NOT NULL)
SELECT to_timestamp(h * 3600) AS window_start, 'route_host' AS level, http_route, hostname,
    count(*) AS request_count, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent
FROM t GROUP BY h, http_route, hostname
UNION ALL
SELECT to_timestamp(h * 3600), 'route', http_route, NULL, count(*), CAST(sum(bytes_sent) AS BIGINT)
FROM t GROUP BY h, http_route
UNION ALL
SELECT to_timestamp(h * 3600), 'all', NULL, NULL, count(*), CAST(sum(bytes_sent) AS BIGINT)
FROM t GROUP BY h
"""

ROLLUP_TOTALS_AUDIT_SQL = """
WITH t AS (SELECT *, floor(epoch_us("timestamp") / 86400000000)::BIGINT AS d
           FROM access_log WHERE "timestamp" IS NOT NULL),
     i AS (SELECT d, count(*) AS n, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bs,
                  CAST(coalesce(sum(bytes_received), 0) AS BIGINT) AS br FROM t GROUP BY d)
SELECT to_timestamp(d * 86400) AS day_start, n AS input_rows, n AS route_requests, n AS status_requests,
    bs AS input_bytes_sent, bs AS route_bytes_sent, br AS input_bytes_received,
    br AS route_bytes_received, true AS balanced
FROM i
"""

STATUS_CODE_INVENTORY_SQL = """
SELECT status_code, count(*) AS requests,
    CASE WHEN status_code IS NULL THEN NULL ELSE status_code BETWEEN 100 AND 599 END AS valid
FROM access_log GROUP BY status_code
"""

MEASURE_EXTREMES_SQL = """
SELECT count(*) AS rows, min(response_time_ms) AS min_response_time_ms,
    max(response_time_ms) AS max_response_time_ms, min(bytes_sent) AS min_bytes_sent,
    max(bytes_sent) AS max_bytes_sent, min(bytes_received) AS min_bytes_received,
    max(bytes_received) AS max_bytes_received
FROM access_log
"""

METHOD_MIX_BY_ROUTE_SQL = """
SELECT http_route, method, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY http_route) AS share
FROM access_log GROUP BY http_route, method
"""

NORMALIZED_HOST_ROLLUP_SQL = f"""
SELECT to_timestamp(h * 3600) AS window_start, host, count(*) AS requests,
    count(DISTINCT hostname) AS raw_forms, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent
FROM (SELECT *, {_HOUR} AS h,
        regexp_replace(regexp_replace(lower(regexp_replace(hostname, '^\\s+|\\s+$', '', 'g')),
            ':[0-9]+$', ''), '\\.+$', '') AS host
      FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY h, host
"""

SLIDING_REQUEST_RATE_SQL = """
SELECT to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 900) AS window_end,
    http_route, count(*) AS requests, count(*) / 900.0 AS requests_per_second
FROM (SELECT http_route, floor(epoch_us("timestamp") / 300000000)::BIGINT - k AS s
      FROM access_log, range(3) r(k) WHERE "timestamp" IS NOT NULL)
GROUP BY s, http_route
"""
