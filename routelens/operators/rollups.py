"""The route and status rollups: metrics per event-time bucket.

Both are one hash aggregation keyed by (bucket, route, host|status). Spark
plans them as a partial aggregate before the shuffle and a final one after
it, so a hot route sends at most one row per bucket and key from each map
task; their cost grows with the number of groups, not with skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.functions.requests import status_class
from routelens.functions.time import FIVE_MINUTES, bucket_start, shift, ts_lit, width_seconds

ROUTE_METRICS_COLUMNS = [
    "http_route",
    "hostname",
    "request_count",
    "avg_response_time_ms",
    "min_response_time_ms",
    "max_response_time_ms",
    "total_bytes_sent",
    "total_bytes_received",
    "window_start",
    "window_end",
    "processed_at",
]

STATUS_METRICS_COLUMNS = ["http_route", "status_code", "count", "window_start", "window_end", "processed_at"]


def processed_stamp(processed_at: datetime | Column | None) -> Column:
    """The run's processing-time stamp: a fixed instant, or the query start time."""
    if processed_at is None:
        return F.current_timestamp()
    if isinstance(processed_at, Column):
        return processed_at
    return ts_lit(processed_at)


def _bucketed(log: DataFrame, width: int | str | timedelta) -> tuple[DataFrame, int]:
    w = width_seconds(width)
    return (
        log.where(F.col("timestamp").isNotNull()).withColumn("window_start", bucket_start("timestamp", w)),
        w,
    )


def route_measures() -> list[Column]:
    """Request count, latency mean/min/max and byte totals of a group."""
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.min("response_time_ms").alias("min_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
        F.sum("bytes_received").alias("total_bytes_received"),
    ]


def route_rollup(
    log: DataFrame,
    width: int | str | timedelta = FIVE_MINUTES,
    processed_at: datetime | Column | None = None,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Route metrics per (bucket, http_route, hostname).

    Rows with a null timestamp are dropped; null route or host form their own
    groups. Latency statistics ignore null latencies (null when a group has
    none) and byte totals ignore null byte counts (null when all are null);
    request_count counts every row. processed_at is the given instant, or the
    query's start time when None.
    """
    keys = list(extra_keys or [])
    b, w = _bucketed(log, width)
    agg = b.groupBy(*keys, "window_start", "http_route", "hostname").agg(*route_measures())
    return agg.select(
        *keys,
        "http_route",
        "hostname",
        "request_count",
        "avg_response_time_ms",
        "min_response_time_ms",
        "max_response_time_ms",
        "total_bytes_sent",
        "total_bytes_received",
        "window_start",
        shift("window_start", w).alias("window_end"),
        processed_stamp(processed_at).alias("processed_at"),
    )


def status_rollup(
    log: DataFrame,
    width: int | str | timedelta = FIVE_MINUTES,
    processed_at: datetime | Column | None = None,
) -> DataFrame:
    """Request count per (bucket, http_route, exact status_code); hosts are merged."""
    b, w = _bucketed(log, width)
    agg = b.groupBy("window_start", "http_route", "status_code").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(
        "http_route",
        "status_code",
        "count",
        "window_start",
        shift("window_start", w).alias("window_end"),
        processed_stamp(processed_at).alias("processed_at"),
    )


def shared_rollup(log: DataFrame, width: int | str | timedelta = FIVE_MINUTES) -> DataFrame:
    """What the route and the status table are both made from: one row per (bucket,
    http_route, hostname, status_code), with counts and sums that add up further."""
    b, _ = _bucketed(log, width)
    return b.groupBy("window_start", "http_route", "hostname", "status_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("response_time_ms").alias("timed"),
        F.sum("response_time_ms").alias("total_ms"),
        F.min("response_time_ms").alias("min_ms"),
        F.max("response_time_ms").alias("max_ms"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
    )


def route_rollup_of_shared(
    shared: DataFrame, width: int | str | timedelta = FIVE_MINUTES, processed_at: datetime | Column | None = None
) -> DataFrame:
    """`route_rollup` of the log that `shared_rollup` was made from."""
    return shared.groupBy("window_start", "http_route", "hostname").agg(
        F.sum("requests").alias("request_count"),
        F.try_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_response_time_ms"),
        F.min("min_ms").alias("min_response_time_ms"),
        F.max("max_ms").alias("max_response_time_ms"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
        F.sum("bytes_received").alias("total_bytes_received"),
    ).select(
        *ROUTE_METRICS_COLUMNS[:-2],
        shift("window_start", width_seconds(width)).alias("window_end"),
        processed_stamp(processed_at).alias("processed_at"),
    )


def status_rollup_of_shared(
    shared: DataFrame, width: int | str | timedelta = FIVE_MINUTES, processed_at: datetime | Column | None = None
) -> DataFrame:
    """`status_rollup` of the log that `shared_rollup` was made from."""
    return shared.groupBy("window_start", "http_route", "status_code").agg(F.sum("requests").alias("count")).select(
        *STATUS_METRICS_COLUMNS[:-2],
        shift("window_start", width_seconds(width)).alias("window_end"),
        processed_stamp(processed_at).alias("processed_at"),
    )


def status_class_rollup(log: DataFrame, width: int | str | timedelta = FIVE_MINUTES) -> DataFrame:
    """Request count per (bucket, http_route, status class: 1xx-5xx, other, unknown)."""
    b, w = _bucketed(log, width)
    agg = b.groupBy("window_start", "http_route", status_class("status_code").alias("status_class")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return agg.select(
        "window_start",
        shift("window_start", w).alias("window_end"),
        "http_route",
        "status_class",
        "count",
    )
