"""Streaming rollups of the access log.

* ``start_route_metrics_upsert`` / ``start_status_metrics_upsert``: the
  route and status rollups kept current as rows arrive, however late. The
  aggregation runs in update mode with no watermark, so no row is dropped;
  each micro-batch's changed groups take the place of their old rows in a
  day-partitioned catalog table, which holds every group once.
  Group state lives in the checkpointed state store (RocksDB when
  configured), so a restart resumes without loss or double counting.
* ``start_error_alerts``: per (5-minute bucket, route) request and 5xx
  counts, kept in place with an ``alerting`` flag that follows the current
  counts; the alert view is the flagged rows.
* ``watermarked_route_metrics``: the route rollup finalised per bucket once
  the event-time watermark passes it, in append mode; later rows for a
  finalised bucket are dropped, which bounds state.
* ``stream_sessions``: client sessions with a 30-minute inactivity gap from
  session windows under a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routelens.functions.requests import count_where, is_server_error
from routelens.functions.time import FIVE_MINUTES, bucket_start, shift
from routelens.operators.rollups import route_measures
from routelens.plans.sinks import merge_rows

ROUTE_KEYS = ["window_start", "http_route", "hostname"]
STATUS_KEYS = ["window_start", "http_route", "status_code"]
ALERT_KEYS = ["window_start", "http_route"]

STREAM_ROUTE_COLUMNS = [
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
]
STREAM_STATUS_COLUMNS = ["http_route", "status_code", "count", "window_start", "window_end"]
ALERT_COLUMNS = ["window_start", "http_route", "requests", "errors_5xx", "error_share"]


def _bucketed(stream: DataFrame, width: int) -> DataFrame:
    return stream.where(F.col("timestamp").isNotNull()).withColumn("window_start", bucket_start("timestamp", width))


def route_metrics_updates(stream: DataFrame, width: int = FIVE_MINUTES) -> DataFrame:
    """Streaming route rollup: every group's current metrics."""
    agg = _bucketed(stream, width).groupBy("window_start", "http_route", "hostname").agg(*route_measures())
    return agg.withColumn("window_end", shift("window_start", width)).select(*STREAM_ROUTE_COLUMNS)


def status_metrics_updates(stream: DataFrame, width: int = FIVE_MINUTES) -> DataFrame:
    """Streaming status rollup: every group's current count."""
    agg = _bucketed(stream, width).groupBy("window_start", "http_route", "status_code").agg(
        F.count(F.lit(1)).alias("count")
    )
    return agg.withColumn("window_end", shift("window_start", width)).select(*STREAM_STATUS_COLUMNS)


def _start_upsert(updates: DataFrame, table: str, keys: list[str], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_rows(batch, table, keys))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_route_metrics_upsert(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the route rollup table current from a log stream."""
    return _start_upsert(route_metrics_updates(stream), table, ROUTE_KEYS, checkpoint, trigger)


def start_status_metrics_upsert(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the status rollup table current from a log stream."""
    return _start_upsert(status_metrics_updates(stream), table, STATUS_KEYS, checkpoint, trigger)


def error_alert_updates(
    stream: DataFrame, min_requests: int = 50, min_share: float = 0.2, width: int = FIVE_MINUTES
) -> DataFrame:
    """Per (bucket, route): current requests and 5xx, error share and whether
    the group is alerting (requests >= min_requests and share >= min_share)."""
    agg = (
        _bucketed(stream, width)
        .where(F.col("http_route").isNotNull())
        .groupBy("window_start", "http_route")
        .agg(F.count(F.lit(1)).alias("requests"), count_where(is_server_error()).alias("errors_5xx"))
    )
    share = F.col("errors_5xx") / F.col("requests")
    return agg.select(
        *ALERT_KEYS,
        "requests",
        "errors_5xx",
        share.alias("error_share"),
        ((F.col("requests") >= min_requests) & (share >= min_share)).alias("alerting"),
    )


def start_error_alerts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    min_requests: int = 50,
    min_share: float = 0.2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the alert table current; read alerts with `current_alerts`."""
    return _start_upsert(error_alert_updates(stream, min_requests, min_share), table, ALERT_KEYS, checkpoint, trigger)


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).where("alerting").select(*ALERT_COLUMNS)


def watermarked_route_metrics(stream: DataFrame, delay: str = "10 minutes", width: int = FIVE_MINUTES) -> DataFrame:
    """Route rollup emitted once per bucket when the watermark passes its end.

    Rows arriving after the watermark passed their bucket are dropped; the
    state holds only buckets still open.
    """
    agg = (
        stream.where(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", f"{width} seconds").alias("w"), "http_route", "hostname")
        .agg(*route_measures())
    )
    return agg.select(
        *[c for c in STREAM_ROUTE_COLUMNS if c not in ("window_start", "window_end")],
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def stream_sessions(stream: DataFrame, gap: str = "30 minutes", delay: str = "1 hour") -> DataFrame:
    """Client sessions (remote_addr, user_agent) closed by an inactivity gap,
    emitted once the watermark passes the session's end."""
    agg = (
        stream.where(F.col("timestamp").isNotNull() & F.col("remote_addr").isNotNull())
        .withWatermark("timestamp", delay)
        .groupBy(F.session_window("timestamp", gap).alias("s"), "remote_addr", "user_agent")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("http_route").alias("routes"),
        )
    )
    return agg.select("remote_addr", "user_agent", "session_start", "session_end", "requests", "routes")
