"""Requests in flight: how many a route served at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.analytics.quality import ACCESS_LOG_DEDUP_SQL, dedup
from routelens.functions.time import day_start
from routelens.sources.tables import raw_access_log

#: Microseconds in a slice of time that one task sums up.
SLICE = 60_000_000


def peak_in_flight(requests: DataFrame) -> DataFrame:
    """Per UTC day and route, the most requests in flight at a request's start, and when first.

    A request is in flight from its timestamp, included, until response_time_ms later,
    excluded. Requests without a route, a time or a latency of a microsecond are left out.

    Starts count +1 and ends -1, and running sums over both give the load. Time is cut into
    minutes: each adds up its own events, on top of what all earlier minutes of the
    route left open. So a busy route is spread over as many tasks as it has minutes, and
    the sums of whole minutes, a bounded number a route, are all that is added up in order.
    """
    start = F.unix_micros("timestamp")
    end = start + F.round(F.col("response_time_ms") * 1000).cast("long")
    timed = requests.where("timestamp is not null and http_route is not null and response_time_ms >= 0.001")
    event = F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))
    events = timed.select("http_route", event.alias("e")).select("http_route", F.floor(F.col("e.at") / SLICE).alias("slice"), "e.*")

    earlier = Window.partitionBy("http_route").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy("http_route", "slice").agg(F.sum("change").alias("change"))
    slices = slices.select("http_route", "slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open"))

    # Events at one instant count together: a range frame ends with the last of them.
    so_far = Window.partitionBy("http_route", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    starts = events.withColumn("inside", F.sum("change").over(so_far)).where("change > 0")
    at = starts.join(slices, ["http_route", "slice"]).select("http_route", "at", (F.col("inside") + F.col("open")).alias("load"))
    peak = F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("peak")
    days = at.groupBy(day_start(F.timestamp_micros("at")).alias("day_start"), "http_route").agg(peak)
    return days.select("day_start", "http_route", F.col("peak.load").alias("peak_in_flight"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


def peak_concurrent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak load of every route and day, each request counted once however often it was delivered."""
    return peak_in_flight(dedup(raw_access_log(spark, tables_dir)))


PEAK_CONCURRENT_REQUESTS_SQL = f"""
WITH r AS (
  SELECT http_route, epoch_us("timestamp") AS s, epoch_us("timestamp") + CAST(round(response_time_ms * 1000) AS BIGINT) AS e
  FROM ({ACCESS_LOG_DEDUP_SQL})
  WHERE "timestamp" IS NOT NULL AND http_route IS NOT NULL AND response_time_ms >= 0.001),
changes AS (SELECT http_route, s AS t, 1 AS d FROM r UNION ALL SELECT http_route, e, -1 FROM r),
loads AS (SELECT http_route, t, d, CAST(sum(d) OVER (PARTITION BY http_route ORDER BY t) AS BIGINT) AS load FROM changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY http_route, t // 86400000000 ORDER BY load DESC, t) AS place FROM loads WHERE d = 1)
SELECT to_timestamp(t // 86400000000 * 86400) AS day_start, http_route, load AS peak_in_flight, make_timestamptz(t) AS peak_at
FROM ranked WHERE place = 1
"""
