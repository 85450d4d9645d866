"""Reports joining the log with the route catalog and the incident list."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.functions.hosts import normalized_host
from routelens.functions.requests import count_where, is_server_error
from routelens.functions.time import FIVE_MINUTES, bucket_start, day_start, hour_start, shift, ts_lit, utc_date
from routelens.sources.tables import incidents, raw_access_log, routes

# The log span the catalog reports cover: 14 UTC days.
SPAN_START = datetime(2026, 2, 2, tzinfo=timezone.utc)
SPAN_END = datetime(2026, 2, 16, tzinfo=timezone.utc)


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("timestamp").isNotNull())


def slo_breaches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly share of measured requests slower than the route's objective."""
    slo = catalog.where(F.col("latency_slo_ms").isNotNull()).select("http_route", "latency_slo_ms")
    joined = _timed(log).join(slo, "http_route")
    lat = F.col("response_time_ms")
    return (
        joined.groupBy(hour_start("timestamp").alias("window_start"), "http_route", "latency_slo_ms")
        .agg(F.count(lat).alias("measured"), count_where(lat > F.col("latency_slo_ms")).alias("breaches"))
        .select(
            "window_start",
            "http_route",
            "latency_slo_ms",
            "measured",
            "breaches",
            F.when(F.col("measured") == 0, F.lit(None)).otherwise(F.col("breaches") / F.col("measured")).alias(
                "breach_rate"
            ),
        )
    )


def slo_breach_by_route_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slo_breaches(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def team_traffic(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily requests, 5xx and bytes per owning team ('unassigned' for routes
    without an owner, 'uncatalogued' for null or unknown routes)."""
    owners = catalog.select("http_route", "owner_team", F.lit(True).alias("known"))
    joined = _timed(log).join(owners, "http_route", "left")
    team = (
        F.when(F.col("known").isNull(), F.lit("uncatalogued"))
        .when(F.col("owner_team").isNull(), F.lit("unassigned"))
        .otherwise(F.col("owner_team"))
    )
    return joined.groupBy(day_start("timestamp").alias("day_start"), team.alias("team")).agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(is_server_error()).alias("errors_5xx"),
        F.sum("bytes_sent").alias("bytes_sent"),
    )


def team_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_traffic(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def namespace_rollup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly requests, mean latency and bytes per route namespace."""
    ns = catalog.select("http_route", "namespace")
    return (
        _timed(log)
        .join(ns, "http_route", "left")
        .groupBy(hour_start("timestamp").alias("window_start"), "namespace")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.sum("bytes_sent").alias("total_bytes_sent"),
        )
    )


def namespace_rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namespace_rollup(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def unknown_routes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily traffic on null routes and routes absent from the catalog."""
    known = catalog.select("http_route")
    return (
        _timed(log)
        .join(known, "http_route", "left_anti")
        .groupBy(day_start("timestamp").alias("day_start"), "http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("hostname").alias("hostnames"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def unknown_route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_routes(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def idle_routes(log: DataFrame, catalog: DataFrame, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """(day, route) pairs where a catalog route was live but got no request."""
    days = F.sequence(ts_lit(start), shift(ts_lit(end), -86400), F.expr("INTERVAL 1 DAY"))
    live = (
        catalog.select("http_route", "owner_team", "created_at", "deleted_at", F.explode(days).alias("day_start"))
        .where(
            (F.col("created_at") < shift("day_start", 86400))
            & (F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col("day_start")))
        )
        .select("day_start", "http_route", "owner_team")
    )
    busy = (
        _timed(log)
        .where(F.col("http_route").isNotNull())
        .select(day_start("timestamp").alias("day_start"), "http_route")
        .distinct()
    )
    return live.join(busy, ["day_start", "http_route"], "left_anti")


def idle_catalog_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_routes(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def host_mismatches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests whose normalized host is not attached to their catalog route."""
    hosts = catalog.select("http_route", "hostnames")
    host = normalized_host("hostname")
    return (
        _timed(log)
        .join(hosts, "http_route")
        .withColumn("host", host)
        .where(F.col("host").isNull() | ~F.array_contains("hostnames", F.col("host")))
        .groupBy("http_route", "host")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )


def host_route_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_mismatches(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def after_deletion(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Traffic logged under routes at or after their catalog deletion time."""
    deleted = catalog.where(F.col("deleted_at").isNotNull()).select("http_route", "deleted_at")
    return (
        _timed(log)
        .join(deleted, "http_route")
        .where(F.col("timestamp") >= F.col("deleted_at"))
        .groupBy("http_route", "deleted_at")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("timestamp").alias("first_after"),
            F.max("timestamp").alias("last_after"),
        )
    )


def requests_after_route_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return after_deletion(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


def impact(log: DataFrame, incident_list: DataFrame, open_end: datetime = SPAN_END) -> DataFrame:
    """Per incident: traffic, 5xx and mean latency on its route during the
    incident and in the equally long stretch before it.

    The incident list is broadcast and joined on the route; each log row
    meets only its own route's incidents and is kept when it falls in one of
    the two stretches, so the log is never paired with unrelated incidents.
    """
    inc = incident_list.select(
        "incident_id",
        "http_route",
        F.col("opened_at"),
        F.coalesce(F.col("resolved_at"), ts_lit(open_end)).alias("end_at"),
    ).withColumn(
        "before_at",
        F.timestamp_micros(2 * F.unix_micros("opened_at") - F.unix_micros("end_at")),
    )
    joined = (
        _timed(log)
        .select("http_route", "timestamp", "status_code", "response_time_ms")
        .join(inc, "http_route")
        .where((F.col("timestamp") >= F.col("before_at")) & (F.col("timestamp") < F.col("end_at")))
    )
    during = F.col("timestamp") >= F.col("opened_at")
    lat = F.col("response_time_ms")
    counted = joined.groupBy("incident_id").agg(
        count_where(during).alias("requests_during"),
        count_where(during & is_server_error()).alias("errors_5xx_during"),
        F.avg(F.when(during, lat)).alias("avg_ms_during"),
        count_where(~during).alias("requests_before"),
        count_where(~during & is_server_error()).alias("errors_5xx_before"),
        F.avg(F.when(~during, lat)).alias("avg_ms_before"),
    )
    return (
        incident_list.select("incident_id", "http_route")
        .join(counted, "incident_id", "left")
        .select(
            "incident_id",
            "http_route",
            F.coalesce("requests_during", F.lit(0)).cast("bigint").alias("requests_during"),
            F.coalesce("errors_5xx_during", F.lit(0)).cast("bigint").alias("errors_5xx_during"),
            "avg_ms_during",
            F.coalesce("requests_before", F.lit(0)).cast("bigint").alias("requests_before"),
            F.coalesce("errors_5xx_before", F.lit(0)).cast("bigint").alias("errors_5xx_before"),
            "avg_ms_before",
        )
    )


def incident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impact(raw_access_log(spark, tables_dir), incidents(spark, tables_dir))


def labeled_buckets(log: DataFrame, incident_list: DataFrame, width: int = FIVE_MINUTES) -> DataFrame:
    """Per (5-minute bucket, route): traffic features and whether an incident
    on the route overlapped the bucket (label 1) or not (label 0).

    A bucket that several incidents overlap is repeated by the join and then joined up
    again; both groupings share one shuffle, as long as the incidents can be broadcast."""
    buckets = (
        log.where(F.col("timestamp").isNotNull() & F.col("http_route").isNotNull())
        .groupBy(bucket_start("timestamp", width).alias("window_start"), "http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(is_server_error()).alias("errors_5xx"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.max("response_time_ms").alias("max_response_time_ms"),
        )
    )
    b, i = buckets.alias("b"), incident_list.select("http_route", "opened_at", "resolved_at").alias("i")
    overlap = (
        (F.col("b.http_route") == F.col("i.http_route"))
        & (F.col("i.opened_at") < shift(F.col("b.window_start"), width))
        & (F.col("i.resolved_at").isNull() | (F.col("i.resolved_at") > F.col("b.window_start")))
    )
    labelled = b.join(i, overlap, "left").groupBy(*[F.col(f"b.{c}") for c in buckets.columns])
    return labelled.agg((F.count("i.opened_at") > 0).cast("int").alias("label"))


def incident_labeled_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_buckets(raw_access_log(spark, tables_dir), incidents(spark, tables_dir))


def activity_summary(log: DataFrame, catalog: DataFrame, incident_list: DataFrame) -> DataFrame:
    """One line per catalog route: lifetime, traffic span and incident count."""
    traffic = (
        _timed(log)
        .join(catalog.select("http_route"), "http_route", "left_semi")
        .groupBy("http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("timestamp").alias("first_request"),
            F.max("timestamp").alias("last_request"),
        )
    )
    inc = incident_list.groupBy("http_route").agg(F.count(F.lit(1)).alias("incidents"))
    return (
        catalog.select("http_route", "owner_team", "created_at", "deleted_at")
        .join(traffic, "http_route", "left")
        .join(inc, "http_route", "left")
        .select(
            "http_route",
            "owner_team",
            "created_at",
            "deleted_at",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            "first_request",
            "last_request",
            F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        )
    )


def route_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_summary(raw_access_log(spark, tables_dir), routes(spark, tables_dir), incidents(spark, tables_dir))


def hour_grid(log: DataFrame, catalog: DataFrame, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """Every catalog route by every hour of the span, zero-filled.

    The grid is generated per route with a sequence of hours; log counts per
    (route, hour) are joined onto it.
    """
    hours = F.sequence(ts_lit(start), shift(ts_lit(end), -3600), F.expr("INTERVAL 1 HOUR"))
    grid = catalog.select("http_route", F.explode(hours).alias("window_start"))
    counts = (
        _timed(log)
        .where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
        .join(catalog.select("http_route"), "http_route", "left_semi")
        .groupBy("http_route", hour_start("timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), count_where(is_server_error()).alias("errors_5xx"))
    )
    return grid.join(counts, ["http_route", "window_start"], "left").select(
        "http_route",
        "window_start",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("errors_5xx", F.lit(0)).cast("bigint").alias("errors_5xx"),
    )


def route_hour_grid_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_grid(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


_H = """floor(epoch_us(a."timestamp") / 3600000000)::BIGINT"""
_D = """floor(epoch_us(a."timestamp") / 86400000000)::BIGINT"""
_HOST = """regexp_replace(regexp_replace(lower(regexp_replace(a.hostname, '^\\s+|\\s+$', '', 'g')),
            ':[0-9]+$', ''), '\\.+$', '')"""

SLO_BREACH_BY_ROUTE_HOUR_SQL = f"""
SELECT to_timestamp({_H} * 3600) AS window_start, a.http_route, r.latency_slo_ms,
    count(a.response_time_ms) AS measured,
    count(*) FILTER (WHERE a.response_time_ms > r.latency_slo_ms) AS breaches,
    CASE WHEN count(a.response_time_ms) = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE a.response_time_ms > r.latency_slo_ms)) / count(a.response_time_ms) END
         AS breach_rate
FROM access_log a JOIN routes r ON a.http_route = r.http_route
WHERE a."timestamp" IS NOT NULL AND r.latency_slo_ms IS NOT NULL
GROUP BY {_H}, a.http_route, r.latency_slo_ms
"""

TEAM_TRAFFIC_DAILY_SQL = f"""
SELECT to_timestamp({_D} * 86400) AS day_start,
    CASE WHEN r.http_route IS NULL THEN 'uncatalogued' WHEN r.owner_team IS NULL THEN 'unassigned'
         ELSE r.owner_team END AS team,
    count(*) AS requests, count(*) FILTER (WHERE a.status_code BETWEEN 500 AND 599) AS errors_5xx,
    CAST(sum(a.bytes_sent) AS BIGINT) AS bytes_sent
FROM access_log a LEFT JOIN routes r ON a.http_route = r.http_route
WHERE a."timestamp" IS NOT NULL GROUP BY ALL
"""

NAMESPACE_ROLLUP_HOURLY_SQL = f"""
SELECT to_timestamp({_H} * 3600) AS window_start, r.namespace, count(*) AS requests,
    avg(a.response_time_ms) AS avg_response_time_ms, CAST(sum(a.bytes_sent) AS BIGINT) AS total_bytes_sent
FROM access_log a LEFT JOIN routes r ON a.http_route = r.http_route
WHERE a."timestamp" IS NOT NULL GROUP BY ALL
"""

UNKNOWN_ROUTE_TRAFFIC_SQL = f"""
SELECT to_timestamp({_D} * 86400) AS day_start, a.http_route, count(*) AS requests,
    count(DISTINCT a.hostname) AS hostnames, min(a."timestamp") AS first_seen, max(a."timestamp") AS last_seen
FROM access_log a WHERE a."timestamp" IS NOT NULL
    AND (a.http_route IS NULL OR a.http_route NOT IN (SELECT http_route FROM routes))
GROUP BY ALL
"""

IDLE_CATALOG_ROUTES_SQL = """
WITH d AS (SELECT to_timestamp(1769990400 + 86400 * k) AS day_start FROM range(14) t(k))
SELECT d.day_start, r.http_route, r.owner_team
FROM d, routes r
WHERE r.created_at < d.day_start + INTERVAL 1 DAY AND (r.deleted_at IS NULL OR r.deleted_at > d.day_start)
  AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.http_route = r.http_route
                  AND a."timestamp" >= d.day_start AND a."timestamp" < d.day_start + INTERVAL 1 DAY)
"""

HOST_ROUTE_MISMATCH_SQL = f"""
SELECT a.http_route, {_HOST} AS host, count(*) AS requests, min(a."timestamp") AS first_seen,
    max(a."timestamp") AS last_seen
FROM access_log a JOIN routes r ON a.http_route = r.http_route
WHERE a."timestamp" IS NOT NULL AND (a.hostname IS NULL OR NOT list_contains(r.hostnames, {_HOST}))
GROUP BY ALL
"""

REQUESTS_AFTER_ROUTE_DELETION_SQL = """
SELECT a.http_route, r.deleted_at, count(*) AS requests, min(a."timestamp") AS first_after,
    max(a."timestamp") AS last_after
FROM access_log a JOIN routes r ON a.http_route = r.http_route
WHERE r.deleted_at IS NOT NULL AND a."timestamp" >= r.deleted_at
GROUP BY ALL
"""

INCIDENT_IMPACT_SQL = """
WITH i AS (SELECT incident_id, http_route, opened_at,
             coalesce(resolved_at, TIMESTAMPTZ '2026-02-16 00:00:00+00') AS end_at FROM incidents),
j AS (SELECT i.*, opened_at - (end_at - opened_at) AS before_at FROM i)
SELECT j.incident_id, j.http_route,
    count(a."timestamp") FILTER (WHERE a."timestamp" >= j.opened_at) AS requests_during,
    count(a."timestamp") FILTER (WHERE a."timestamp" >= j.opened_at AND a.status_code BETWEEN 500 AND 599)
        AS errors_5xx_during,
    avg(a.response_time_ms) FILTER (WHERE a."timestamp" >= j.opened_at) AS avg_ms_during,
    count(a."timestamp") FILTER (WHERE a."timestamp" < j.opened_at) AS requests_before,
    count(a."timestamp") FILTER (WHERE a."timestamp" < j.opened_at AND a.status_code BETWEEN 500 AND 599)
        AS errors_5xx_before,
    avg(a.response_time_ms) FILTER (WHERE a."timestamp" < j.opened_at) AS avg_ms_before
FROM j LEFT JOIN access_log a ON a.http_route = j.http_route
    AND a."timestamp" >= j.before_at AND a."timestamp" < j.end_at
GROUP BY j.incident_id, j.http_route
"""

INCIDENT_LABELED_BUCKETS_SQL = """
WITH b AS (SELECT floor(epoch_us("timestamp") / 300000000)::BIGINT AS k, http_route, count(*) AS requests,
             count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors_5xx,
             avg(response_time_ms) AS avg_response_time_ms, max(response_time_ms) AS max_response_time_ms
           FROM access_log WHERE "timestamp" IS NOT NULL AND http_route IS NOT NULL GROUP BY ALL)
SELECT to_timestamp(k * 300) AS window_start, http_route, requests, errors_5xx, avg_response_time_ms,
    max_response_time_ms,
    CAST(EXISTS (SELECT 1 FROM incidents i WHERE i.http_route = b.http_route
        AND i.opened_at < to_timestamp(k * 300 + 300)
        AND (i.resolved_at IS NULL OR i.resolved_at > to_timestamp(k * 300))) AS INTEGER) AS label
FROM b
"""

ROUTE_ACTIVITY_SUMMARY_SQL = """
SELECT r.http_route, r.owner_team, r.created_at, r.deleted_at,
    (SELECT count(*) FROM access_log a WHERE a.http_route = r.http_route AND a."timestamp" IS NOT NULL) AS requests,
    (SELECT min("timestamp") FROM access_log a WHERE a.http_route = r.http_route) AS first_request,
    (SELECT max("timestamp") FROM access_log a WHERE a.http_route = r.http_route) AS last_request,
    (SELECT count(*) FROM incidents i WHERE i.http_route = r.http_route) AS incidents
FROM routes r
"""

ROUTE_HOUR_GRID_FILLED_SQL = """
WITH h AS (SELECT 491664 + k AS b FROM range(336) t(k)),
c AS (SELECT http_route, floor(epoch_us("timestamp") / 3600000000)::BIGINT AS b, count(*) AS n,
        count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS e
      FROM access_log WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT r.http_route, to_timestamp(h.b * 3600) AS window_start, coalesce(c.n, 0) AS requests,
    coalesce(c.e, 0) AS errors_5xx
FROM routes r CROSS JOIN h LEFT JOIN c ON c.http_route = r.http_route AND c.b = h.b
"""


def availability(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily availability and latency-objective compliance per catalog route.

    availability = 1 - 5xx / requests. slo_compliance is the share of
    measured requests at or under the route's latency objective (null when
    the route has no objective or no measured request).
    """
    slo = catalog.select("http_route", "latency_slo_ms")
    lat = F.col("response_time_ms")
    daily = (
        _timed(log)
        .join(slo, "http_route")
        .groupBy(day_start("timestamp").alias("day_start"), "http_route", "latency_slo_ms")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(is_server_error()).alias("errors_5xx"),
            F.count(lat).alias("measured"),
            count_where(lat <= F.col("latency_slo_ms")).alias("within_slo"),
        )
    )
    compliance = F.when(F.col("latency_slo_ms").isNull() | (F.col("measured") == 0), F.lit(None)).otherwise(
        F.col("within_slo") / F.col("measured")
    )
    return daily.select(
        "day_start",
        "http_route",
        "requests",
        "errors_5xx",
        (1 - F.col("errors_5xx") / F.col("requests")).alias("availability"),
        "measured",
        "latency_slo_ms",
        compliance.alias("slo_compliance"),
    )


def route_availability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


ROUTE_AVAILABILITY_DAILY_SQL = f"""
SELECT to_timestamp({_D} * 86400) AS day_start, a.http_route, count(*) AS requests,
    count(*) FILTER (WHERE a.status_code BETWEEN 500 AND 599) AS errors_5xx,
    1 - (count(*) FILTER (WHERE a.status_code BETWEEN 500 AND 599)) / count(*) AS availability,
    count(a.response_time_ms) AS measured, r.latency_slo_ms,
    CASE WHEN r.latency_slo_ms IS NULL OR count(a.response_time_ms) = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE a.response_time_ms <= r.latency_slo_ms)) / count(a.response_time_ms) END
        AS slo_compliance
FROM access_log a JOIN routes r ON a.http_route = r.http_route
WHERE a."timestamp" IS NOT NULL
GROUP BY {_D}, a.http_route, r.latency_slo_ms
"""


# Share of requests allowed to exceed the latency objective, and the
# multi-window burn-rate thresholds that page (1 hour and 6 hours).
SLO_BUDGET = 0.01
PAGE_BURN_1H = 14.4
PAGE_BURN_6H = 6.0


def slo_burn(log: DataFrame, catalog: DataFrame, budget: float = SLO_BUDGET) -> DataFrame:
    """Hourly latency-objective burn rates per route over 1-hour and 6-hour windows.

    burn = (share of measured requests slower than the objective) / budget;
    a route-hour pages when both the 1-hour and the 6-hour burn reach their
    thresholds. Rows are counted per (route, hour) first; the 6-hour window
    runs over those hourly rows.
    """
    slo = catalog.where(F.col("latency_slo_ms").isNotNull()).select("http_route", "latency_slo_ms")
    lat = F.col("response_time_ms")
    hourly = (
        _timed(log)
        .join(slo, "http_route")
        .groupBy(hour_start("timestamp").alias("window_start"), "http_route", "latency_slo_ms")
        .agg(F.count(lat).alias("measured_1h"), count_where(lat > F.col("latency_slo_ms")).alias("slow_1h"))
    )
    w = Window.partitionBy("http_route").orderBy(F.unix_seconds("window_start")).rangeBetween(-5 * 3600, 0)

    def burn(slow, measured):
        return F.when(measured == 0, F.lit(None)).otherwise(slow / measured / F.lit(budget))

    out = hourly.select(
        "window_start",
        "http_route",
        "latency_slo_ms",
        "measured_1h",
        "slow_1h",
        burn(F.col("slow_1h"), F.col("measured_1h")).alias("burn_1h"),
        F.sum("measured_1h").over(w).cast("bigint").alias("measured_6h"),
        F.sum("slow_1h").over(w).cast("bigint").alias("slow_6h"),
    ).withColumn("burn_6h", burn(F.col("slow_6h"), F.col("measured_6h")))
    page = F.coalesce((F.col("burn_1h") >= PAGE_BURN_1H) & (F.col("burn_6h") >= PAGE_BURN_6H), F.lit(False))
    return out.withColumn("page", page)


def route_latency_slo_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slo_burn(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


ROUTE_LATENCY_SLO_BURN_SQL = f"""
WITH h AS (
  SELECT {_H} AS b, a.http_route, r.latency_slo_ms, count(a.response_time_ms) AS measured_1h,
      count(*) FILTER (WHERE a.response_time_ms > r.latency_slo_ms) AS slow_1h
  FROM access_log a JOIN routes r ON a.http_route = r.http_route
  WHERE a."timestamp" IS NOT NULL AND r.latency_slo_ms IS NOT NULL
  GROUP BY ALL),
w AS (
  SELECT *, CAST(sum(measured_1h) OVER s AS BIGINT) AS measured_6h, CAST(sum(slow_1h) OVER s AS BIGINT) AS slow_6h
  FROM h WINDOW s AS (PARTITION BY http_route ORDER BY b RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)),
x AS (
  SELECT *, CASE WHEN measured_1h = 0 THEN NULL ELSE slow_1h / measured_1h / 0.01 END AS burn_1h,
      CASE WHEN measured_6h = 0 THEN NULL ELSE slow_6h / measured_6h / 0.01 END AS burn_6h
  FROM w)
SELECT to_timestamp(b * 3600) AS window_start, http_route, latency_slo_ms, measured_1h, slow_1h, burn_1h,
    measured_6h, slow_6h, burn_6h, coalesce(burn_1h >= 14.4 AND burn_6h >= 6.0, false) AS page
FROM x
"""


def error_budgets(log: DataFrame, catalog: DataFrame, allowed: float = SLO_BUDGET) -> DataFrame:
    """Per calendar month (UTC) and catalog route, the shares spent of two error budgets.

    Each budget allows a share of requests to fail: those answered 5xx, of all requests,
    and those slower than the route's latency objective, of the measured ones. A share of
    1 means that the budget is used up. Routes without an objective have no latency budget.
    """
    slo, ms = F.col("latency_slo_ms"), F.col("response_time_ms")
    month = F.trunc(utc_date("timestamp"), "month")
    months = (
        _timed(log)
        .join(catalog.select("http_route", "latency_slo_ms"), "http_route")
        .groupBy(month.alias("month"), "http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(is_server_error()).alias("errors_5xx"),
            count_where(slo.isNotNull() & ms.isNotNull()).alias("measured"),
            count_where(ms > slo).alias("slow"),
        )
    )
    return months.select(
        F.timestamp_seconds(F.unix_date("month") * F.lit(86400).cast("long")).alias("month_start"),
        "http_route",
        "requests",
        "errors_5xx",
        (F.col("errors_5xx") / (allowed * F.col("requests"))).alias("availability_budget_spent"),
        "measured",
        "slow",
        F.when(F.col("measured") > 0, F.col("slow") / (allowed * F.col("measured"))).alias("latency_budget_spent"),
    )


def route_error_budget_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_budgets(raw_access_log(spark, tables_dir), routes(spark, tables_dir))


ROUTE_ERROR_BUDGET_MONTHLY_SQL = """
SELECT date_trunc('month', "timestamp") AS month_start, a.http_route, count(*) AS requests,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors_5xx,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / (0.01 * count(*)) AS availability_budget_spent,
    count(response_time_ms) FILTER (WHERE latency_slo_ms IS NOT NULL) AS measured,
    count(*) FILTER (WHERE response_time_ms > latency_slo_ms) AS slow,
    CASE WHEN measured > 0 THEN slow / (0.01::DOUBLE * measured) END AS latency_budget_spent
FROM access_log a JOIN routes r ON a.http_route = r.http_route
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""
