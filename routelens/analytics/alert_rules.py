"""Error-share alert rules replayed over the log against recorded incidents."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.functions.requests import count_where, is_server_error
from routelens.functions.time import FIVE_MINUTES, bucket_start, seconds_between, shift
from routelens.sources.tables import incidents, raw_access_log

MIN_REQUESTS = (1, 10, 50)
THRESHOLDS = (0.05, 0.1, 0.2, 0.5)


def backtest(
    log: DataFrame,
    incident_list: DataFrame,
    min_requests: tuple[int, ...] = MIN_REQUESTS,
    thresholds: tuple[float, ...] = THRESHOLDS,
    width: int = FIVE_MINUTES,
) -> DataFrame:
    """How each rule would have done: alerts, false alerts, incidents found and their delay.

    A rule fires on a bucket of a route that has at least min_requests and a share of 5xx
    responses of at least the threshold. An alert is false if no incident with errors was
    open on the route meanwhile. The log is rolled up once; each bucket meets its own
    route's incidents only, in one list a route.
    """
    rules = F.array(*(F.struct(F.lit(n).alias("min_requests"), F.lit(t).alias("threshold")) for n, t in product(min_requests, thresholds)))
    failures = incident_list.where(F.col("symptom").isin("errors", "both"))
    of_route = failures.groupBy("http_route").agg(F.collect_list(F.struct("incident_id", "opened_at", "resolved_at")).alias("known"))
    buckets = (
        log.where("timestamp is not null and http_route is not null")
        .groupBy(bucket_start("timestamp", width).alias("start"), "http_route")
        .agg(F.count("*").alias("requests"), count_where(is_server_error()).alias("errors"))
        .withColumn("end", shift("start", width))
        .join(of_route, "http_route", "left")
    )

    def meets(i):
        return (i.opened_at < F.col("end")) & (i.resolved_at.isNull() | (i.resolved_at > F.col("start")))

    def fires(rule):
        return (F.col("requests") >= rule.min_requests) & (F.col("errors") / F.col("requests") >= rule.threshold)

    met = F.filter(F.coalesce("known", F.array()), meets)
    fired = buckets.select("end", met.alias("met"), F.explode(F.filter(rules, fires)).alias("rule"))
    # A bucket counts as an alert once, with the first incident it meets.
    alerts = fired.select("rule", "end", F.size("met").alias("meets"), F.posexplode_outer("met").alias("place", "incident")).select(
        "rule",
        "incident.incident_id",
        "incident.opened_at",
        "end",
        (F.coalesce("place", F.lit(0)) == 0).cast("long").alias("alerts"),
        (F.col("meets") == 0).cast("long").alias("false_alerts"),
    )
    # Every rule meets every incident, and none, once without an alert, so that all are counted.
    none = F.lit(None)
    unmet = failures.select("incident_id", "opened_at").unionByName(
        log.sparkSession.range(1).select(none.cast("long").alias("incident_id"), none.cast("timestamp").alias("opened_at"))
    )
    unmet = unmet.select(
        F.explode(rules).alias("rule"), "*", none.cast("timestamp").alias("end"), F.lit(0).cast("long").alias("alerts"), F.lit(0).cast("long").alias("false_alerts")
    )
    found = alerts.unionByName(unmet).groupBy("rule", "incident_id").agg(
        F.sum("alerts").alias("alerts"), F.sum("false_alerts").alias("false_alerts"), F.min("opened_at").alias("opened_at"), F.min("end").alias("first")
    )
    detected = F.col("incident_id").isNotNull() & F.col("first").isNotNull()
    return found.groupBy("rule").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("false_alerts").alias("false_alerts"),
        F.count("incident_id").alias("incidents"),
        count_where(detected).alias("detected"),
        F.avg(F.when(detected, seconds_between("first", "opened_at"))).alias("mean_delay_s"),
    ).select("rule.*", "alerts", "false_alerts", "incidents", "detected", "mean_delay_s")


def alert_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest(raw_access_log(spark, tables_dir), incidents(spark, tables_dir))


ALERT_RULE_BACKTEST_SQL = """
WITH b AS (
  SELECT http_route, to_timestamp(k * 300) AS s, to_timestamp(k * 300 + 300) AS e, n, bad / n AS share
  FROM (SELECT http_route, epoch_us("timestamp") // 300000000 AS k, count(*) AS n,
            count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS bad
        FROM access_log WHERE "timestamp" IS NOT NULL AND http_route IS NOT NULL GROUP BY ALL)),
i AS (SELECT * FROM incidents WHERE symptom IN ('errors', 'both')),
rules AS (SELECT * FROM (VALUES (1), (10), (50)) a(m), (VALUES (0.05::DOUBLE), (0.1), (0.2), (0.5)) c(t)),
fired AS (SELECT m, t, b.* FROM rules JOIN b ON n >= m AND share >= t),
met AS (
  SELECT m, t, incident_id, min(opened_at) AS opened_at, min(e) AS first
  FROM fired f JOIN i ON i.http_route = f.http_route AND opened_at < e AND (resolved_at IS NULL OR resolved_at > s)
  GROUP BY ALL)
SELECT CAST(m AS INTEGER) AS min_requests, t AS threshold,
    (SELECT count(*) FROM fired f WHERE f.m = r.m AND f.t = r.t) AS alerts,
    (SELECT count(*) FROM fired f WHERE f.m = r.m AND f.t = r.t AND NOT EXISTS (
        SELECT 1 FROM i WHERE i.http_route = f.http_route AND opened_at < e AND (resolved_at IS NULL OR resolved_at > s))) AS false_alerts,
    (SELECT count(*) FROM i) AS incidents,
    (SELECT count(*) FROM met WHERE met.m = r.m AND met.t = r.t) AS detected,
    (SELECT avg((epoch_us(first) - epoch_us(opened_at)) / 1e6) FROM met WHERE met.m = r.m AND met.t = r.t) AS mean_delay_s
FROM rules r
"""
