"""Client reports: distinct clients, top and heavy-hitter addresses, agent
products, client networks, per-client activity and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.functions.clients import client_address, client_network
from routelens.functions.requests import user_agent_product
from routelens.functions.time import day_start, hour_start, utc_date
from routelens.sources.tables import raw_access_log

SESSION_GAP_SECONDS = 30 * 60
SESSION_ROWS_PER_TASK = 200_000


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("timestamp").isNotNull())


def distinct_clients(log: DataFrame) -> DataFrame:
    """Requests and exact distinct clients per (UTC day, route).

    Spark plans the distinct count as an aggregation on (day, route, client)
    first, so duplicates collapse before the shuffle.
    """
    return (
        _timed(log)
        .groupBy(day_start("timestamp").alias("day_start"), "http_route")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct(client_address("remote_addr")).alias("distinct_clients"),
        )
    )


def distinct_clients_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_clients(raw_access_log(spark, tables_dir))


def distinct_clients_sketched(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct clients per (UTC day, route) from HLL sketches.

    Sketches are built per hour and unioned per day, so the daily value is the
    estimate over the merged hourly states; hourly sketches could be stored
    and re-merged for any longer span. lg_k = 14 keeps the relative standard
    error below 1% and counts small sets exactly.
    """
    hourly = (
        _timed(log)
        .groupBy(
            day_start("timestamp").alias("day_start"), "http_route", hour_start("timestamp").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.hll_sketch_agg(client_address("remote_addr"), lg_k).alias("sketch"),
        )
    )
    return hourly.groupBy("day_start", "http_route").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("distinct_clients_est"),
    )


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_clients_sketched(raw_access_log(spark, tables_dir))


def top_clients(log: DataFrame, k: int = 20) -> DataFrame:
    """Each UTC day's k addresses receiving the most response bytes."""
    per_client = (
        log.where(F.col("timestamp").isNotNull() & F.col("remote_addr").isNotNull())
        .groupBy(day_start("timestamp").alias("day_start"), "remote_addr")
        .agg(
            F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes_total"),
            F.count(F.lit(1)).alias("requests"),
        )
    )
    w = Window.partitionBy("day_start").orderBy(F.col("bytes_total").desc(), F.col("remote_addr").asc())
    return (
        per_client.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day_start", "rank", "remote_addr", "bytes_total", "requests")
    )


def top_clients_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clients(raw_access_log(spark, tables_dir))


def heavy_hitters(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC hour, addresses sending at least `share` of the hour's requests.

    Counts are exact: a partial aggregation in each map task collapses an
    address's rows before the shuffle, so memory per task is bounded by the
    distinct addresses it sees and the shuffle by one row per address and
    task. The hour total (null addresses included) comes from the same counts: both
    sides of the join read one shuffle.
    """
    per_addr = (
        _timed(log)
        .groupBy(hour_start("timestamp").alias("window_start"), "remote_addr")
        .agg(F.count(F.lit(1)).alias("requests_est"))
    )
    totals = per_addr.groupBy("window_start").agg(F.sum("requests_est").alias("hour_total"))
    # A filter on the address alone would move below one side's counts and make them differ.
    known = F.when(F.col("remote_addr").isNotNull(), F.col("requests_est"))
    return (
        per_addr.join(totals, "window_start")
        .where(known >= F.lit(share) * F.col("hour_total"))
        .select("window_start", "remote_addr", "requests_est")
    )


def heavy_hitter_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(raw_access_log(spark, tables_dir))


def agent_products(log: DataFrame) -> DataFrame:
    """Daily requests and distinct addresses per user-agent product token."""
    return (
        _timed(log)
        .groupBy(day_start("timestamp").alias("day_start"), user_agent_product("user_agent").alias("product"))
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("remote_addr").alias("clients"))
    )


def user_agent_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_products(raw_access_log(spark, tables_dir))


def network_rollup(log: DataFrame) -> DataFrame:
    """Daily requests, addresses and bytes per client network (/24 or /48)."""
    return (
        _timed(log)
        .groupBy(day_start("timestamp").alias("day_start"), client_network("remote_addr").alias("network"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("remote_addr").alias("addresses"),
            F.sum("bytes_sent").alias("bytes_sent"),
        )
    )


def client_network_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_rollup(raw_access_log(spark, tables_dir))


def first_last_seen(log: DataFrame) -> DataFrame:
    """Per address: first and last request, volume, routes and active days.

    The log is first reduced to one row per (address, day, route); the
    distinct counts then run over that much smaller table.
    """
    daily = (
        log.where(F.col("timestamp").isNotNull() & F.col("remote_addr").isNotNull())
        .groupBy("remote_addr", utc_date("timestamp").alias("day"), "http_route")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("remote_addr").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum("n").cast("bigint").alias("requests"),
        F.countDistinct("http_route").alias("routes"),
        F.countDistinct("day").cast("int").alias("active_days"),
    )


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_last_seen(raw_access_log(spark, tables_dir))


def sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each (remote_addr, user_agent): runs of requests with no
    silence longer than gap_seconds.

    Within a slot of time no wider than the gap no two requests can be more than
    the gap apart, so a session can only break between slots. The log is reduced
    once to (client, slot, route) rows with first/last time and count; one window
    pass over a client's rows then finds each slot's first request, the last
    request of all earlier slots, whether the slot starts a session, and the
    session's starting slot. A client's rows are bounded by the time span
    (and routes), not by its traffic, so a crawler sending a third of all
    rows costs no more than any steady client.

    Both steps are dealt out to as many tasks as the log's length asks for, so a
    task's memory doesn't grow with it. Slots are a quarter of the gap, which
    spreads a busy client's requests over more tasks.
    """
    keys = ["remote_addr", "user_agent"]
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, log.count() // SESSION_ROWS_PER_TASK + 1)
    slot = F.floor(F.unix_micros("timestamp") / F.lit(gap_seconds * 250_000)).alias("slot")
    pieces = (
        log.where(F.col("timestamp").isNotNull() & F.col("remote_addr").isNotNull())
        .select(*keys, slot, "http_route", "timestamp")
        .repartition(tasks, *keys, "slot", "http_route")
        .groupBy(*keys, "slot", "http_route")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
        .repartition(tasks, *keys)
    )
    w = Window.partitionBy(*keys).orderBy("slot")
    slot_first = F.min("first").over(w.rangeBetween(0, 0))
    before_last = F.max("last").over(w.rangeBetween(Window.unboundedPreceding, -1))
    gap_us = F.unix_micros(slot_first) - F.unix_micros(before_last)
    starts = before_last.isNull() | (gap_us > gap_seconds * 1_000_000)
    marked = pieces.withColumn("start_slot", F.when(starts, F.col("slot")))
    sessioned = marked.withColumn(
        "session_slot", F.max("start_slot").over(w.rangeBetween(Window.unboundedPreceding, 0))
    )
    return sessioned.groupBy(*keys, "session_slot").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").cast("bigint").alias("requests"),
        F.countDistinct("http_route").alias("routes"),
    ).select(*keys, "session_start", "session_end", "requests", "routes")


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions(raw_access_log(spark, tables_dir))


_TIMED = """FROM access_log WHERE "timestamp" IS NOT NULL"""
_DAY = """floor(epoch_us("timestamp") / 86400000000)::BIGINT"""
_CLIENT = """CASE WHEN regexp_matches(remote_addr, '^([0-9]{1,3}(\\.[0-9]{1,3}){3}):[0-9]+$')
             THEN regexp_extract(remote_addr, '^([0-9]{1,3}(\\.[0-9]{1,3}){3}):[0-9]+$', 1)
             ELSE remote_addr END"""

DISTINCT_CLIENTS_EXACT_SQL = f"""
SELECT to_timestamp(d * 86400) AS day_start, http_route, count(*) AS requests,
    count(DISTINCT client) AS distinct_clients
FROM (SELECT *, {_DAY} AS d, {_CLIENT} AS client {_TIMED})
GROUP BY d, http_route
"""

TOP_CLIENTS_BY_BYTES_SQL = f"""
SELECT day_start, rank, remote_addr, bytes_total, requests FROM (
  SELECT to_timestamp(d * 86400) AS day_start, remote_addr,
      CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes_total, count(*) AS requests,
      CAST(row_number() OVER (PARTITION BY d ORDER BY coalesce(sum(bytes_sent), 0) DESC, remote_addr ASC)
           AS INTEGER) AS rank
  FROM (SELECT *, {_DAY} AS d {_TIMED} AND remote_addr IS NOT NULL)
  GROUP BY d, remote_addr)
WHERE rank <= 20
"""

HEAVY_HITTER_CLIENTS_APPROX_SQL = """
WITH t AS (SELECT floor(epoch_us("timestamp") / 3600000000)::BIGINT AS h, remote_addr
           FROM access_log WHERE "timestamp" IS NOT NULL),
n AS (SELECT h, count(*) AS total FROM t GROUP BY h),
c AS (SELECT h, remote_addr, count(*) AS requests_est FROM t WHERE remote_addr IS NOT NULL GROUP BY h, remote_addr)
SELECT to_timestamp(c.h * 3600) AS window_start, remote_addr, requests_est
FROM c JOIN n USING (h) WHERE requests_est >= 0.01 * total
"""

USER_AGENT_PRODUCT_COUNTS_SQL = f"""
WITH t AS (SELECT {_DAY} AS d, remote_addr,
             regexp_extract(regexp_replace(user_agent, '^\\s+|\\s+$', '', 'g'), '^([^/ ]*)', 1) AS tok,
             user_agent {_TIMED})
SELECT to_timestamp(d * 86400) AS day_start,
    CASE WHEN user_agent IS NULL OR tok = '' OR tok = '-' THEN NULL ELSE tok END AS product,
    count(*) AS requests, count(DISTINCT remote_addr) AS clients
FROM t GROUP BY ALL
"""

CLIENT_FIRST_LAST_SEEN_SQL = """
SELECT remote_addr, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS requests,
    count(DISTINCT http_route) AS routes,
    CAST(count(DISTINCT floor(epoch_us("timestamp") / 86400000000)) AS INTEGER) AS active_days
FROM access_log WHERE "timestamp" IS NOT NULL AND remote_addr IS NOT NULL
GROUP BY remote_addr
"""

CLIENT_SESSIONS_SQL = """
WITH t AS (SELECT remote_addr, user_agent, "timestamp" AS ts, http_route
           FROM access_log WHERE "timestamp" IS NOT NULL AND remote_addr IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY remote_addr, user_agent ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY remote_addr, user_agent ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM g)
SELECT remote_addr, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
    count(DISTINCT http_route) AS routes
FROM s GROUP BY remote_addr, user_agent, sno
"""
