"""Data-quality reports: rule violations, column profile, duplicate deliveries,
deduplication and arrival delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.functions.requests import count_where
from routelens.functions.time import hour_start, seconds_between, shift
from routelens.operators.quantiles import nearest_rank
from routelens.sources.schema import RAW_LOG_COLUMNS
from routelens.sources.tables import raw_access_log

# Data-quality rules, in report order.
VALIDATION_RULES = [
    "null_timestamp",
    "null_route",
    "null_status",
    "status_out_of_range",
    "null_latency",
    "negative_latency",
    "negative_bytes",
    "late_arrival",
    "repeated_request_id",
]


def _rule_conditions() -> dict:
    ts, s = F.col("timestamp"), F.col("status_code")
    return {
        "null_timestamp": ts.isNull(),
        "null_route": F.col("http_route").isNull(),
        "null_status": s.isNull(),
        "status_out_of_range": s.isNotNull() & ~s.between(100, 599),
        "null_latency": F.col("response_time_ms").isNull(),
        "negative_latency": F.col("response_time_ms") < 0,
        "negative_bytes": (F.col("bytes_sent") < 0) | (F.col("bytes_received") < 0),
        "late_arrival": ts.isNotNull() & (F.col("ingested_at") > shift(ts, 3600)),
    }


def validation_report(log: DataFrame) -> DataFrame:
    """Rows breaking each rule, with the share of all rows.

    The rules about single rows are counted where the rows are read. Only the
    request ids are shuffled, to count the rows of those that occur again.
    """
    conds = _rule_conditions()
    by_row = log.agg(F.count(F.lit(1)).alias("total_rows"), *[count_where(c).alias(name) for name, c in conds.items()])
    per_id = log.where("request_id is not null").groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    by_id = per_id.where("n > 1").agg(F.sum("n").alias("repeated_request_id"))
    both = by_row.unionByName(by_id, allowMissingColumns=True)
    totals = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns])
    stack = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return totals.select(
        F.expr(f"stack({len(VALIDATION_RULES)}, {stack})").alias("rule", "violations"), "total_rows"
    ).select(
        "rule",
        "violations",
        "total_rows",
        (F.col("violations") / F.col("total_rows")).alias("share"),
    )


def access_log_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_report(raw_access_log(spark, tables_dir))


def column_profile(log: DataFrame) -> DataFrame:
    """Row, null and exact distinct counts of every column, one row per column.

    Each column is an aggregate of its own that reads that column alone: together,
    several distinct counts would multiply every row by the number of columns.
    """

    def profile(name: str) -> DataFrame:
        column = F.col(f"`{name}`")
        counts = log.agg(
            F.count(F.lit(1)).alias("row_count"),
            count_where(column.isNull()).alias("null_count"),
            F.countDistinct(column).alias("distinct_count"),
        )
        return counts.select(F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count")

    return reduce(DataFrame.unionByName, map(profile, log.columns))


def access_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(raw_access_log(spark, tables_dir))


def dedup(log: DataFrame) -> DataFrame:
    """Each request once: per non-null request_id the copy with the earliest
    ingested_at (ties: smallest by the other columns in table order, nulls
    first); rows without an id are kept, exact repeats once.

    Rows with an id are grouped by it alone, and the min over a struct ordered
    (ingested_at, other columns) is combined map-side, so a request id delivered
    many times never gathers its copies in one place. The few rows without an id
    are found through the scan's filter and compared as a whole.
    """
    others = [c for c in RAW_LOG_COLUMNS if c not in ("request_id", "ingested_at")]
    order = ["ingested_at", *others]
    first = log.where("request_id is not null").groupBy("request_id").agg(F.min(F.struct(*order)).alias("w"))
    once = first.select(*[F.col(f"w.{c}").alias(c) for c in others], "request_id", "w.ingested_at")
    return once.unionByName(log.where("request_id is null").select(*once.columns).distinct())


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup(raw_access_log(spark, tables_dir))


def duplicate_requests(log: DataFrame) -> DataFrame:
    """Request ids delivered more than once: copies, distinct arrival times and spread."""
    return (
        log.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("ingested_at").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_requests(raw_access_log(spark, tables_dir))


def arrival_delays(log: DataFrame) -> DataFrame:
    """Per UTC hour of request time: rows, nearest-rank p50/p99 and max of the
    arrival delay in seconds, and rows arriving over an hour late.

    Delays are microsecond-distinct, so the percentiles use the distributed
    nearest-rank operator rather than a per-hour value map.
    """
    delays = log.where(F.col("timestamp").isNotNull()).select(
        hour_start("timestamp").alias("window_start"), seconds_between("ingested_at", "timestamp").alias("delay_s")
    )
    ranks = nearest_rank(delays, ["window_start"], "delay_s", {"p50_s": 0.5, "p99_s": 0.99})
    stats = delays.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("delay_s").alias("max_s"),
        count_where(F.col("delay_s") > 3600).alias("late_1h"),
    )
    return stats.join(ranks, "window_start").select("window_start", "rows", "p50_s", "p99_s", "max_s", "late_1h")


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delays(raw_access_log(spark, tables_dir))


ACCESS_LOG_VALIDATION_REPORT_SQL = """
WITH r AS (SELECT count(*) AS total,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE http_route IS NULL) AS null_route,
    count(*) FILTER (WHERE status_code IS NULL) AS null_status,
    count(*) FILTER (WHERE status_code IS NOT NULL AND NOT status_code BETWEEN 100 AND 599) AS status_out_of_range,
    count(*) FILTER (WHERE response_time_ms IS NULL) AS null_latency,
    count(*) FILTER (WHERE response_time_ms < 0) AS negative_latency,
    count(*) FILTER (WHERE bytes_sent < 0 OR bytes_received < 0) AS negative_bytes,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ingested_at > "timestamp" + INTERVAL 1 HOUR) AS late_arrival
  FROM access_log),
d AS (SELECT coalesce(sum(n), 0) AS repeated FROM
      (SELECT count(*) AS n FROM access_log WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1))
SELECT rule, CAST(v AS BIGINT) AS violations, total AS total_rows, v / total AS share FROM (
  SELECT 'null_timestamp' AS rule, null_timestamp AS v, total FROM r UNION ALL
  SELECT 'null_route', null_route, total FROM r UNION ALL
  SELECT 'null_status', null_status, total FROM r UNION ALL
  SELECT 'status_out_of_range', status_out_of_range, total FROM r UNION ALL
  SELECT 'null_latency', null_latency, total FROM r UNION ALL
  SELECT 'negative_latency', negative_latency, total FROM r UNION ALL
  SELECT 'negative_bytes', negative_bytes, total FROM r UNION ALL
  SELECT 'late_arrival', late_arrival, total FROM r UNION ALL
  SELECT 'repeated_request_id', (SELECT repeated FROM d), total FROM r)
"""

ACCESS_LOG_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
    count(DISTINCT "{c}") AS distinct_count FROM access_log"""
    for c in RAW_LOG_COLUMNS
)

ACCESS_LOG_DEDUP_SQL = """
SELECT "timestamp", http_route, hostname, method, path, status_code, response_time_ms, bytes_sent,
    bytes_received, user_agent, remote_addr, request_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at, "timestamp" NULLS FIRST,
      http_route NULLS FIRST, hostname NULLS FIRST, method NULLS FIRST, path NULLS FIRST,
      status_code NULLS FIRST, response_time_ms NULLS FIRST, bytes_sent NULLS FIRST,
      bytes_received NULLS FIRST, user_agent NULLS FIRST, remote_addr NULLS FIRST) AS rn
  FROM access_log WHERE request_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM access_log WHERE request_id IS NULL
"""

DUPLICATE_REQUEST_REPORT_SQL = """
SELECT request_id, count(*) AS copies, count(DISTINCT ingested_at) AS versions,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM access_log WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 2
"""

ARRIVAL_DELAY_PROFILE_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, count(*) AS rows,
    quantile_disc(delay_s, 0.5) AS p50_s, quantile_disc(delay_s, 0.99) AS p99_s, max(delay_s) AS max_s,
    count(*) FILTER (WHERE delay_s > 3600) AS late_1h
FROM (SELECT floor(epoch_us("timestamp") / 3600000000)::BIGINT AS h,
        (epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000.0 AS delay_s
      FROM access_log WHERE "timestamp" IS NOT NULL)
GROUP BY h
"""
