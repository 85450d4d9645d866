"""Path reports: top paths, failing paths and templated path rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routelens.functions.requests import count_where, is_server_error, path_only, path_template
from routelens.functions.time import hour_start
from routelens.sources.tables import raw_access_log


def top_paths(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested query-less paths of each route (whole log).

    Ranking with a row_number filter lets Spark keep each map task's top k
    per route before the shuffle to the route's partition.
    """
    counts = (
        log.where(F.col("http_route").isNotNull() & F.col("path").isNotNull())
        .groupBy("http_route", path_only("path").alias("path_only"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("http_route").orderBy(F.col("requests").desc(), F.col("path_only").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("http_route", "rank", "path_only", "requests")
    )


def top_paths_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_paths(raw_access_log(spark, tables_dir))


def top_failing(log: DataFrame, k: int = 10) -> DataFrame:
    """Per route, the k query-less paths with the most 5xx responses, with
    their total requests (any status) and error share. One aggregation gives
    both counts."""
    counts = (
        log.where(F.col("http_route").isNotNull() & F.col("path").isNotNull())
        .groupBy("http_route", path_only("path").alias("path_only"))
        .agg(count_where(is_server_error()).alias("errors"), F.count(F.lit(1)).alias("requests"))
        .where(F.col("errors") > 0)
    )
    w = Window.partitionBy("http_route").orderBy(F.col("errors").desc(), F.col("path_only").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "http_route",
            "rank",
            "path_only",
            "errors",
            "requests",
            (F.col("errors") / F.col("requests")).alias("error_share"),
        )
    )


def top_failing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_failing(raw_access_log(spark, tables_dir))


def template_rollup(log: DataFrame) -> DataFrame:
    """Hourly traffic, mean latency and 5xx per (route, method, path template)."""
    return (
        log.where(F.col("timestamp").isNotNull() & F.col("path").isNotNull())
        .groupBy(
            hour_start("timestamp").alias("window_start"),
            "http_route",
            "method",
            path_template("path").alias("template"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            count_where(is_server_error()).alias("errors_5xx"),
        )
    )


def path_template_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return template_rollup(raw_access_log(spark, tables_dir))


_PATH_ONLY = "split_part(path, '?', 1)"

TOP_PATHS_PER_ROUTE_SQL = f"""
SELECT http_route, rank, path_only, requests FROM (
  SELECT http_route, {_PATH_ONLY} AS path_only, count(*) AS requests,
      CAST(row_number() OVER (PARTITION BY http_route ORDER BY count(*) DESC, {_PATH_ONLY} ASC) AS INTEGER) AS rank
  FROM access_log WHERE http_route IS NOT NULL AND path IS NOT NULL
  GROUP BY http_route, {_PATH_ONLY})
WHERE rank <= 10
"""

TOP_FAILING_PATHS_SQL = f"""
SELECT http_route, rank, path_only, errors, requests, errors / requests AS error_share FROM (
  SELECT http_route, {_PATH_ONLY} AS path_only,
      count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors, count(*) AS requests,
      CAST(row_number() OVER (PARTITION BY http_route
          ORDER BY count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) DESC, {_PATH_ONLY} ASC) AS INTEGER) AS rank
  FROM access_log WHERE http_route IS NOT NULL AND path IS NOT NULL
  GROUP BY http_route, {_PATH_ONLY}
  HAVING count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) > 0)
WHERE rank <= 10
"""

PATH_TEMPLATE_ROLLUP_SQL = f"""
SELECT to_timestamp(h * 3600) AS window_start, http_route, method, template, count(*) AS requests,
    avg(response_time_ms) AS avg_response_time_ms,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors_5xx
FROM (SELECT *, floor(epoch_us("timestamp") / 3600000000)::BIGINT AS h,
        array_to_string(list_transform(string_split({_PATH_ONLY}, '/'),
            lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{{id}}' ELSE s END), '/') AS template
      FROM access_log WHERE "timestamp" IS NOT NULL AND path IS NOT NULL)
GROUP BY h, http_route, method, template
"""
