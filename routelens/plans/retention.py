"""Keeping a growing metrics table small: old buckets merged into coarser ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.analytics.traffic import ROUTE_METRICS_SQL, route_metrics
from routelens.functions.time import ONE_HOUR, bucket_start, shift, ts_lit, utc, utc_date
from routelens.operators.rollups import ROUTE_METRICS_COLUMNS
from routelens.plans.sinks import BY_DAY, PARQUET_ZSTD, TableFormat, replace_partitions, write_table
from routelens.plans.table_jobs import Catalog

CUTOFF = datetime(2026, 2, 9, tzinfo=timezone.utc)
RUN_TIME = datetime(2026, 2, 16, 3, tzinfo=timezone.utc)


def merged(rows: DataFrame, width: int, run_time: datetime) -> DataFrame:
    """Stored route metrics merged into buckets of the given width, from their own values.

    Averages are weighed by their requests. A bucket that already has this width and is
    alone in it stays as it is."""
    average, count = F.col("avg_response_time_ms"), F.col("request_count")
    whole = (F.count("*") == 1) & (F.min("window_end") == shift(F.min("window_start"), width))
    weighed = F.try_divide(F.sum(average * count), F.sum(F.when(average.isNotNull(), count)))
    groups = rows.groupBy(bucket_start("window_start", width).alias("bucket"), "http_route", "hostname").agg(
        F.sum(count).alias("request_count"),
        F.when(whole, F.max(average)).otherwise(weighed).alias("avg_response_time_ms"),
        F.min("min_response_time_ms").alias("min_response_time_ms"),
        F.max("max_response_time_ms").alias("max_response_time_ms"),
        F.sum("total_bytes_sent").alias("total_bytes_sent"),
        F.sum("total_bytes_received").alias("total_bytes_received"),
        F.when(whole, F.max("processed_at")).otherwise(ts_lit(run_time)).alias("processed_at"),
    )
    return groups.withColumns({"window_start": F.col("bucket"), "window_end": shift("bucket", width)}).select(*ROUTE_METRICS_COLUMNS)


def downsample(
    spark: SparkSession, table: str, cutoff: datetime, run_time: datetime, width: int = ONE_HOUR, fmt: TableFormat = PARQUET_ZSTD
) -> int:
    """Merge all rows of a day-partitioned table from before `cutoff`, a UTC midnight, into
    buckets of `width` seconds. Returns how many days were rewritten.

    Only days that still hold shorter buckets are read and replaced, so a second run has
    nothing to do. Each day's new files are complete before the table points at them: a
    run that fails leaves the old rows, and the next one finishes the days that are left.
    """
    BY_DAY.check_covers(cutoff, cutoff)
    old = spark.table(table).where(F.col(BY_DAY.column) < F.lit(utc(cutoff).date()))
    shorter = old.where(F.col("window_end") < shift("window_start", width))
    days = sorted(r[0] for r in shorter.select(BY_DAY.column).distinct().collect())
    if days:
        rows = merged(old.where(F.col(BY_DAY.column).isin(days)), width, run_time)
        replace_partitions(rows.withColumn(BY_DAY.column, utc_date("window_start")), table, days, fmt, BY_DAY)
    return len(days)


def route_history_downsample(spark: SparkSession, tables_dir: str, cutoff: datetime = CUTOFF, run_time: datetime = RUN_TIME) -> DataFrame:
    """The route table of the whole log, with hourly rows before the cutoff, read back."""
    table = Catalog(spark).table("route_metrics")
    write_table(route_metrics(spark, tables_dir), table, PARQUET_ZSTD, BY_DAY)
    downsample(spark, table, cutoff, run_time)
    return spark.table(table).select(*ROUTE_METRICS_COLUMNS)


ROUTE_HISTORY_DOWNSAMPLE_SQL = f"""
WITH m AS ({ROUTE_METRICS_SQL})
SELECT * FROM m WHERE window_start >= TIMESTAMPTZ '2026-02-09 00:00:00+00'
UNION ALL
SELECT http_route, hostname, CAST(sum(request_count) AS BIGINT),
    sum(avg_response_time_ms * request_count) / sum(request_count) FILTER (WHERE avg_response_time_ms IS NOT NULL),
    min(min_response_time_ms), max(max_response_time_ms),
    CAST(sum(total_bytes_sent) AS BIGINT), CAST(sum(total_bytes_received) AS BIGINT),
    to_timestamp(epoch_us(window_start) // 3600000000 * 3600), to_timestamp(epoch_us(window_start) // 3600000000 * 3600 + 3600),
    TIMESTAMPTZ '2026-02-16 03:00:00+00'
FROM m WHERE window_start < TIMESTAMPTZ '2026-02-09 00:00:00+00'
GROUP BY http_route, hostname, epoch_us(window_start) // 3600000000
"""
