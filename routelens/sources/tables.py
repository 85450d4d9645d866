"""Reading the log and catalog tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelens.sources.schema import (
    INCIDENTS_SCHEMA,
    JOB_RUNS_SCHEMA,
    LOG_LINES_SCHEMA,
    RAW_LOG_SCHEMA,
    ROUTES_SCHEMA,
    conform,
    typed_access_log,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table as stored, untyped by us."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log store's table: 11 request columns plus request_id and ingested_at."""
    return conform(read_table(spark, tables_dir, "access_log"), RAW_LOG_SCHEMA)


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 11-column access log."""
    return typed_access_log(read_table(spark, tables_dir, "access_log"))


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "routes"), ROUTES_SCHEMA)


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "incidents"), INCIDENTS_SCHEMA)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "job_runs"), JOB_RUNS_SCHEMA)


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "log_lines"), LOG_LINES_SCHEMA)
