"""Declared schemas of the log and its surrounding tables, and conformance.

Every source is cast to its declared schema so that output types never depend
on how a file or a JDBC driver happened to type a column, and a source that
lacks a declared column fails instead of silently yielding nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The job's typed 11-column input relation, in order.
ACCESS_LOG_FIELDS = [
    ("timestamp", T.TimestampType()),
    ("http_route", T.StringType()),
    ("hostname", T.StringType()),
    ("method", T.StringType()),
    ("path", T.StringType()),
    ("status_code", T.IntegerType()),
    ("response_time_ms", T.DoubleType()),
    ("bytes_sent", T.LongType()),
    ("bytes_received", T.LongType()),
    ("user_agent", T.StringType()),
    ("remote_addr", T.StringType()),
]

ACCESS_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCESS_LOG_FIELDS])
ACCESS_LOG_COLUMNS = [n for n, _ in ACCESS_LOG_FIELDS]

# The log store's table: the 11 columns plus delivery metadata.
RAW_LOG_SCHEMA = T.StructType(
    list(ACCESS_LOG_SCHEMA.fields)
    + [
        T.StructField("request_id", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)
RAW_LOG_COLUMNS = [f.name for f in RAW_LOG_SCHEMA.fields]

ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("http_route", T.StringType(), True),
        T.StructField("namespace", T.StringType(), True),
        T.StructField("route_name", T.StringType(), True),
        T.StructField("rule_index", T.IntegerType(), True),
        T.StructField("hostnames", T.ArrayType(T.StringType()), True),
        T.StructField("backend_ref", T.StringType(), True),
        T.StructField("owner_team", T.StringType(), True),
        T.StructField("latency_slo_ms", T.DoubleType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("deleted_at", T.TimestampType(), True),
    ]
)

INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType(), True),
        T.StructField("http_route", T.StringType(), True),
        T.StructField("opened_at", T.TimestampType(), True),
        T.StructField("resolved_at", T.TimestampType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("symptom", T.StringType(), True),
        T.StructField("cause", T.StringType(), True),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("job_name", T.StringType(), True),
        T.StructField("range_start", T.TimestampType(), True),
        T.StructField("range_end", T.TimestampType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in order, each cast to its declared type.

    Raises MissingColumnError when the source lacks any of them; extra source
    columns are dropped, so the scan reads only what the schema names.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"source lacks required column(s): {', '.join(missing)}")
    return df.select(
        *[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def typed_access_log(df: DataFrame) -> DataFrame:
    """The job's typed 11-column input relation of any log DataFrame."""
    return conform(df, ACCESS_LOG_SCHEMA)
