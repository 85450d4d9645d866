"""The request log published to analysts, without client identities."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.functions.requests import path_template
from routelens.functions.time import utc_date
from routelens.plans.sinks import PARQUET_ZSTD, TableFormat, write_table
from routelens.plans.table_jobs import Catalog
from routelens.sources.tables import raw_access_log

#: Bytes that SHA-256 reads at a time, to which HMAC fills up its key.
BLOCK = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """The message's HMAC-SHA256 (RFC 2104) in lower-case hex, by built-in functions alone.

    The plan holds the key, so whoever may read Spark's event log can read it too."""
    if len(key) > BLOCK:
        raise ValueError(f"the key may have {BLOCK} bytes at most")
    inner, outer = (F.lit(bytearray(b ^ mask for b in key.ljust(BLOCK, b"\0"))) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def anonymized(log: DataFrame, key: bytes) -> DataFrame:
    """Every request with a time, without address, user agent, request id, query string and ids in its path.

    `client_token` stands for the client's address on one UTC day: it tells the requests
    of one client that day, and nothing about the address without the key. Another day
    or another key gives other tokens.
    """
    client = F.concat_ws(" ", utc_date("timestamp").cast("string"), "remote_addr")
    return log.where("timestamp is not null").select(
        "timestamp",
        "http_route",
        "hostname",
        "method",
        path_template("path").alias("path_template"),
        "status_code",
        "response_time_ms",
        "bytes_sent",
        "bytes_received",
        F.when(F.col("remote_addr").isNotNull(), hmac_sha256(key, client)).alias("client_token"),
    )


def export_anonymized(log: DataFrame, table: str, key: bytes, fmt: TableFormat = PARQUET_ZSTD) -> str:
    """Write the anonymized log to a table, which doesn't hold the key. The key needs at
    least 16 bytes, as short ones could be guessed from known addresses."""
    if len(key) < 16:
        raise ValueError("the key is too short to keep addresses secret")
    return write_table(anonymized(log, key), table, fmt)


def access_log_anonymized_export(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The exported table. Without a key the run draws one and forgets it, so that nobody
    can link its tokens to addresses or to another export."""
    table = Catalog(spark, "export").table("requests")
    export_anonymized(raw_access_log(spark, tables_dir), table, key or secrets.token_bytes(32))
    return spark.table(table)
