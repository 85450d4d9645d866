"""Dropping redelivered requests from a log stream by request id.

The checkpointed state store remembers only the ids that were passed on. The
micro-batch that first carries an id passes its earliest-ingested copy (ties
broken like the batch dedup); later copies are dropped. Rows without an id carry
no identity and all pass. Each micro-batch is a partition of the target table, so
one that runs again after a restart takes its own place.

With a retention, an id's state expires that long after its last copy by the
ingested_at watermark, bounding state for streams whose redeliveries stop within
a known delay. Expiry is kept per id in Python, which is much slower.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from routelens.functions.time import width_seconds
from routelens.plans.sinks import Partitioning, replace_partitions, write_table
from routelens.sources.schema import RAW_LOG_SCHEMA

COLUMNS = [f.name for f in RAW_LOG_SCHEMA.fields]
BY_BATCH = Partitioning("batch_id", 1)

# Earliest arrival first; ties broken by the other columns in table order,
# nulls first, as the batch dedup does.
_ORDER = ["ingested_at"] + [c for c in COLUMNS if c not in ("ingested_at", "request_id")]


def _first_sight_with_expiry(retention_ms: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        newest = max(b["ingested_at"].max() for b in batches if len(b))
        state.setTimeoutTimestamp(int(pd.Timestamp(newest).value // 1_000_000) + retention_ms)
        if state.exists:
            return
        state.update((True,))
        yield pd.DataFrame({"request_id": [key[0]]})

    return fn


def new_ids(stream: DataFrame, retention: str | None = None) -> DataFrame:
    """Each non-null request_id once, in the micro-batch that first carries it."""
    ids = stream.where(F.col("request_id").isNotNull()).select("request_id", "ingested_at")
    if retention is None:
        return ids.select("request_id").dropDuplicates()
    return (
        ids.withWatermark("ingested_at", retention)
        .groupBy("request_id")
        .applyInPandasWithState(
            _first_sight_with_expiry(width_seconds(retention) * 1000), "request_id string", "seen boolean", "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def with_new_ids(stream: DataFrame, retention: str | None = None) -> DataFrame:
    """The stream's rows, and beside them a row `is_new` for each id not seen before."""
    rows = stream.select(*COLUMNS, F.lit(False).alias("is_new"))
    return rows.unionByName(new_ids(stream, retention).withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def first_copies(batch: DataFrame) -> DataFrame:
    """The rows that a micro-batch of `with_new_ids` passes on: the earliest copy of each
    new id, and all rows without an id. The batch is read once."""
    # A row without an id is a group of its own.
    alone = F.when(F.col("request_id").isNull(), F.monotonically_increasing_id())
    copy = F.when(~F.col("is_new"), F.struct(*_ORDER))
    groups = (
        batch.select("request_id", alone.alias("alone"), "is_new", copy.alias("copy"))
        .groupBy("request_id", "alone")
        .agg(F.min("copy").alias("first"), F.max("is_new").alias("is_new"))
    )
    passed = groups.where(F.col("is_new") | F.col("request_id").isNull())
    return passed.select(*["request_id" if c == "request_id" else F.col(f"first.{c}").alias(c) for c in COLUMNS])


def start_dedup(
    stream: DataFrame, table: str, checkpoint: str, retention: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Pass each request of a log stream on to the table once."""
    spark = stream.sparkSession
    if not spark.catalog.tableExists(table):
        write_table(spark.createDataFrame([], RAW_LOG_SCHEMA).withColumn("batch_id", F.lit(0).cast("bigint")), table, partitioning=BY_BATCH)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        rows = first_copies(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(rows, table, [batch_id], partitioning=BY_BATCH)

    writer = with_new_ids(stream, retention).writeStream.option("checkpointLocation", checkpoint).foreachBatch(pass_on)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
