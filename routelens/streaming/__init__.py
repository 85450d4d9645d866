"""Structured Streaming jobs over the access log and the landed log lines.

Sources are ordinary streaming DataFrames (a file, Kafka or table stream);
the jobs declare the aggregation or state and write with checkpointed,
idempotent sinks so a stop and restart neither loses nor repeats rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start stateful queries inside this block to give them n state partitions.

    A streaming query fixes its number of state partitions when it first
    starts (later restarts read it from the checkpoint); size it to the state
    and the cores, not to a batch job's shuffle setting. None leaves the
    session setting as it is.
    """
    if n is None:
        yield
        return
    with _setting(spark, _SHUFFLE_PARTITIONS, str(n)):
        yield


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start stateful queries inside this block to keep their state in RocksDB, for state
    that grows with the stream, such as all ids seen. It needn't fit in memory."""
    with _setting(spark, _STATE_STORE, _ROCKSDB):
        yield
