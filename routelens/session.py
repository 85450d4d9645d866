"""Session-level helpers: where shared, durable scratch data may be written."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster configures.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). Jobs that need durable intermediate tables or streaming
    checkpoints write below it, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is the one place every task can reach.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="routelens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job tables"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything was written to the folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders directly below a location; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()] if fs.exists(path) else []


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows as a table below the checkpoint root, removed at the end of the block.

    They are computed once, and a lost executor can't change them."""
    spark = df.sparkSession
    location = fresh_location(spark, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    try:
        df.write.parquet(location)
        yield spark.read.schema(df.schema).parquet(location)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def fresh_name(prefix: str) -> str:
    """A new identifier, safe to use as a namespace or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a run reading about input_bytes on `cores` cores.

    Shuffle partitions are sized so each holds about target_partition_bytes
    of input (never fewer than two per core); adaptive execution then merges
    small partitions and splits skewed ones. Streaming state goes to RocksDB
    so large keyed state spills to local disk instead of the JVM heap.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
