"""Catalog sinks for metrics tables.

Two table kinds are supported:

* ``parquet`` - file tables in the session catalog. Created with
  ``saveAsTable`` and appended with append-mode ``saveAsTable`` (v1 tables do
  not accept ``writeTo().append()``); zstd is set as the writer's codec.
* ``iceberg`` (or any other v2 provider) - created and appended with
  ``DataFrameWriterV2``, with format version 2 and zstd as table properties.

Existence is decided by asking the catalog, never by parsing error text, and
identifiers are validated before they reach SQL text.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.functions.time import ONE_DAY, ONE_HOUR, ts_lit, utc, utc_date
from routelens.session import scratch_table

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def validate_identifier(name: str) -> str:
    """A dotted multi-part identifier whose parts are plain names."""
    parts = name.split(".")
    if not parts or not all(_IDENT.match(p) for p in parts):
        raise ValueError(f"not a valid table or namespace identifier: {name!r}")
    return name


def namespace_of(table: str) -> str:
    parts = validate_identifier(table).split(".")
    if len(parts) < 2:
        raise ValueError(f"table name {table!r} has no namespace")
    return ".".join(parts[:-1])


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing. Failures propagate."""
    validate_identifier(namespace)
    sql = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
    if location:
        if "'" in location:
            raise ValueError(f"unsupported character in location {location!r}")
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


@dataclass(frozen=True)
class Partitioning:
    """A time partitioning of a metrics table, derived from window_start."""

    column: str
    seconds: int

    def expr(self, window_start: Column | str = "window_start") -> Column:
        ws = F.col(window_start) if isinstance(window_start, str) else window_start
        if self.seconds == ONE_DAY and self.column == "bucket_date":
            return utc_date(ws)
        return F.floor(F.unix_seconds(ws) / F.lit(self.seconds)).cast("bigint")

    def check_covers(self, start: datetime, end: datetime) -> None:
        """Refuse a range that would split a partition."""
        for t in (utc(start), utc(end)):
            if int(t.timestamp() * 1_000_000) % (self.seconds * 1_000_000) != 0:
                raise ValueError(
                    f"range [{start}, {end}) does not cover whole {self.column} partitions "
                    f"of {self.seconds} s"
                )

    def values(self, start: datetime, end: datetime) -> list:
        """Partition values of the partitions covering [start, end)."""
        out = []
        t = utc(start)
        step = timedelta(seconds=self.seconds)
        while t < utc(end):
            if self.column == "bucket_date" and self.seconds == ONE_DAY:
                out.append(t.date())
            else:
                out.append(int(t.timestamp()) // self.seconds)
            t += step
        return out


BY_DAY = Partitioning("bucket_date", ONE_DAY)
BY_HOUR = Partitioning("bucket_hour", ONE_HOUR)


@dataclass(frozen=True)
class TableFormat:
    provider: str = "parquet"
    compression: str = "zstd"
    properties: dict = field(default_factory=lambda: {"format-version": "2"})

    @property
    def is_file_table(self) -> bool:
        return self.provider.lower() in ("parquet", "orc")


PARQUET_ZSTD = TableFormat()


def _v2_writer(df: DataFrame, table: str, fmt: TableFormat, partitioning: Partitioning | None):
    w = df.writeTo(table).using(fmt.provider)
    for k, v in fmt.properties.items():
        w = w.tableProperty(k, v)
    w = w.tableProperty("write.parquet.compression-codec", fmt.compression)
    if partitioning is not None:
        w = w.partitionedBy(F.col(partitioning.column))
    return w


def _with_partition(df: DataFrame, partitioning: Partitioning | None) -> DataFrame:
    if partitioning is None or partitioning.column in df.columns:
        return df
    return df.withColumn(partitioning.column, partitioning.expr())


def write_table(
    df: DataFrame,
    table: str,
    fmt: TableFormat = PARQUET_ZSTD,
    partitioning: Partitioning | None = None,
) -> str:
    """Append df to table, creating the table from df on first write.

    Returns 'created' or 'appended'. Rows are never deduplicated.
    """
    validate_identifier(table)
    spark = df.sparkSession
    df = _with_partition(df, partitioning)
    exists = spark.catalog.tableExists(table)
    if fmt.is_file_table:
        if partitioning is not None:
            df = _together(df, partitioning)
        w = df.write.format(fmt.provider).option("compression", fmt.compression)
        if partitioning is not None:
            w = w.partitionBy(partitioning.column)
        w.mode("append" if exists else "errorifexists").saveAsTable(table)
    elif exists:
        df.writeTo(table).append()
    else:
        _v2_writer(df, table, fmt, partitioning).create()
    return "appended" if exists else "created"


def replace_range(
    df: DataFrame,
    table: str,
    start: datetime,
    end: datetime,
    fmt: TableFormat = PARQUET_ZSTD,
    partitioning: Partitioning = BY_HOUR,
) -> str:
    """Replace the table's rows with window_start in [start, end) by df's rows.

    Rows outside the range are untouched. On v2 tables this is one atomic
    overwrite-by-filter commit. On file tables the range must cover whole
    partitions, and each partition swaps as a unit (those df leaves empty are
    dropped).
    A missing table is created from df. df must hold only rows whose
    window_start lies in the range, as a rollup of that range does.
    """
    validate_identifier(table)
    spark = df.sparkSession
    partitioning.check_covers(start, end)
    df = _with_partition(df, partitioning)
    if not spark.catalog.tableExists(table):
        return write_table(df, table, fmt, partitioning)
    if not fmt.is_file_table:
        cond = (F.col("window_start") >= ts_lit(start)) & (F.col("window_start") < ts_lit(end))
        df.writeTo(table).overwrite(cond)
        return "replaced"
    if partitioning.column not in spark.table(table).columns:
        raise ValueError(f"{table} is not partitioned by {partitioning.column}; cannot replace a range")
    return replace_partitions(df, table, partitioning.values(start, end), fmt, partitioning)


def replace_partitions(
    df: DataFrame,
    table: str,
    values: list,
    fmt: TableFormat = PARQUET_ZSTD,
    partitioning: Partitioning = BY_HOUR,
) -> str:
    """Replace whole partitions of a table; those df has no rows for are dropped.

    On file tables df is first written in full to a new folder of the table. Then
    the catalog points each partition at its new files, in one operation a
    partition, so readers see the old rows or the new ones, and a run that fails
    before leaves the table as it was. Replaced files stay for queries that still
    read them. A missing table is created from df. df must hold rows of the listed
    partitions only."""
    validate_identifier(table)
    spark = df.sparkSession
    column = partitioning.column
    df = _with_partition(df, partitioning)
    if not spark.catalog.tableExists(table):
        return write_table(df, table, fmt, partitioning)
    if not fmt.is_file_table:
        df.writeTo(table).overwrite(F.col(column).isin(list(values)))
        return "replaced"
    folder = f"{_location(spark, table)}/_replaced-{uuid.uuid4().hex}"
    rows = df.select(*spark.table(table).columns)
    _together(rows, partitioning).write.format(fmt.provider).option("compression", fmt.compression).partitionBy(column).save(folder)
    stored = spark.read.format(fmt.provider).schema(rows.schema).load(folder)
    written = {r[0] for r in stored.select(column).distinct().collect()}
    for value in values:
        partition = f"PARTITION ({column} = {_partition_literal(value)})"
        if value in written:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}/{column}={value}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}/{column}={value}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    spark.catalog.refreshTable(table)
    return "replaced"


def merge_rows(
    df: DataFrame, table: str, keys: list[str], fmt: TableFormat = PARQUET_ZSTD, partitioning: Partitioning = BY_DAY
) -> str:
    """Put df's rows in the place of the table's rows with the same keys, and add the others.

    Nulls are values of a key, and window_start must be part of it. df is evaluated once.
    Only partitions it has rows for are read and replaced, so each key is stored once, and a
    merge that fails or runs again does no harm. A missing table is created from df."""
    spark = df.sparkSession
    with scratch_table(_with_partition(df, partitioning), "merge") as changed:
        if not spark.catalog.tableExists(table):
            return write_table(changed, table, fmt, partitioning)
        values = [r[0] for r in changed.select(partitioning.column).distinct().collect()]
        if not values:
            return "unchanged"
        stored = spark.table(table).where(F.col(partitioning.column).isin(values)).select(*changed.columns)
        both = stored.withColumn("_order", F.lit(0)).union(changed.withColumn("_order", F.lit(1)))
        latest = both.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max_by(F.struct(*changed.columns), "_order").alias("row"))
        return replace_partitions(latest.select("row.*"), table, values, fmt, partitioning)


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    location = described["data_type"].rstrip("/")
    if "'" in location:
        raise ValueError(f"unsupported character in location {location!r}")
    return location


def _together(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Brings a partition's rows together, so that not every task writes a file to
    each; large partitions are still split between tasks."""
    return df.hint("rebalance", F.col(partitioning.column))


def _partition_literal(value) -> str:
    if isinstance(value, int):
        return str(value)
    return f"DATE '{value.isoformat()}'"


def rewrite_table(
    spark: SparkSession, df_builder, table: str, new_location: str, fmt: TableFormat = PARQUET_ZSTD
) -> None:
    """Rewrite a table from a function of its current contents, swapping atomically.

    The new contents are written in full to a new location first; the table
    then points at it in one catalog operation, so readers see the old or the
    new table, never a mix (a partitioned table then re-registers its
    partitions). df_builder receives the current table DataFrame.
    """
    validate_identifier(table)
    if "'" in new_location:
        raise ValueError(f"unsupported character in location {new_location!r}")
    current = spark.table(table)
    new_df = df_builder(current)
    if not fmt.is_file_table:
        new_df.writeTo(table).overwrite(F.lit(True))
        return
    partition_cols = [
        c.name for c in spark.catalog.listColumns(table) if c.isPartition
    ]
    w = new_df.write.format(fmt.provider).option("compression", fmt.compression)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.mode("errorifexists").save(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    if partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)
