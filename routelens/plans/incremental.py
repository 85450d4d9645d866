"""Incremental route rollup: hourly runs that pick up newly arrived rows.

Each run at cutoff c takes the rows that arrived in (last cutoff, c], finds
their (5-minute bucket, route, host) groups, recomputes those groups from all
rows that had arrived by c, and merges them into the route table by key;
other rows stay. Late rows therefore correct the buckets they belong to, and
a rerun never appends a duplicate key.

Only the hours that hold touched buckets are read for the recomputation, and only
the days that hold them are replaced in the table, so a run's cost follows the new
rows' spread in event time, not the log's size.

Progress is a small table of processed cutoffs. A run records its cutoff
only after its merge has been written; a run that stopped half-way is simply
repeated, and since the merge replaces groups by key with values computed
from the same rows, repeating it changes nothing. A job resuming after a
stop catches up all pending cutoffs in one run: the groups touched anywhere
in the backlog are recomputed from everything arrived by its last cutoff,
which leaves the table exactly as the separate runs would have: each group is
stamped with the hourly cutoff at which its last row was met.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routelens.functions.time import FIVE_MINUTES, bucket_start, hour_start, ts_lit, utc
from routelens.operators.ranges import within_hours
from routelens.operators.rollups import ROUTE_METRICS_COLUMNS, route_rollup
from routelens.plans.sinks import merge_rows
from routelens.session import path_exists, scratch_table

KEYS = ["window_start", "http_route", "hostname"]
_PROGRESS = T.StructType([T.StructField("cutoff", T.TimestampType()), T.StructField("written_at", T.TimestampType())])


class IncrementalRouteRollup:
    def __init__(self, spark: SparkSession, table_name: str, progress_path: str, width: int = FIVE_MINUTES):
        self.spark = spark
        self.table_name = table_name
        self.progress_path = progress_path
        self.width = width

    def last_cutoff(self) -> datetime | None:
        if not path_exists(self.spark, self.progress_path):
            return None
        value = self.spark.read.parquet(self.progress_path).agg(F.max("cutoff")).first()[0]
        return utc(value) if value is not None else None

    def _record(self, cutoff: datetime) -> None:
        now = datetime.now(tz=utc(cutoff).tzinfo).replace(microsecond=0)
        self.spark.createDataFrame([(utc(cutoff), now)], _PROGRESS).write.mode("append").parquet(self.progress_path)

    def run(self, log: DataFrame, cutoff: datetime) -> int:
        """Process rows arrived in (last cutoff, cutoff]; returns the number of hours touched."""
        cutoff = utc(cutoff)
        last = self.last_cutoff()
        if last is not None and cutoff <= last:
            return 0
        arrived = log.where(F.col("timestamp").isNotNull() & (F.col("ingested_at") <= ts_lit(cutoff)))
        new = arrived if last is None else arrived.where(F.col("ingested_at") > ts_lit(last))
        touched = new.groupBy(
            bucket_start("timestamp", self.width).alias("window_start"), "http_route", "hostname"
        ).agg(F.max("ingested_at").alias("arrived"))
        with scratch_table(touched, "touched-groups") as groups:
            hours = [utc(r[0]) for r in groups.select(hour_start("window_start").alias("h")).distinct().sort("h").collect()]
            if hours:
                rolled = route_rollup(arrived.where(within_hours(hours)), self.width, processed_at=cutoff).alias("r")
                t = groups.alias("t")
                cond = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in KEYS])
                # The hourly run that would have met the group's last row.
                hour = F.timestamp_seconds(F.ceil(F.unix_micros("t.arrived") / F.lit(3_600_000_000)) * 3600)
                pending = ts_lit(cutoff if last is None else last + timedelta(hours=1))
                stamp = F.least(ts_lit(cutoff), F.greatest(hour, pending)).alias("processed_at")
                columns = [stamp if c == "processed_at" else F.col(f"r.{c}") for c in rolled.columns]
                merge_rows(rolled.join(t, cond).select(*columns), self.table_name, KEYS)
        self._record(cutoff)
        return len(hours)

    def catch_up(self, log: DataFrame, until: datetime) -> None:
        """Process every pending cutoff up to `until` in one run."""
        self.run(log, until)

    def table(self) -> DataFrame:
        return self.spark.table(self.table_name).select(*ROUTE_METRICS_COLUMNS)


def hourly_cutoffs(first: datetime, last: datetime) -> list[datetime]:
    out, c = [], utc(first)
    while c <= utc(last):
        out.append(c)
        c += timedelta(hours=1)
    return out
