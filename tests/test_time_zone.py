"""Buckets and days are UTC whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from routelens.analytics import catalog, traffic


@pytest.fixture(scope="module")
def pacific(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return s


@pytest.mark.parametrize(
    "fn,col,width",
    [
        (traffic.route_metrics_daily, "window_start", 86400),
        (traffic.route_metrics_hourly, "window_start", 3600),
        (catalog.team_traffic_daily, "day_start", 86400),
        (catalog.route_hour_grid_filled, "window_start", 3600),
        (traffic.route_metrics, "window_start", 300),
    ],
)
def test_buckets_are_utc_aligned(pacific, sf001, fn, col, width):
    df = fn(pacific, sf001)
    off = df.select((F.unix_seconds(col) % width).alias("r")).where("r != 0")
    assert df.count() > 0 and off.count() == 0


def test_bucket_date_is_the_utc_date(pacific, sf001):
    from routelens.plans.table_jobs import partitioned_rollup_write

    df = partitioned_rollup_write(pacific, sf001)
    wrong = df.where(F.col("bucket_date") != F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int")))
    assert wrong.count() == 0
