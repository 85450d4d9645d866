from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from routelens.plans.incremental import IncrementalRouteRollup, hourly_cutoffs
from routelens.plans.sinks import merge_rows
from routelens.plans.table_jobs import INCREMENTAL_ROUTE_ROLLUP_UPSERT_SQL, Catalog, incremental_route_rollup_upsert
from routelens.session import fresh_location
from routelens.sources.tables import raw_access_log
from tests.oracle import assert_matches

UTC = timezone.utc


def test_incremental_final_table(spark, sf001):
    df = incremental_route_rollup_upsert(spark, sf001).drop("processed_at")
    assert assert_matches(df, INCREMENTAL_ROUTE_ROLLUP_UPSERT_SQL, sf001) > 0


def test_hourly_runs_equal_catch_up(spark, sf001):
    """Separate hourly runs over a day leave the same table as one catch-up run."""
    log = raw_access_log(spark, sf001)
    cutoffs = hourly_cutoffs(datetime(2026, 2, 5, 1, tzinfo=UTC), datetime(2026, 2, 6, 0, tzinfo=UTC))
    stepwise = IncrementalRouteRollup(spark, Catalog(spark).table("routes"), fresh_location(spark, "p"))
    for c in cutoffs[:8]:
        stepwise.run(log, c)
    stepwise.run(log, cutoffs[7])  # a repeated run changes nothing
    once = IncrementalRouteRollup(spark, Catalog(spark).table("routes"), fresh_location(spark, "p"))
    once.run(log, cutoffs[0])
    once.catch_up(log, cutoffs[7])
    a, b = stepwise.table(), once.table()
    assert a.select("processed_at").distinct().count() > 1
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
    assert stepwise.last_cutoff() == cutoffs[7]
    keys = a.groupBy("window_start", "http_route", "hostname").count().where(F.col("count") > 1)
    assert keys.count() == 0


def test_merged_rows_are_stored_once_and_repeats_change_nothing(spark):
    schema = "window_start timestamp, http_route string, n long"
    monday, tuesday = datetime(2026, 2, 2, 5), datetime(2026, 2, 3, 5)
    table = Catalog(spark).table("counts")
    first = spark.createDataFrame([(monday, "a", 1), (monday, None, 2), (tuesday, "a", 3)], schema)
    second = spark.createDataFrame([(monday, None, 7), (tuesday, "b", 8)], schema)

    def stored():
        return sorted(((r.http_route, r.n) for r in spark.table(table).collect()), key=str)

    for batch in (first, second, second, second.limit(0)):
        merge_rows(batch, table, ["window_start", "http_route"])
    assert stored() == sorted([("a", 1), (None, 7), ("a", 3), ("b", 8)], key=str)
    broken = second.withColumn("n", F.raise_error(F.lit("stopped on purpose")).cast("long"))
    with pytest.raises(Exception, match="stopped on purpose"):
        merge_rows(broken, table, ["window_start", "http_route"])
    assert len(stored()) == 4
