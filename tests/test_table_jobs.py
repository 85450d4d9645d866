from routelens.plans import run_history, table_jobs
from routelens.analytics import traffic
from tests.oracle import assert_matches

ROUTE_17 = traffic.ROUTE_METRICS_SQL.replace(
    'WHERE "timestamp" IS NOT NULL',
    """WHERE "timestamp" >= TIMESTAMPTZ '2026-02-09 17:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-02-09 18:00:00+00'""",
).replace("2026-02-16 01:00:00+00", "2026-02-09 18:05:00+00")


def test_hourly_route_table(spark, sf001):
    assert assert_matches(table_jobs.hourly_rollup_route_table(spark, sf001), ROUTE_17, sf001) > 0


def test_run_counts(spark, sf001):
    rows = table_jobs.hourly_rollup_run_counts(spark, sf001).collect()
    assert rows[0]["input_rows"] > 0 and rows[0]["tables_written"]
    assert rows[1]["input_rows"] == 0 and not rows[1]["tables_written"] and rows[1]["route_rows"] == 0


def test_rerun_replace(spark, sf001):
    df = table_jobs.rollup_rerun_replace(spark, sf001)
    stamps = {r[0].hour: r[1] for r in df.groupBy("processed_at").count().collect()}
    assert set(stamps) == {17, 19}


def test_day_partition_overwrite(spark, sf001):
    df = table_jobs.day_partition_overwrite(spark, sf001)
    by_day = {(str(r[0]), r[1].hour) for r in df.select("bucket_date", "processed_at").distinct().collect()}
    assert ("2026-02-09", 2) in by_day and ("2026-02-09", 1) not in by_day
    assert sum(1 for d, h in by_day if h == 1) == 13


def test_run_history(spark, sf001):
    for name in ["missed_late_rows_per_run", "run_coverage_gaps", "run_history_replay"]:
        fn = getattr(run_history, name)
        sql = getattr(run_history, name.upper() + "_SQL")
        assert assert_matches(fn(spark, sf001), sql, sf001) > 0, name


def test_compact_and_backfill(spark, sf001):
    assert assert_matches(table_jobs.route_history_compact(spark, sf001), run_history.ROUTE_HISTORY_COMPACT_SQL, sf001) > 0
    assert assert_matches(table_jobs.backfill_plan(spark, sf001), run_history.BACKFILL_PLAN_SQL, sf001) > 0


def test_replace_refuses_partial_partitions(spark, sf001):
    from datetime import datetime, timezone

    import pytest

    from routelens.analytics.traffic import route_metrics
    from routelens.plans.sinks import BY_DAY, BY_HOUR, replace_range

    utc = timezone.utc
    rows = route_metrics(spark, sf001)
    with pytest.raises(ValueError):
        replace_range(rows, "nowhere.t", datetime(2026, 2, 9, 6, tzinfo=utc), datetime(2026, 2, 10, tzinfo=utc), partitioning=BY_DAY)
    with pytest.raises(ValueError):
        replace_range(rows, "nowhere.t", datetime(2026, 2, 9, 6, 30, tzinfo=utc), datetime(2026, 2, 9, 7, tzinfo=utc), partitioning=BY_HOUR)


def test_failed_replace_leaves_old_rows(spark, sf001):
    from datetime import datetime, timezone

    import pytest
    from pyspark.sql import functions as F

    from routelens.operators.ranges import in_range
    from routelens.operators.rollups import route_rollup
    from routelens.plans.sinks import BY_HOUR, replace_range, write_table
    from routelens.sources.tables import raw_access_log

    start, end = (datetime(2026, 2, 9, h, tzinfo=timezone.utc) for h in (17, 18))
    table = table_jobs.Catalog(spark).table("routes")
    rows = route_rollup(in_range(raw_access_log(spark, sf001), start, end), processed_at=start)
    write_table(rows, table, partitioning=BY_HOUR)
    before = spark.table(table).collect()
    with pytest.raises(Exception, match="stopped on purpose"):
        broken = rows.withColumn("http_route", F.raise_error(F.lit("stopped on purpose")).cast("string"))
        replace_range(broken, table, start, end)
    spark.catalog.refreshTable(table)
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, before))
    replace_range(rows.withColumn("processed_at", F.lit(end)), table, start, end)
    after = spark.table(table)
    assert after.count() == len(before) and after.select("processed_at").distinct().count() == 1
    replace_range(rows.limit(0), table, start, end)
    assert spark.table(table).count() == 0
