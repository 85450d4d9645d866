"""Laws the reports promise, checked on the odd tables (nulls, repeats)."""

from pyspark.sql import functions as F

from routelens.analytics import quality, traffic
from routelens.operators.rollups import route_rollup
from routelens.plans import run_history
from routelens.sources.tables import job_runs, raw_access_log


def test_dedup_is_idempotent(spark, odd_dir):
    once = quality.dedup(raw_access_log(spark, odd_dir)).cache()
    twice = quality.dedup(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    ids = once.where(F.col("request_id").isNotNull()).groupBy("request_id").count()
    assert ids.where(F.col("count") > 1).count() == 0


def test_compaction_is_idempotent(spark, odd_dir):
    history = run_history.replay(raw_access_log(spark, odd_dir), job_runs(spark, odd_dir))
    once = run_history.compact(history).cache()
    assert once.exceptAll(run_history.compact(once)).count() == 0
    keys = once.groupBy("window_start", "http_route", "hostname").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_rollups_add_up(spark, odd_dir):
    log = raw_access_log(spark, odd_dir)
    timed = log.where(F.col("timestamp").isNotNull())
    n, sent, received = timed.agg(F.count(F.lit(1)), F.sum("bytes_sent"), F.sum("bytes_received")).first()
    r = traffic.route_metrics(spark, odd_dir).agg(
        F.sum("request_count"), F.sum("total_bytes_sent"), F.sum("total_bytes_received")
    ).first()
    assert tuple(r) == (n, sent, received)
    s = traffic.status_metrics(spark, odd_dir)
    assert s.agg(F.sum("count")).first()[0] == n
    codes = {x[0] for x in timed.select("status_code").where(F.col("status_code").isNotNull()).distinct().collect()}
    assert {x[0] for x in s.select("status_code").where(F.col("status_code").isNotNull()).distinct().collect()} == codes
    assert traffic.rollup_totals_audit(spark, odd_dir).where(~F.col("balanced")).count() == 0


def test_repartitioning_changes_nothing(spark, odd_dir):
    log = raw_access_log(spark, odd_dir)
    a = route_rollup(log, processed_at=traffic.REPORT_STAMP)
    b = route_rollup(log.repartition(13), processed_at=traffic.REPORT_STAMP)
    cols = [c for c in a.columns if c != "avg_response_time_ms"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    joined = a.alias("a").join(
        b.alias("b"),
        [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ("window_start", "http_route", "hostname")],
    )
    diff = F.abs(F.col("a.avg_response_time_ms") - F.col("b.avg_response_time_ms"))
    assert joined.where(diff > 1e-9 * F.abs(F.col("a.avg_response_time_ms")) + 1e-12).count() == 0
