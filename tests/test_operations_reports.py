"""Reports and table jobs for running the gateway: load, alerts, budgets, retention."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from routelens.analytics import alert_rules, catalog, concurrency
from routelens.plans import retention, run_history
from routelens.plans.sinks import BY_DAY, write_table
from routelens.plans.table_jobs import Catalog
from routelens.operators.rollups import ROUTE_METRICS_COLUMNS
from tests.oracle import assert_matches

CASES = [
    (concurrency.peak_concurrent_requests, concurrency.PEAK_CONCURRENT_REQUESTS_SQL),
    (alert_rules.alert_rule_backtest, alert_rules.ALERT_RULE_BACKTEST_SQL),
    (run_history.published_metrics_reconciliation, run_history.PUBLISHED_METRICS_RECONCILIATION_SQL),
    (retention.route_history_downsample, retention.ROUTE_HISTORY_DOWNSAMPLE_SQL),
    (catalog.route_error_budget_monthly, catalog.ROUTE_ERROR_BUDGET_MONTHLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert assert_matches(fn(spark, tables), sql, tables, rel=1e-7) > 0


def test_peak_load_equals_brute_force_across_minutes_and_days(spark):
    rng = random.Random(8)
    first = datetime(2026, 2, 2, 23, 55, tzinfo=timezone.utc)
    # Whole seconds make many requests start and end at the same instants.
    rows = [(first + timedelta(seconds=rng.randrange(900)), rng.choice("ab"), float(rng.choice([1000, 5000, 60_000, 400_000]))) for _ in range(400)]
    rows += [(first, "a", 0.0), (first, None, 5.0), (None, "a", 5.0), (first, "a", None), (first, "a", -4.0)]
    expected = {}
    timed = [r for r in rows if None not in r and r[2] > 0]
    for at, route, _ in timed:
        load = sum(r == route and s <= at < s + timedelta(milliseconds=ms) for s, r, ms in timed)
        day = at.date()
        expected[day, route] = max(expected.get((day, route), (0, 0)), (load, -at.timestamp()))
    log = spark.createDataFrame(rows, "timestamp timestamp, http_route string, response_time_ms double")
    got = {
        (r.day_start.date(), r.http_route): (r.peak_in_flight, -r.peak_at.replace(tzinfo=timezone.utc).timestamp())
        for r in concurrency.peak_in_flight(log).collect()
    }
    assert got == expected and len({d for d, _ in got}) == 2


def test_every_rule_is_reported_without_traffic_or_incidents(spark):
    log = spark.createDataFrame([], "timestamp timestamp, http_route string, status_code int")
    known = "incident_id long, http_route string, opened_at timestamp, resolved_at timestamp, symptom string"
    at = datetime(2026, 2, 2)
    for incidents, n in (([], 0), ([(1, "a", at, None, "errors"), (2, "a", at, None, "latency")], 1)):
        got = alert_rules.backtest(log, spark.createDataFrame(incidents, known)).collect()
        assert len({(r.min_requests, r.threshold) for r in got}) == len(got) == 12
        assert {(r.alerts, r.false_alerts, r.incidents, r.detected, r.mean_delay_s) for r in got} == {(0, 0, n, 0, None)}


def test_missing_requests_add_up(spark, odd_dir):
    log = run_history.raw_access_log(spark, odd_dir)
    published = run_history.run_history_replay(spark, odd_dir).agg(F.sum("request_count")).first()[0]
    missing = run_history.published_metrics_reconciliation(spark, odd_dir).agg(F.sum("missing_requests")).first()[0]
    assert missing == log.where("timestamp is not null").count() - published


def stored(spark, name):
    hours = datetime(2026, 2, 3, 5), datetime(2026, 2, 3, 6), datetime(2026, 2, 9, 5)
    rows = [
        ("a", "h", n, ms, ms, ms, sent, None, at + timedelta(minutes=m), at + timedelta(minutes=m + 5), at)
        for at in hours
        for m, n, ms, sent in ((0, 1, 10.0, 5), (5, 3, 20.0, None), (10, 9, None, 1))
    ]
    schema = (
        "http_route string, hostname string, request_count long, avg_response_time_ms double, min_response_time_ms double, "
        "max_response_time_ms double, total_bytes_sent long, total_bytes_received long, window_start timestamp, "
        "window_end timestamp, processed_at timestamp"
    )
    table = Catalog(spark).table(name)
    write_table(spark.createDataFrame(rows, schema), table, partitioning=BY_DAY)
    return table


def contents(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("window_start", "window_end", *ROUTE_METRICS_COLUMNS).drop("hostname").fillna(-1).collect())


def test_old_rows_merge_once_and_late_rows_join_them(spark):
    table = stored(spark, "routes")
    assert retention.downsample(spark, table, retention.CUTOFF, retention.RUN_TIME) == 1
    once = contents(spark, table)
    old = spark.table(table).where("window_start < '2026-02-09'").collect()
    assert [(r.request_count, r.avg_response_time_ms, r.total_bytes_sent, r.total_bytes_received) for r in old] == [(13, 17.5, 6, None)] * 2
    assert len(once) == 5
    assert retention.downsample(spark, table, retention.CUTOFF, retention.RUN_TIME) == 0
    assert contents(spark, table) == once
    late = spark.table(table).where("window_start = '2026-02-09 05:00:00'")
    late = late.withColumns({c: F.col(c) - F.expr("INTERVAL 6 DAYS") for c in ("window_start", "window_end")}).drop("bucket_date")
    write_table(late.checkpoint(), table, partitioning=BY_DAY)
    assert retention.downsample(spark, table, retention.CUTOFF, retention.RUN_TIME) == 1
    old = spark.table(table).where("window_start < '2026-02-09'").orderBy("window_start").collect()
    assert [(r.request_count, r.total_bytes_sent) for r in old] == [(14, 11), (13, 6)]


def test_a_failed_merge_leaves_the_old_rows(spark, monkeypatch):
    table = stored(spark, "routes")
    before, whole = contents(spark, table), retention.merged
    broken = F.raise_error(F.lit("stopped on purpose")).cast("string")
    monkeypatch.setattr(retention, "merged", lambda *a: whole(*a).withColumn("http_route", broken))
    with pytest.raises(Exception, match="stopped on purpose"):
        retention.downsample(spark, table, retention.CUTOFF, retention.RUN_TIME)
    spark.catalog.refreshTable(table)
    assert contents(spark, table) == before


def test_only_whole_days_are_merged(spark):
    with pytest.raises(ValueError):
        retention.downsample(spark, "any.table", datetime(2026, 2, 9, 5), retention.RUN_TIME)
