"""Exact rollup results on a fixed-time edge-case log."""

import glob
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from routelens.operators.rollups import route_rollup, route_rollup_of_shared, shared_rollup, status_rollup, status_rollup_of_shared
from routelens.plans.hourly_job import run_hourly_rollup
from routelens.plans.sinks import BY_HOUR, ensure_namespace, validate_identifier, write_table
from routelens.session import checkpoint_root, fresh_location, fresh_name
from routelens.sources.schema import ACCESS_LOG_SCHEMA

UTC = timezone.utc


def t(h, m, s=0, us=0):
    return datetime(2024, 3, 1, h, m, s, us, tzinfo=UTC)


ROWS = [
    (t(9, 59, 59, 999999), "shop", "a", 200, 999.0, 9, 9),
    (t(10, 0), "shop", "a", 200, 8.0, 40, 4),
    (t(10, 1), "shop", "b", 200, 2.5, 3000000000, 0),
    (t(10, 2), "shop", "a", 200, None, 60, None),
    (t(10, 3), None, None, None, None, None, None),
    (t(10, 4, 59, 999999), "shop", "a", 503, 24.0, None, 6),
    (t(10, 5), "shop", "a", 200, 5.0, 10, 1),
    (t(10, 5), "shop", "a", 200, 5.0, 10, 1),
    (t(10, 59, 59, 999999), "docs", "a", 404, 1.5, 0, 2),
    (t(11, 0), "docs", "a", 200, 999.0, 9, 9),
    (None, "docs", "a", 200, 999.0, 9, 9),
]

RANGE = (t(10, 0), t(11, 0))


@pytest.fixture(scope="module")
def edge_log(spark):
    full = [(ts, r, h, None, None, s, lat, bs, br, None, None) for ts, r, h, s, lat, bs, br in ROWS]
    return spark.createDataFrame(full, ACCESS_LOG_SCHEMA)


def in_range(df):
    return df.where((F.col("timestamp") >= F.lit(RANGE[0])) & (F.col("timestamp") < F.lit(RANGE[1])))


EXPECTED_ROUTE = {
    (t(10, 0), "shop", "a"): (3, 16.0, 8.0, 24.0, 100, 10),
    (t(10, 0), "shop", "b"): (1, 2.5, 2.5, 2.5, 3000000000, 0),
    (t(10, 0), None, None): (1, None, None, None, None, None),
    (t(10, 5), "shop", "a"): (2, 5.0, 5.0, 5.0, 20, 2),
    (t(10, 55), "docs", "a"): (1, 1.5, 1.5, 1.5, 0, 2),
}

EXPECTED_STATUS = {
    (t(10, 0), "shop", 200): 3,
    (t(10, 0), "shop", 503): 1,
    (t(10, 0), None, None): 1,
    (t(10, 5), "shop", 200): 2,
    (t(10, 55), "docs", 404): 1,
}


def _aware(dt):
    return dt.replace(tzinfo=UTC)


def test_route_rollup_edges(edge_log):
    stamp = t(11, 5)
    rows = route_rollup(in_range(edge_log), processed_at=stamp).collect()
    got = {
        (_aware(r.window_start), r.http_route, r.hostname): (
            r.request_count, r.avg_response_time_ms, r.min_response_time_ms, r.max_response_time_ms,
            r.total_bytes_sent, r.total_bytes_received,
        )
        for r in rows
    }
    assert got == EXPECTED_ROUTE
    for r in rows:
        assert (_aware(r.window_end) - _aware(r.window_start)).total_seconds() == 300
        assert _aware(r.processed_at) == stamp


def test_both_tables_follow_from_one_shared_rollup(edge_log):
    shared, stamp = shared_rollup(in_range(edge_log)), t(11, 5)
    for merged, direct in (
        (route_rollup_of_shared(shared, processed_at=stamp), route_rollup(in_range(edge_log), processed_at=stamp)),
        (status_rollup_of_shared(shared, processed_at=stamp), status_rollup(in_range(edge_log), processed_at=stamp)),
    ):
        assert merged.columns == direct.columns
        assert sorted(map(str, merged.collect())) == sorted(map(str, direct.collect()))


def test_status_rollup_edges(edge_log):
    rows = status_rollup(in_range(edge_log), processed_at=t(11, 5)).collect()
    assert {(_aware(r.window_start), r.http_route, r.status_code): r["count"] for r in rows} == EXPECTED_STATUS


def test_hourly_job_on_edges(spark, edge_log):
    ns = fresh_name("edge")
    loc = fresh_location(spark, "edge")
    report = run_hourly_rollup(spark, edge_log, *RANGE, t(11, 5), f"{ns}.route", f"{ns}.status", namespace_location=loc)
    assert (report.input_rows, report.route_rows, report.status_rows, report.tables_written) == (8, 5, 5, True)
    stamps = spark.table(f"{ns}.route").select("processed_at").union(spark.table(f"{ns}.status").select("processed_at"))
    assert [_aware(r[0]) for r in stamps.distinct().collect()] == [t(11, 5)]
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/hourly-rollup-*", recursive=True)
    files = [f for f in spark.table(f"{ns}.route").inputFiles()]
    assert files and all(".zstd." in f for f in files)
    meta = pq.ParquetFile(files[0].replace("file:", "")).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_empty_range_writes_nothing(spark, edge_log):
    ns = fresh_name("edge")
    report = run_hourly_rollup(
        spark, edge_log, t(12, 0), t(13, 0), t(13, 5), f"{ns}.route", f"{ns}.status",
        namespace_location=fresh_location(spark, "edge"),
    )
    assert not report.tables_written and report.input_rows == 0
    assert not spark.catalog.tableExists(f"{ns}.route") and not spark.catalog.tableExists(f"{ns}.status")


def test_missing_column_fails(spark, edge_log):
    ns = fresh_name("edge")
    with pytest.raises(ValueError):
        run_hourly_rollup(spark, edge_log.drop("remote_addr"), *RANGE, t(11, 5), f"{ns}.route", f"{ns}.status")


def test_failed_source_read_raises(spark, edge_log):
    ns = fresh_name("edge")
    # A source whose read fails when the job executes it.
    broken = edge_log.withColumn("timestamp", F.raise_error(F.lit("source unavailable")).cast("timestamp"))
    with pytest.raises(Exception, match="source unavailable"):
        run_hourly_rollup(spark, broken, *RANGE, t(11, 5), f"{ns}.route", f"{ns}.status")
    assert not spark.catalog.tableExists(f"{ns}.route")


def test_identifiers_are_validated(spark):
    with pytest.raises(ValueError):
        validate_identifier("a.b; DROP TABLE c")
    with pytest.raises(ValueError):
        ensure_namespace(spark, "bad name")


def test_create_then_append_asks_catalog(spark, edge_log):
    ns = fresh_name("edge")
    ensure_namespace(spark, ns, fresh_location(spark, "edge"))
    rows = route_rollup(in_range(edge_log), processed_at=t(11, 5))
    assert write_table(rows, f"{ns}.route") == "created"
    assert write_table(rows, f"{ns}.route") == "appended"
    assert spark.table(f"{ns}.route").count() == 10


def test_scheduled_run_aligns_to_the_hour(spark, edge_log):
    from routelens.plans.hourly_job import run_latest_hour

    ns = fresh_name("edge")
    report = run_latest_hour(
        spark, edge_log, t(11, 7, 31), f"{ns}.route", f"{ns}.status", namespace_location=fresh_location(spark, "edge")
    )
    assert (report.range_start, report.range_end) == RANGE
    assert report.input_rows == 8


def test_replace_clears_a_range_that_is_empty_now(spark, edge_log, tmp_path):
    start, end = datetime(2026, 2, 9, 17, tzinfo=timezone.utc), datetime(2026, 2, 9, 18, tzinfo=timezone.utc)
    space = fresh_name("cleared")
    tables = f"{space}.routes", f"{space}.statuses"
    log = edge_log.withColumn("timestamp", F.lit(start).cast("timestamp"))

    def run(source):
        return run_hourly_rollup(
            spark, source, start, end, start, *tables, namespace_location=str(tmp_path / space), mode="replace", partitioning=BY_HOUR
        )

    assert run(log).tables_written
    assert not run(log.limit(0)).tables_written
    assert [spark.table(t).count() for t in tables] == [0, 0]
