"""Tables of a version-2 catalog, through a stand-in that keeps their rows in memory.

No such catalog is installed here, so the stand-in takes the place of Spark's writer
and of the catalog's answer whether a table exists. It runs what is written to it and
records every call."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from routelens.plans.hourly_job import run_hourly_rollup
from routelens.plans.sinks import BY_DAY, BY_HOUR, TableFormat, replace_partitions, replace_range, rewrite_table, write_table
from routelens.session import fresh_location, fresh_name
from routelens.sources.schema import ACCESS_LOG_SCHEMA

ICEBERG = TableFormat(provider="iceberg")
SCHEMA = "window_start timestamp, http_route string, n long"


def at(hour, minute=0, day=9):
    return datetime(2026, 2, day, hour, minute, tzinfo=timezone.utc)


class Tables:
    def __init__(self, spark):
        self.spark, self.rows, self.calls = spark, {}, []

    def writer(self, df, table):
        return Writer(self, df, table)

    def read(self, table):
        return self.spark.createDataFrame(*self.rows[table])


class Writer:
    def __init__(self, tables, df, table):
        self.tables, self.df, self.table, self.options = tables, df, table, {}

    def using(self, provider):
        self.options["provider"] = provider
        return self

    def tableProperty(self, name, value):
        self.options[name] = value
        return self

    def partitionedBy(self, *columns):
        self.options["partitions"] = len(columns)
        return self

    def _store(self, call, kept):
        self.tables.calls.append((call, self.table, self.options))
        self.tables.rows[self.table] = (kept + self.df.collect(), self.df.schema)

    def create(self):
        assert self.table not in self.tables.rows
        self._store("create", [])

    def append(self):
        self._store("append", self.tables.rows[self.table][0])

    def overwrite(self, condition):
        self._store("overwrite", self.tables.read(self.table).where(~condition).collect())


@pytest.fixture
def tables(spark, monkeypatch):
    kept = Tables(spark)
    monkeypatch.setattr(type(spark.range(1)), "writeTo", lambda df, table: kept.writer(df, table))
    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda catalog, table: table in kept.rows)
    return kept


def rows(spark, *those):
    return spark.createDataFrame(those, SCHEMA)


def test_created_once_with_format_2_and_zstd_then_appended(spark, tables):
    one = rows(spark, (at(17), "a", 1))
    assert [write_table(one, "lake.logs.routes", ICEBERG, BY_HOUR) for _ in range(2)] == ["created", "appended"]
    (create, _, options), (append, _, _) = tables.calls
    assert (create, append) == ("create", "append")
    assert options == {"provider": "iceberg", "format-version": "2", "write.parquet.compression-codec": "zstd", "partitions": 1}
    assert tables.read("lake.logs.routes").count() == 2


def test_a_range_is_replaced_in_one_commit(spark, tables):
    write_table(rows(spark, (at(16, 55), "a", 1), (at(17), "a", 2), (at(17, 55), "b", 3), (at(18), "a", 4)), "lake.routes", ICEBERG, BY_HOUR)
    assert replace_range(rows(spark, (at(17, 5), "c", 9)), "lake.routes", at(17), at(18), ICEBERG) == "replaced"
    assert [c[0] for c in tables.calls] == ["create", "overwrite"]
    assert sorted(r.n for r in tables.read("lake.routes").collect()) == [1, 4, 9]


def test_a_range_of_a_missing_table_creates_it(spark, tables):
    assert replace_range(rows(spark, (at(17), "a", 1)), "lake.routes", at(17), at(18), ICEBERG) == "created"


def test_whole_partitions_are_replaced_in_one_commit(spark, tables):
    write_table(rows(spark, (at(5, day=8), "a", 1), (at(5, day=9), "a", 2), (at(5, day=10), "a", 3)), "lake.routes", ICEBERG, BY_DAY)
    days = BY_DAY.values(at(0, day=9), at(0, day=11))
    replace_partitions(rows(spark, (at(6, day=10), "b", 7)), "lake.routes", days, ICEBERG, BY_DAY)
    assert [c[0] for c in tables.calls] == ["create", "overwrite"]
    assert sorted(r.n for r in tables.read("lake.routes").collect()) == [1, 7]


def test_a_whole_table_is_rewritten_in_one_commit(spark, tables, monkeypatch):
    write_table(rows(spark, (at(5), "a", 1), (at(6), "a", 2)), "lake.routes", ICEBERG)
    monkeypatch.setattr(type(spark), "table", lambda session, table: tables.read(table))
    rewrite_table(spark, lambda t: t.groupBy("http_route").agg(F.sum("n").alias("n")), "lake.routes", "unused", ICEBERG)
    assert [tuple(r) for r in tables.read("lake.routes").collect()] == [("a", 3)]


def test_the_hourly_job_appends_and_replaces(spark, tables):
    log = [(at(17, m), "a", "h", "GET", "/", s, 5.0, 1, 1, None, None) for m, s in ((1, 200), (2, 200), (3, 503), (59, 200))]
    log = spark.createDataFrame(log, ACCESS_LOG_SCHEMA)
    names = [f"{fresh_name('lake')}.{t}" for t in ("routes", "statuses")]

    def run(mode, start=at(17)):
        where = fresh_location(spark, "lake")
        return run_hourly_rollup(
            spark, log, start, start + timedelta(hours=1), at(19), *names, where, ICEBERG, mode=mode, partitioning=BY_HOUR
        )

    report = run("append")
    assert (report.input_rows, report.route_rows, report.status_rows) == (4, 2, 3)
    assert not run("append", at(18)).tables_written
    run("replace")
    assert [c[0] for c in tables.calls] == ["create", "create", "overwrite", "overwrite"]
    assert sum(r.request_count for r in tables.read(names[0]).collect()) == 4
    assert sorted((r.status_code, r["count"]) for r in tables.read(names[1]).collect()) == [(200, 1), (200, 2), (503, 1)]
