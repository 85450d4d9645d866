from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from routelens.sources.jdbc import JdbcSource, range_predicates
from routelens.sources.schema import ACCESS_LOG_COLUMNS, MissingColumnError, typed_access_log

UTC = timezone.utc


def test_range_predicates_tile_the_range():
    preds = range_predicates('"timestamp"', datetime(2026, 2, 9, tzinfo=UTC), datetime(2026, 2, 10, tzinfo=UTC), 4)
    assert len(preds) == 4
    assert preds[0] == """"timestamp" >= TIMESTAMP '2026-02-09 00:00:00.000000' AND "timestamp" < TIMESTAMP '2026-02-09 06:00:00.000000'"""
    assert preds[-1].endswith("< TIMESTAMP '2026-02-10 00:00:00.000000'")
    for a, b in zip(preds, preds[1:]):
        assert a.split("< ")[1] == b.split(">= ")[1].split(" AND")[0]


def test_empty_range_reads_nothing():
    assert range_predicates("t", datetime(2026, 2, 9, tzinfo=UTC), datetime(2026, 2, 9, tzinfo=UTC), 4) == ["1 = 0"]


def test_jdbc_source_rejects_injection():
    with pytest.raises(ValueError):
        JdbcSource("jdbc:x", "logs; DROP TABLE x")


def test_typed_log_casts_and_fails_on_missing(spark):
    df = spark.createDataFrame(
        [("2026-02-09 17:00:00", "r", "h", "GET", "/", "200", "1.5", "10", "20", "ua", "1.2.3.4", "extra")],
        ACCESS_LOG_COLUMNS + ["request_id"],
    )
    typed = typed_access_log(df)
    assert typed.columns == ACCESS_LOG_COLUMNS
    assert dict(typed.dtypes)["status_code"] == "int" and dict(typed.dtypes)["bytes_sent"] == "bigint"
    with pytest.raises(MissingColumnError):
        typed_access_log(df.drop("remote_addr"))


def test_typed_log_keeps_null_times(spark, sf001):
    from routelens.plans.table_jobs import access_log_typed

    df = access_log_typed(spark, sf001)
    assert df.where(F.col("timestamp").isNull()).count() > 0


def test_scale_settings_size_partitions():
    from routelens.session import scale_settings

    s = scale_settings(100 << 40, 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1 << 20, 8)["spark.sql.shuffle.partitions"] == "16"


def test_read_jdbc_range_wiring(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from routelens.sources.jdbc import read_jdbc_range

    seen = {}

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        seen.update(url=url, table=table, predicates=predicates, properties=properties)
        # Stand-in relation with the source's own (untyped) column types.
        return spark.createDataFrame(
            [("2026-02-09 01:00:00", "r", "h", "GET", "/", 200, "1.5", 10, 20, "ua", "1.2.3.4")],
            ACCESS_LOG_COLUMNS,
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    src = JdbcSource("jdbc:example://db/logs", "access_log", user="reader", password="pw")
    df = read_jdbc_range(spark, src, datetime(2026, 2, 9, tzinfo=UTC), datetime(2026, 2, 10, tzinfo=UTC), partitions=6)
    assert seen["url"] == "jdbc:example://db/logs" and seen["table"] == "access_log"
    assert seen["properties"]["user"] == "reader" and seen["properties"]["password"] == "pw"
    assert len(seen["predicates"]) == 6 and all('"timestamp" >=' in p and '"timestamp" <' in p for p in seen["predicates"])
    assert df.columns == ACCESS_LOG_COLUMNS and dict(df.dtypes)["response_time_ms"] == "double"
