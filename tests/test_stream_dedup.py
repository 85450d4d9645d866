"""Passing each request of a log stream on once."""

from datetime import datetime, timedelta

import pytest

from routelens.plans.table_jobs import Catalog
from routelens.session import fresh_location
from routelens.sources.schema import RAW_LOG_SCHEMA
from routelens.streaming import dedup, state_on_disk

NOON = datetime(2026, 2, 2, 12)


def _land(spark, folder, rows):
    """rows: (request_id, minute of arrival, path)"""
    full = [
        {f.name: None for f in RAW_LOG_SCHEMA.fields} | {"request_id": i, "ingested_at": NOON + timedelta(minutes=m), "path": p}
        for i, m, p in rows
    ]
    spark.createDataFrame([tuple(r.values()) for r in full], RAW_LOG_SCHEMA).write.mode("append").parquet(folder)


@pytest.mark.parametrize("retention", [None, "1 hour"])
def test_each_id_passes_once_across_a_restart(spark, retention):
    folder, checkpoint = fresh_location(spark, "requests"), fresh_location(spark, "checkpoint")
    table = Catalog(spark, "dedup").table("requests")
    parts = (
        [("a", 2, "/late"), ("a", 1, "/y"), ("a", 1, "/x"), ("b", 1, None), ("b", 1, "/b"), (None, 1, "/n"), (None, 1, "/n")],
        [("a", 3, "/again"), ("c", 4, "/c"), (None, 1, "/n")],
    )
    for rows in parts:
        _land(spark, folder, rows)
        stream = spark.readStream.schema(RAW_LOG_SCHEMA).parquet(folder)
        with state_on_disk(spark):
            query = dedup.start_dedup(stream, table, checkpoint, retention, trigger={"availableNow": True})
        query.awaitTermination()
    got = [(r.request_id or "", r.path) for r in spark.table(table).collect()]
    assert sorted(got, key=str) == sorted([("a", "/x"), ("b", None), ("c", "/c"), *[("", "/n")] * 3], key=str)


def test_seen_ids_need_no_python(spark, capsys):
    folder = fresh_location(spark, "requests")
    _land(spark, folder, [("a", 1, "/x")])
    dedup.with_new_ids(spark.readStream.schema(RAW_LOG_SCHEMA).parquet(folder)).explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Pandas" not in plan
