import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from routelens.plans import exports
from routelens.sources.tables import raw_access_log

KEY = b"made up for this test, not a real secret"


def test_pseudonyms_are_standard_hmac(spark):
    texts = ["", "10.1.2.3", "é" * 100]
    for key in (KEY, b"k" * 64, b""):
        got = spark.createDataFrame([(t,) for t in texts], "t string").select(exports.hmac_sha256(key, F.col("t"))).collect()
        assert [r[0] for r in got] == [hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_export_keeps_measures_and_hides_clients(spark, odd_dir):
    log = raw_access_log(spark, odd_dir).where("timestamp is not null")
    out = exports.access_log_anonymized_export(spark, odd_dir, KEY)
    same = ["timestamp", "http_route", "hostname", "method", "status_code", "response_time_ms", "bytes_sent", "bytes_received"]
    assert out.columns == [*same[:4], "path_template", *same[4:], "client_token"]
    assert out.select(same).exceptAll(log.select(same)).count() == log.select(same).exceptAll(out.select(same)).count() == 0
    assert out.where(r"path_template rlike '[?]' or path_template rlike '(^|/)[0-9]+(/|$)'").count() == 0

    def daily(df, client):
        return {tuple(r) for r in df.groupBy(F.to_date("timestamp")).agg(F.countDistinct(client), F.count(client)).collect()}

    assert daily(out, "client_token") == daily(log, "remote_addr")
    days = out.where("client_token is not null").groupBy("client_token").agg(F.countDistinct(F.to_date("timestamp")).alias("n"))
    assert days.where("n > 1").count() == 0


def test_written_files_hold_neither_key_nor_address(spark, odd_dir):
    out = exports.access_log_anonymized_export(spark, odd_dir, KEY)
    folder = os.path.dirname(out.inputFiles()[0].removeprefix("file:"))
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), "rb") as file:
            assert KEY not in file.read()
    assert not {"remote_addr", "user_agent", "path", "request_id"} & set(out.columns)


def test_keys_matter_and_short_ones_are_refused(spark, odd_dir):
    log = raw_access_log(spark, odd_dir).limit(50)
    a, b = ({r[0] for r in exports.anonymized(log, k).select("client_token").dropna().collect()} for k in (KEY, KEY + b"2"))
    assert a and not a & b
    with pytest.raises(ValueError):
        exports.export_anonymized(log, "any.table", b"short")
