import re
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd

from routelens.analytics import clients
from routelens.analytics.clients import client_network_rollup


def test_network_rollup_counts_addresses_and_bytes(spark, sf001):
    log = pd.read_parquet(f"{sf001}/access_log.parquet", columns=["timestamp", "remote_addr", "bytes_sent"]).dropna(subset=["timestamp", "remote_addr"])
    expected = defaultdict(lambda: [set(), 0, 0])
    for at, address, sent in log.itertuples(index=False):
        if found := re.fullmatch(r"((\d+)\.(\d+)\.(\d+)\.)\d+(:\d+)?", address):
            cell = expected[str(at.date()), found[1] + "0/24"]
            cell[0].add(address)
            cell[1] += 1
            cell[2] += 0 if pd.isna(sent) else int(sent)
    got = {
        (str(r.day_start)[:10], r.network): (r.addresses, r.requests, r.bytes_sent or 0)
        for r in client_network_rollup(spark, sf001).collect()
        if (r.network or "").endswith("/24")
    }
    assert got == {k: (len(a), n, b) for k, (a, n, b) in expected.items()}


def test_longer_logs_get_more_session_tasks(spark, monkeypatch):
    monkeypatch.setattr(clients, "SESSION_ROWS_PER_TASK", 10)
    noon = datetime(2026, 2, 2, 12)
    # 60 clients, each with two requests half an hour apart and one a moment later than that.
    rows = [(f"10.0.0.{i}", None, noon + timedelta(minutes=m, seconds=s), "r") for i in range(60) for m, s in ((0, 0), (30, 0), (60, 1))]
    log = spark.createDataFrame(rows, "remote_addr string, user_agent string, timestamp timestamp, http_route string")
    found = clients.sessions(log)
    assert found.rdd.getNumPartitions() == 19
    assert sorted(r.requests for r in found.collect()) == [1] * 60 + [2] * 60
