"""Approximate reports checked against exact brute force over the same rows."""

import ipaddress
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from routelens.analytics import clients, latency


def _log(tables):
    df = pd.read_parquet(os.path.join(tables, "access_log.parquet"))
    df["timestamp"] = pd.to_datetime(df["timestamp"], utc=True).dt.tz_localize(None)
    return df[df["timestamp"].notna()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_percentiles_within_rank_bound(spark, data_root, which):
    tables = os.path.join(data_root, which)
    log = _log(tables)
    log["hour"] = log["timestamp"].dt.floor("h")
    exact = {}
    for (h, r), g in log.groupby(["hour", log["http_route"].fillna("<null-route>")], dropna=False):
        exact[(h, None if r == "<null-route>" else r)] = sorted(g["response_time_ms"].dropna())
    rows = latency.latency_percentiles_approx(spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        vals = exact[(pd.Timestamp(row.window_start), row.http_route)]
        n = len(vals)
        assert row.n == n
        for q, got in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            if n == 0:
                assert got is None
                continue
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def _client(addr):
    m = re.match(r"^([0-9]{1,3}(?:\.[0-9]{1,3}){3}):[0-9]+$", addr)
    return m.group(1) if m else addr


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, which):
    tables = os.path.join(data_root, which)
    log = _log(tables)
    log["day"] = log["timestamp"].dt.floor("D")
    log["client"] = log["remote_addr"].map(lambda a: _client(a) if isinstance(a, str) else None)
    exact = {}
    for (d, r), g in log.groupby(["day", log["http_route"].fillna("<null-route>")]):
        exact[(d, None if r == "<null-route>" else r)] = (len(g), g["client"].dropna().nunique())
    rows = clients.distinct_clients_approx(spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n, distinct = exact[(pd.Timestamp(row.day_start), row.http_route)]
        assert row.requests == n
        if distinct < 100:
            assert row.distinct_clients_est == distinct
        else:
            assert abs(row.distinct_clients_est - distinct) <= 0.05 * distinct


def _network(addr):
    if addr is None:
        return None
    m = re.match(r"^(\d+)\.(\d+)\.(\d+)\.(\d+)(?::\d+)?$", addr)
    if m:
        o = [int(x) for x in m.groups()]
        return f"{o[0]}.{o[1]}.{o[2]}.0/24" if all(x <= 255 for x in o) else "invalid"
    bare = re.sub(r"^\[(.*)\](?::\d+)?$", r"\1", addr).split("%")[0]
    try:
        ip = ipaddress.IPv6Address(bare)
    except ValueError:
        return "invalid"
    groups = ip.exploded.split(":")[:3]
    return ":".join(format(int(g, 16), "x") for g in groups) + "::/48"


def test_client_network_rollup_totals(spark, sf001):
    df = clients.client_network_rollup(spark, sf001)
    log = _log(sf001)
    assert df.agg(F.sum("requests")).first()[0] == len(log)
