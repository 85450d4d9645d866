"""Physical-plan checks: pushdown, shuffle counts, join strategies, Python use."""

import contextlib
import io
import re
from datetime import datetime, timedelta, timezone

import pytest

from routelens.analytics import catalog, clients, paths
from routelens.operators.ranges import in_range, within_hours
from routelens.operators.rollups import route_rollup, status_rollup
from routelens.sources.tables import raw_access_log

UTC = timezone.utc


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_range_rollup_prunes_and_pushes_down(spark, sf001):
    log = in_range(raw_access_log(spark, sf001), datetime(2026, 2, 9, 17, tzinfo=UTC), datetime(2026, 2, 9, 18, tzinfo=UTC))
    for rollup in (route_rollup, status_rollup):
        plan = plan_of(rollup(log))
        pushed = re.search(r"PushedFilters: \[([^\]]*)", plan).group(1)
        assert "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed
        assert len(re.findall(r"\+- Exchange \(", plan)) == 1
        schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
        assert "user_agent" not in schema and "request_id" not in schema
        assert "Python" not in plan and "Pandas" not in plan


def test_planned_hours_reach_the_scan(spark, sf001):
    """Hours that follow each other are one range, and the scan gets the ranges."""
    hours = [datetime(2026, 2, 9, h, tzinfo=UTC) for h in (3, 4, 5, 9)]
    log = raw_access_log(spark, sf001)
    rows = log.where(within_hours(hours))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan_of(rows)).group(1)
    assert pushed.count("GreaterThanOrEqual(timestamp") == 2
    assert rows.count() == sum(in_range(log, h, h + timedelta(hours=1)).count() for h in hours) > 0
    assert log.where(within_hours([])).count() == 0


def test_hourly_counts_of_addresses_are_shuffled_once(spark, sf001):
    heavy = clients.heavy_hitter_clients_approx(spark, sf001)
    heavy.collect()
    assert "ReusedExchange" in plan_of(heavy)


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = plan_of(paths.top_paths_per_route(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
