import pytest

from routelens.analytics import catalog
from tests.oracle import assert_matches

CASES = [
    ("slo_breach_by_route_hour", catalog.slo_breach_by_route_hour, catalog.SLO_BREACH_BY_ROUTE_HOUR_SQL),
    ("team_traffic_daily", catalog.team_traffic_daily, catalog.TEAM_TRAFFIC_DAILY_SQL),
    ("namespace_rollup_hourly", catalog.namespace_rollup_hourly, catalog.NAMESPACE_ROLLUP_HOURLY_SQL),
    ("unknown_route_traffic", catalog.unknown_route_traffic, catalog.UNKNOWN_ROUTE_TRAFFIC_SQL),
    ("idle_catalog_routes", catalog.idle_catalog_routes, catalog.IDLE_CATALOG_ROUTES_SQL),
    ("host_route_mismatch", catalog.host_route_mismatch, catalog.HOST_ROUTE_MISMATCH_SQL),
    ("requests_after_route_deletion", catalog.requests_after_route_deletion, catalog.REQUESTS_AFTER_ROUTE_DELETION_SQL),
    ("incident_impact", catalog.incident_impact, catalog.INCIDENT_IMPACT_SQL),
    ("incident_labeled_buckets", catalog.incident_labeled_buckets, catalog.INCIDENT_LABELED_BUCKETS_SQL),
    ("route_activity_summary", catalog.route_activity_summary, catalog.ROUTE_ACTIVITY_SUMMARY_SQL),
    ("route_hour_grid_filled", catalog.route_hour_grid_filled, catalog.ROUTE_HOUR_GRID_FILLED_SQL),
    ("route_availability_daily", catalog.route_availability_daily, catalog.ROUTE_AVAILABILITY_DAILY_SQL),
    ("route_latency_slo_burn", catalog.route_latency_slo_burn, catalog.ROUTE_LATENCY_SLO_BURN_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert assert_matches(fn(spark, tables), sql, tables, rel=1e-7) >= 0
