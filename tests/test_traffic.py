import pytest

from routelens.analytics import traffic
from tests.oracle import assert_matches

CASES = [
    ("route_metrics", traffic.route_metrics, traffic.ROUTE_METRICS_SQL),
    ("route_metrics_hourly", traffic.route_metrics_hourly, traffic.ROUTE_METRICS_HOURLY_SQL),
    ("route_metrics_daily", traffic.route_metrics_daily, traffic.ROUTE_METRICS_DAILY_SQL),
    ("status_metrics", traffic.status_metrics, traffic.STATUS_METRICS_SQL),
    ("status_class_rollup", traffic.status_class_counts, traffic.STATUS_CLASS_ROLLUP_SQL),
    ("status_class_pivot_hourly", traffic.status_class_pivot_hourly, traffic.STATUS_CLASS_PIVOT_HOURLY_SQL),
    ("error_rate_by_route_hour", traffic.error_rate_by_route_hour, traffic.ERROR_RATE_BY_ROUTE_HOUR_SQL),
    ("route_host_grouping_sets", traffic.route_host_grouping_sets, traffic.ROUTE_HOST_GROUPING_SETS_SQL),
    ("rollup_totals_audit", traffic.rollup_totals_audit, traffic.ROLLUP_TOTALS_AUDIT_SQL),
    ("status_code_inventory", traffic.status_code_inventory, traffic.STATUS_CODE_INVENTORY_SQL),
    ("measure_extremes", traffic.measure_extremes, traffic.MEASURE_EXTREMES_SQL),
    ("method_mix_by_route", traffic.method_mix_by_route, traffic.METHOD_MIX_BY_ROUTE_SQL),
    ("normalized_host_rollup", traffic.normalized_host_rollup, traffic.NORMALIZED_HOST_ROLLUP_SQL),
    ("sliding_request_rate", traffic.sliding_request_rate, traffic.SLIDING_REQUEST_RATE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert assert_matches(fn(spark, tables), sql, tables) > 0
