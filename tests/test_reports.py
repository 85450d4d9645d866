import pytest

from routelens.analytics import clients, latency, paths, quality, timeseries
from tests.oracle import assert_matches

CASES = [
    ("latency_percentiles_exact", latency.latency_percentiles_exact, latency.LATENCY_PERCENTILES_EXACT_SQL),
    ("latency_histogram", latency.latency_histogram, latency.LATENCY_HISTOGRAM_SQL),
    ("slowest_requests_per_route", latency.slowest_requests_per_route, latency.SLOWEST_REQUESTS_PER_ROUTE_SQL),
    ("rolling_latency_baseline", latency.rolling_latency_baseline, latency.ROLLING_LATENCY_BASELINE_SQL),
    ("latency_anomaly_zscore", latency.latency_anomaly_zscore, latency.LATENCY_ANOMALY_ZSCORE_SQL),
    ("ewma_latency", latency.ewma_latency, latency.EWMA_LATENCY_SQL),
    ("distinct_clients_exact", clients.distinct_clients_exact, clients.DISTINCT_CLIENTS_EXACT_SQL),
    ("top_clients_by_bytes", clients.top_clients_by_bytes, clients.TOP_CLIENTS_BY_BYTES_SQL),
    ("heavy_hitter_clients_approx", clients.heavy_hitter_clients_approx, clients.HEAVY_HITTER_CLIENTS_APPROX_SQL),
    ("user_agent_product_counts", clients.user_agent_product_counts, clients.USER_AGENT_PRODUCT_COUNTS_SQL),
    ("client_first_last_seen", clients.client_first_last_seen, clients.CLIENT_FIRST_LAST_SEEN_SQL),
    ("client_sessions", clients.client_sessions, clients.CLIENT_SESSIONS_SQL),
    ("top_paths_per_route", paths.top_paths_per_route, paths.TOP_PATHS_PER_ROUTE_SQL),
    ("top_failing_paths", paths.top_failing_paths, paths.TOP_FAILING_PATHS_SQL),
    ("path_template_rollup", paths.path_template_rollup, paths.PATH_TEMPLATE_ROLLUP_SQL),
    ("access_log_validation_report", quality.access_log_validation_report, quality.ACCESS_LOG_VALIDATION_REPORT_SQL),
    ("access_log_profile", quality.access_log_profile, quality.ACCESS_LOG_PROFILE_SQL),
    ("access_log_dedup", quality.access_log_dedup, quality.ACCESS_LOG_DEDUP_SQL),
    ("duplicate_request_report", quality.duplicate_request_report, quality.DUPLICATE_REQUEST_REPORT_SQL),
    ("arrival_delay_profile", quality.arrival_delay_profile, quality.ARRIVAL_DELAY_PROFILE_SQL),
    ("daily_route_rank", timeseries.daily_route_rank, timeseries.DAILY_ROUTE_RANK_SQL),
    ("route_cumulative_daily", timeseries.route_cumulative_daily, timeseries.ROUTE_CUMULATIVE_DAILY_SQL),
    ("hour_over_hour_change", timeseries.hour_over_hour_change, timeseries.HOUR_OVER_HOUR_CHANGE_SQL),
    ("traffic_gap_runs", timeseries.traffic_gap_runs, timeseries.TRAFFIC_GAP_RUNS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert assert_matches(fn(spark, tables), sql, tables, rel=1e-7) > 0
