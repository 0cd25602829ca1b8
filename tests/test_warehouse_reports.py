"""Reports and audits over the warehouse copy, against their reference SQL."""

from __future__ import annotations

import pytest

from latewatch.plans import warehouse_audits as wa
from latewatch.plans import warehouse_models as wm
from latewatch.plans import warehouse_reports as wr
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (wm.warehouse_staging_view, wr.STAGING_VIEW_SQL),
    (wr.route_hour_delay_matrix, wr.ROUTE_HOUR_MATRIX_SQL),
    (wr.daily_route_delay_trend, wr.DAILY_ROUTE_TREND_SQL),
    (wr.route_delay_percentiles, wr.ROUTE_PERCENTILES_SQL),
    (wr.stop_visit_final_delay, wr.STOP_VISIT_FINAL_SQL),
    (wr.trip_delay_progression, wr.TRIP_PROGRESSION_SQL),
    (wr.top_routes_per_day, wr.TOP_ROUTES_PER_DAY_SQL),
    (wr.route_category_pivot, wr.ROUTE_CATEGORY_PIVOT_SQL),
    (wr.weekday_hour_heatmap, wr.WEEKDAY_HOUR_HEATMAP_SQL),
    (wr.early_running_report, wr.EARLY_RUNNING_SQL),
    (wr.route_visit_weighted_delay, wr.ROUTE_VISIT_WEIGHTED_SQL),
    (wr.network_delay_timeseries, wr.NETWORK_TIMESERIES_SQL),
    (wr.route_rolling_hour_delay, wr.ROUTE_ROLLING_HOUR_SQL),
    (wr.worst_stops_any_route, wr.WORST_STOPS_ANY_ROUTE_SQL),
    (wr.stop_route_coverage, wr.STOP_ROUTE_COVERAGE_SQL),
    (wr.on_time_performance, wr.ON_TIME_PERFORMANCE_SQL),
    (wr.delay_histogram, wr.DELAY_HISTOGRAM_SQL),
    (wr.stop_sequence_gaps, wr.STOP_SEQUENCE_GAPS_SQL),
    (wr.route_delay_build_up, wr.ROUTE_DELAY_BUILD_UP_SQL),
    (wr.severe_delay_recovery, wr.SEVERE_DELAY_RECOVERY_SQL),
    (wa.check_not_null, wa.CHECK_NOT_NULL_SQL),
    (wa.check_accepted_values, wa.CHECK_ACCEPTED_VALUES_SQL),
    (wa.warehouse_copy_type_audit, wa.WAREHOUSE_COPY_TYPE_AUDIT_SQL),
    (wa.delay_rule_consistency_audit, wa.DELAY_RULE_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)
