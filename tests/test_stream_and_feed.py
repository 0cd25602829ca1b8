"""Streaming jobs and snapshot jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from latewatch.plans import feed_jobs as fj
from latewatch.streaming import jobs as sj
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (sj.topic_to_bronze_stream, sj.BRONZE_STREAM_SQL),
    (sj.stream_message_dedup, sj.MESSAGE_DEDUP_SQL),
    (sj.stream_observation_dedup, sj.OBSERVATION_DEDUP_SQL),
    (sj.stream_category_running_counts, sj.CATEGORY_COUNTS_SQL),
    (sj.stream_route_window_delay, sj.ROUTE_WINDOW_SQL),
    (sj.stream_hourly_delay_rate, sj.HOURLY_RATE_SQL),
    (sj.stop_visit_latest_upsert, sj.VISIT_LATEST_SQL),
    (sj.stream_severe_delay_alerts, sj.SEVERE_ALERTS_SQL),
    (fj.feed_snapshot_scan, fj.FEED_SNAPSHOT_SCAN_SQL),
    (fj.feed_flatten_observations, fj.FLATTEN_SQL),
    (fj.snapshot_health_report, fj.SNAPSHOT_HEALTH_SQL),
    (fj.snapshot_staleness_audit, fj.STALENESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)
