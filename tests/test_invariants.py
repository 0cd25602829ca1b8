"""Queries without a SQL statement, checked against brute force and invariants."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest

from latewatch.plans import topic_jobs, warehouse_models, warehouse_reports
from tests.conftest import data_root


def _staging_values(spark, root, key):
    groups = collections.defaultdict(list)
    for r in warehouse_models.warehouse_staging_view(spark, root).select(key, "delay_minutes").collect():
        groups[r[0]].append(r[1])
    return groups


def _within_rank_bound(values, v, p):
    vs = sorted(values)
    n = len(vs)
    target, slack = math.ceil(p * n), math.ceil(n / 100)
    positions = [i + 1 for i, x in enumerate(vs) if x == v]
    return any(abs(pos - target) <= slack for pos in positions)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_route_median_within_rank_bound(spark, sf):
    root = data_root(sf)
    groups = _staging_values(spark, root, "route_id")
    for r in warehouse_reports.approx_route_median_delay(spark, root).collect():
        assert r.observations == len(groups[r.route_id])
        assert _within_rank_bound(groups[r.route_id], r.approx_median_minutes, 0.5)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, sf):
    root = data_root(sf)
    values = [r.delay_minutes for r in topic_jobs.silver_from_topic(spark, root).select("delay_minutes").collect()]
    got = {r.statistic: r.value for r in topic_jobs.delay_quartiles_approx(spark, root).collect()}
    for name, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _within_rank_bound(values, got[name], p)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_trips_within_bound(spark, sf):
    root = data_root(sf)
    staged = warehouse_models.warehouse_staging_view(spark, root).where("ingested_at IS NOT NULL")
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in staged.selectExpr("CAST(ingested_at AS DATE) AS d", "trip_id").collect():
        exact[r.d].add(r.trip_id)
        rows[r.d] += 1
    for r in warehouse_reports.approx_distinct_trips_per_day(spark, root).collect():
        true = len(exact[r.poll_date])
        assert r.observations == rows[r.poll_date]
        if true < 100:
            assert r.approx_trips == true
        else:
            assert abs(r.approx_trips - true) <= 0.05 * true


def test_route_and_hour_totals_sum_to_network_total(spark):
    root = data_root("odd")
    staging = warehouse_models.warehouse_staging_view(spark, root)
    total = warehouse_models.marts.delay_summary(staging).first().total_records
    assert sum(r.total_stops for r in warehouse_models.marts.delay_by_route(staging).collect()) == total
    assert sum(r.total_stops for r in warehouse_models.marts.delay_by_hour(staging).collect()) == total
    assert sum(r.total_stops for r in warehouse_reports.route_hour_delay_matrix(spark, root).collect()) == total


def test_results_do_not_depend_on_partition_count(spark):
    root = data_root("odd")
    jobs = [warehouse_reports.route_delay_percentiles, warehouse_reports.route_rolling_hour_delay, topic_jobs.topic_delay_by_route]
    before = [collections.Counter(map(tuple, j(spark, root).collect())) for j in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = [collections.Counter(map(tuple, j(spark, root).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_load_verification_counts_match(spark):
    rows = {r.delay_category: r for r in topic_jobs.silver_load_verification(spark, data_root("odd")).collect()}
    assert all(r.matches for r in rows.values())
    assert rows["__all__"].source_rows == sum(r.source_rows for k, r in rows.items() if k != "__all__")
