"""The declared checks on data built to fail them."""

from __future__ import annotations

import datetime as dt

import pytest

from latewatch.operators.quality import QualityCheckFailed, check_accepted_values, check_unique, quality_report
from latewatch.plans import marts
from latewatch.plans.warehouse_models import run_quality_checks

STAGING_SCHEMA = (
    "trip_id string, route_id string, stop_id string, stop_sequence int, delay_seconds int, delay_minutes double, "
    "delay_category string, is_delayed boolean, ingested_at timestamp_ntz, processed_at timestamp_ntz"
)


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def row(route="R", stop="S", category="minor", trip="T"):
    return (trip, route, stop, 1, 30, 0.5, category, False, None, None)


def test_report_counts_failures_and_severities(spark):
    st = staging(spark, [row(category=None), row(category="late"), row(category="late"), row(category="Minor"), row(stop="S2", route="R2")])
    built = {name: fn(st) for name, fn in marts.MART_BUILDERS.items()}
    route = built["mart_delay_by_route"]
    built["mart_delay_by_route"] = route.unionByName(route.limit(1))
    report = {(r.model, r.column_name, r.check_name): (r.failures, r.status) for r in quality_report(st, built).collect()}
    assert len(report) == 10
    assert report[("stg_transit_cleaned", "delay_category", "not_null")] == (1, "fail")
    assert report[("stg_transit_cleaned", "delay_category", "accepted_values")] == (2, "warn")
    assert report[("stg_transit_cleaned", "trip_id", "not_null")] == (0, "pass")
    assert report[("mart_delay_by_route", "route_id", "unique")] == (1, "fail")
    assert report[("mart_delay_by_hour", "hour_of_day", "not_null")] == (1, "fail")
    assert report[("mart_delay_by_hour", "hour_of_day", "unique")] == (0, "pass")


def test_failing_error_check_fails_the_run_but_a_warning_does_not(spark):
    polled = ("T", "R", "S", 1, 30, 0.5, "late", False, dt.datetime(2026, 5, 1, 8), None)
    warn_only = staging(spark, [polled])
    built = {name: fn(warn_only) for name, fn in marts.MART_BUILDERS.items()}
    statuses = {r.status for r in run_quality_checks(warn_only, built).collect()}
    assert statuses == {"pass", "warn"}
    failing = staging(spark, [row(category=None)])
    built = {name: fn(failing) for name, fn in marts.MART_BUILDERS.items()}
    with pytest.raises(QualityCheckFailed):
        run_quality_checks(failing, built)


def test_check_helpers(spark):
    st = staging(spark, [row(), row(), row(route="R2"), row(category="late"), row(category=None)])
    assert {(r.route_id, r.n) for r in check_unique(st, ["route_id"]).collect()} == {("R", 4)}
    assert {(r.delay_category, r.rows) for r in check_accepted_values(st, "delay_category").collect()} == {("late", 1)}


def test_one_stop_on_two_routes_gives_two_worst_stop_groups(spark):
    rows = [row(route="A", stop="S")] * 10 + [row(route="B", stop="S")] * 10
    got = {(r.stop_id, r.route_id) for r in marts.worst_stops(staging(spark, rows)).collect()}
    assert got == {("S", "A"), ("S", "B")}
