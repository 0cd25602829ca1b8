"""Timetable reports on trips written down by hand."""

from __future__ import annotations

import datetime as dt

from latewatch.plans import marts
from latewatch.plans.timetable_reports import direction_delay, route_direction_delay, unreported_trips
from latewatch.plans.warehouse_models import warehouse_staging_view
from tests.conftest import data_root

TRIPS = "trip_id string, route_id string, direction_id int, service_date date"


def test_direction_delay(spark):
    trips = spark.createDataFrame([("T1", "other", 0, None), ("T2", "R", 1, None), ("T3", "R", None, None)], TRIPS)
    staging = spark.createDataFrame(
        [("T1", "R", True, 1.5), ("T1", "R", False, 0.0), ("T2", "R", True, 3.0), ("T3", "R", None, -0.01), ("t1", "R", False, 0.0),
         ("T1", "Q", False, -2.0)],
        "trip_id string, route_id string, is_delayed boolean, delay_minutes double")
    assert {tuple(row) for row in direction_delay(staging, trips).collect()} == {
        ("R", 0, 2, 1, 0.75, 50.0), ("R", 1, 1, 1, 3.0, 100.0), ("R", None, 2, 0, -0.01, 0.0), ("Q", 0, 1, 0, -2.0, 0.0)}


def test_directions_add_up_to_routes(spark):
    root, totals = data_root("odd"), {}
    for row in route_direction_delay(spark, root).collect():
        totals[row.route_id] = totals.get(row.route_id, 0) + row.total_stops
    routes = marts.delay_by_route(warehouse_staging_view(spark, root)).collect()
    assert totals == {row.route_id: row.total_stops for row in routes}


def test_unreported_trips(spark):
    day = dt.date(2026, 3, 1)
    trips = spark.createDataFrame(
        [("T1", "R", 0, day), ("T2", "R", 0, day), ("T3", "R", 0, day), ("T4", "R", 0, None), ("T5", "Q", 0, day), (" T1", None, 0, day)], TRIPS)
    bronze = spark.createDataFrame([("T1",), ("T1",), ("t2",), (None,), ("T5",), ("extra",)], "trip_id string")
    assert {tuple(row) for row in unreported_trips(trips, bronze).collect()} == {
        ("R", 4, 3, 75.0, 1), ("Q", 1, 0, 0.0, 0), (None, 1, 1, 100.0, 1)}
