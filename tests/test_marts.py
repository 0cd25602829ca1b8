"""The four marts over the warehouse copy, against their reference SQL."""

from __future__ import annotations

import pytest

from latewatch.plans import marts
from latewatch.plans.warehouse_models import (
    mart_delay_by_hour,
    mart_delay_by_route,
    mart_delay_summary,
    mart_worst_stops,
    warehouse_marts_build,
)
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (mart_delay_by_route, marts.DELAY_BY_ROUTE_SQL + " ORDER BY avg_delay_minutes DESC, route_id"),
    (mart_delay_by_hour, marts.DELAY_BY_HOUR_SQL + " ORDER BY hour_of_day NULLS LAST"),
    (mart_worst_stops, marts.WORST_STOPS_SQL),
    (mart_delay_summary, marts.DELAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_mart_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql, ordered=True)


def test_marts_build_replaces_tables(spark):
    root = data_root("sf0.001")
    first = {r.mart_name: r.row_count for r in warehouse_marts_build(spark, root).collect()}
    second = {r.mart_name: r.row_count for r in warehouse_marts_build(spark, root).collect()}
    assert first == second
    assert set(first) == {"mart_delay_by_route", "mart_delay_by_hour", "mart_worst_stops", "mart_delay_summary"}
    assert first["mart_delay_summary"] == 1
