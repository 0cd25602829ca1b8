"""Marts kept week by week equal marts built anew."""

from __future__ import annotations

import datetime as dt
import json

from latewatch.operators.layers import bronze_layer, silver_layer, staging_from_silver
from latewatch.plans import marts
from latewatch.plans.weekly_refresh import LOGGED, delay_totals, marts_from_totals, read_weeks, refresh_week
from latewatch.schemas import TOPIC_SCHEMA
from latewatch.sources.tables import read_topic
from tests.conftest import data_root


def rows_of(table, names):
    return sorted(map(str, table.select(*names).collect()))


def assert_equal_to_rebuild(got: dict, staging) -> None:
    for name, build in marts.MART_BUILDERS.items():
        want = build(staging)
        assert got[name].dtypes == want.dtypes
        assert rows_of(got[name], want.columns) == rows_of(want, want.columns), name


def test_totals_give_all_marts(spark):
    staging = staging_from_silver(silver_layer(bronze_layer(read_topic(spark, data_root("odd")))))
    for rows in (staging, staging.limit(0)):
        assert_equal_to_rebuild(marts_from_totals(delay_totals(rows), rows.select("trip_id")), rows)


def test_weeks_add_up(spark, tmp_path):
    def message(offset: int, day: int, hour: int, trip: str, delay: int, polled: str) -> tuple:
        value = {"trip_id": trip, "route_id": "r1", "stop_id": "S", "stop_sequence": 1, "delay_seconds": delay, "ingested_at": polled}
        sent = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
        return (None, json.dumps(value).encode(), "t", 0, offset, sent, 0)

    # Made-up messages: 2 March 2026 is a Monday.  One is late, one is sent again in the second week.
    first = [message(1, 2, 0, "A", 600, "2026-03-02T00:00:00"), message(2, 8, 23, "B", 0, "2026-03-08T23:00:00"), message(3, 3, 1, "", 9, "x")]
    second = [message(4, 9, 0, "C", 1200, "2026-03-08T23:30:00"), message(5, 9, 1, "A", 600, "2026-03-02T00:00:00"),
              message(6, 10, 1, "C", 99_999, "x")]
    names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    messages = spark.createDataFrame(first + second, ", ".join(
        f"{name} {TOPIC_SCHEMA[name].dataType.simpleString()}" for name in names)).select(*TOPIC_SCHEMA.fieldNames())
    home = str(tmp_path / "home")
    refresh_week(messages, dt.date(2026, 3, 2), home)
    for _ in range(2):
        got = refresh_week(messages, dt.date(2026, 3, 9), home)
        assert_equal_to_rebuild(got, staging_from_silver(silver_layer(bronze_layer(messages))))
        log = read_weeks(spark, home, "log").orderBy("week_start").select("week_start", "bronze_rows", "silver_rows", *LOGGED)
        assert [tuple(row) for row in log.collect()] == [
            (dt.date(2026, 3, 2), 3, 3, 2, 2, 1, 1, 5.0, 50.0), (dt.date(2026, 3, 9), 3, 2, 4, 3, 1, 1, 10.0, 75.0)]
        assert read_weeks(spark, home, "silver").count() == 5
