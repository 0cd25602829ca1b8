"""Outages, forecasts and bunching on polls written down by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from latewatch.operators.neighbours import with_previous


def at(day, hour, minute, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


def test_previous_row_across_blocks(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["x", "y", None]), draw.randrange(500), i) for i in range(300)]
    table = spark.createDataFrame(rows, "g string, t int, i int").withColumn("block", F.floor(F.col("t") / 40))
    found = {row.i: row.previous for row in with_previous(table, ["g"], "block", ["t", "i"], "i").collect()}
    expected = {}
    for group in ("x", "y", None):
        members = sorted((t, i) for g, t, i in rows if g == group)
        expected |= {i: before for (_, i), before in zip(members, [None, *[i for _, i in members]])}
    assert found == expected


def seconds(time):
    return int(time.replace(tzinfo=dt.timezone.utc).timestamp())


def poll(collector, fetched, *forecasts, decodes=True):
    """Forecasts are ``(trip, stop_sequence, arrival)``."""
    return collector, fetched, decodes, [(trip, "20260301", sequence, seconds(arrival)) for trip, sequence, arrival in forecasts]


POLLS = "collector string, fetched_at timestamp_ntz, decodes boolean, forecasts array<struct<trip_id: string, start_date: string, stop_sequence: long, arrival: long>>"


VISITS = "collector string, trip_id string, start_date string, stop_sequence long, stop_id string, actual long, delay int"
