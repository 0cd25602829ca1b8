"""Feed decoding and flattening on feed files built by the test."""

from __future__ import annotations

import datetime as dt

from latewatch.operators.feed_flatten import flatten_entities
from latewatch.plans.feed_jobs import file_observations, staleness


GOOD = [
    ("e1", {"trip_id": b"4100_1", "route_id": b"3  74  n A"}, [
        {"stop_id": b" 65D1 ", "seq": 1, "delay": 30},
        {"stop_id": b"65D2", "seq": 2},
        {"stop_id": None, "seq": None, "delay": None},
    ]),
    ("alert", None, []),
    ("e2", {"trip_id": None, "route_id": b"\xff\xfeR"}, []),
    ("e3", {"trip_id": b"4100_2", "route_id": None}, [{"stop_id": b"65d3", "seq": 7, "delay": -45}]),
]


def _snapshots(spark, rows):
    schema = "source_file string, fetched_at timestamp, entity array<struct<trip_update: struct<trip: struct<trip_id: string, route_id: string>, stop_time_update: array<struct<stop_id: string, stop_sequence: int, arrival: struct<delay: int>>>>>>"
    return spark.createDataFrame(rows, schema)


def test_staleness_matches_previous_poll_across_days(spark):
    a = [{"trip_update": {"trip": {"trip_id": "T", "route_id": None}, "stop_time_update": [{"stop_id": "S", "stop_sequence": 1, "arrival": None}]}}]
    b = [{"trip_update": None}]
    t0 = dt.datetime(2026, 3, 1, 23, 59, 0)
    rows = [
        ("c1/x_1.pb", t0, a),
        ("c1/x_2.pb", t0 + dt.timedelta(minutes=2), a),      # next day, same content: stale
        ("c1/x_3.pb", t0 + dt.timedelta(minutes=3), b),
        ("c1/x_4.pb", t0 + dt.timedelta(days=3), b),         # days later, same as previous: stale
        ("c2/x_1.pb", t0 + dt.timedelta(minutes=2), a),      # other collector: first, not stale
        ("c2/x_0.pb", t0 + dt.timedelta(minutes=2), a),      # same time, earlier name: first
    ]
    got = {r.source_file: r.stale for r in staleness(_snapshots(spark, rows)).collect()}
    assert got == {"c1/x_1.pb": False, "c1/x_2.pb": True, "c1/x_3.pb": False, "c1/x_4.pb": True,
                   "c2/x_0.pb": False, "c2/x_1.pb": True}


def test_flatten_entities_skips_alerts_and_empty_trips(spark):
    e = [{"trip_update": None}, {"trip_update": {"trip": {"trip_id": "T", "route_id": "R"}, "stop_time_update": []}},
         {"trip_update": {"trip": {"trip_id": "T", "route_id": "R"}, "stop_time_update": None}},
         {"trip_update": {"trip": None, "stop_time_update": [{"stop_id": "S", "stop_sequence": 3, "arrival": {"delay": None}}]}}]
    snaps = _snapshots(spark, [("c/a.pb", dt.datetime(2026, 3, 1), e)])
    rows = flatten_entities(snaps, keep=["source_file"]).collect()
    assert [(r.trip_id, r.route_id, r.stop_id, r.stop_sequence, r.delay_seconds) for r in rows] == [("", "", "S", 3, 0)]


def test_published_messages_round_trip(spark):
    import collections
    import json

    from latewatch.plans.feed_jobs import feed_flatten_observations, snapshot_topic_publish
    from tests.conftest import data_root

    root = data_root("sf0.01")
    published = snapshot_topic_publish(spark, root).collect()
    got = collections.Counter()
    for r in published:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"trip_id", "route_id", "stop_id", "stop_sequence", "delay_seconds", "ingested_at"}
        got[(obj["trip_id"], obj["route_id"], obj["stop_id"], obj["stop_sequence"], obj["delay_seconds"], obj["ingested_at"], r.timestamp)] += 1
    want = collections.Counter()
    for r in feed_flatten_observations(spark, root).collect():
        t = r.ingested_at
        text = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "")
        want[(r.trip_id, r.route_id, r.stop_id, r.stop_sequence, r.delay_seconds, text, t)] += 1
    assert got == want
