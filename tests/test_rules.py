"""Cleaning rules and marts on small hand-built observations."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from latewatch.operators.layers import bronze_layer, parse_messages, silver_layer, staging_from_silver, staging_from_warehouse
from latewatch.plans import marts
from latewatch.plans.topic_audits import quarantine
from latewatch.schemas import TOPIC_SCHEMA

RUN = dt.datetime(2026, 5, 1, 12, 0, 0)
BOUNDARY = [None, -3601, -3600, 0, 1, 60, 61, 300, 301, 900, 901, 7200, 7201]


def messages(spark, payloads, start=dt.datetime(2026, 5, 1, 8, 0, 1)):
    """Topic rows around the given payloads (dicts are JSON-encoded; str/bytes/None kept as they are)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode()
        elif isinstance(p, str):
            value = p.encode()
        else:
            value = p
        rows.append((None, value, "rt-stop-updates", 0, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def boundary_payloads():
    return [
        {"trip_id": "T1", "route_id": " 2  64 d a ", "stop_id": " S1 ", "stop_sequence": 1, "delay_seconds": d,
         "ingested_at": "2026-05-01T08:00:00"}
        for d in BOUNDARY
    ]


def test_bronze_categories_and_silver_filter(spark):
    bronze = bronze_layer(messages(spark, boundary_payloads()))
    cats = [r.delay_category for r in bronze.orderBy("kafka_timestamp").collect()]
    assert cats == ["severe", "on_time", "on_time", "on_time", "minor", "minor", "minor", "minor",
                    "moderate", "moderate", "severe", "severe", "severe"]
    silver = silver_layer(bronze, processed_at=RUN)
    rows = silver.orderBy("delay_seconds").collect()
    assert [r.delay_seconds for r in rows] == [-3600, 0, 1, 60, 61, 300, 301, 900, 901, 7200]
    assert [r.delay_minutes for r in rows] == [-60.0, 0.0, 0.02, 1.0, 1.02, 5.0, 5.02, 15.0, 15.02, 120.0]
    assert [r.is_delayed for r in rows] == [False] * 4 + [True] * 6
    assert {r.route_id for r in rows} == {"2 64 D A"} and {r.stop_id for r in rows} == {"S1"}
    assert {r.processed_at for r in rows} == {RUN}
    assert {r.ingested_at for r in rows} == {dt.datetime(2026, 5, 1, 8, 0, 0)}


def test_boundary_marts(spark):
    staging = staging_from_silver(silver_layer(bronze_layer(messages(spark, boundary_payloads())), processed_at=RUN))
    assert tuple(marts.delay_by_route(staging).first()) == ("2 64 D A", 10, 6, 10.21, 120.0, 60.0, 2, 2, 4)
    assert tuple(marts.delay_by_hour(staging).first()) == (8, 10, 6, 10.21, 60.0)
    assert tuple(marts.worst_stops(staging).first()) == ("S1", "2 64 D A", 10, 10.21, 120.0, 2, 20.0)
    assert marts.worst_stops(staging.where(F.col("delay_seconds") != 0)).count() == 0
    assert tuple(marts.delay_summary(staging).first()) == (10, 1, 1, 1, 10.21, 6, 2, 2, 4, 60.0)


def test_empty_input_summary(spark):
    staging = staging_from_silver(silver_layer(bronze_layer(messages(spark, []))))
    assert tuple(marts.delay_summary(staging).first()) == (0, 0, 0, 0, None, None, None, None, None, None)
    assert marts.delay_by_route(staging).count() == 0


def test_dirty_payloads(spark):
    # made-up malformed payloads for the test
    payloads = [
        "not json", "", None, '{"trip_id": "T2", "route', {"trip_id": "T3", "delay_seconds": "5"},
        {"trip_id": "T4", "delay_seconds": 1.5}, {"trip_id": "T5", "delay_seconds": 4294967295},
        {"trip_id": "T6", "route_id": "R", "stop_id": "S", "delay_seconds": 10, "ingested_at": "junk", "extra": 1},
    ]
    bronze = bronze_layer(messages(spark, payloads)).orderBy("kafka_timestamp").collect()
    assert len(bronze) == 8
    for r in bronze[:4]:
        assert [r[c] for c in ("trip_id", "route_id", "stop_id", "stop_sequence", "delay_seconds", "ingested_at")] == [None] * 6
        assert r.delay_category == "severe"
    assert [(r.trip_id, r.delay_seconds) for r in bronze[4:7]] == [("T3", None), ("T4", None), ("T5", None)]
    silver = silver_layer(bronze_layer(messages(spark, payloads)), processed_at=RUN).collect()
    assert [(r.trip_id, r.ingested_at) for r in silver] == [("T6", None)]


def test_id_cleaning(spark):
    ids = [" 2  64\tc a ", "  ", "x y", "a\x0bb", "ab\n"]
    payloads = [{"trip_id": " ", "route_id": r, "stop_id": "\tS1 ", "delay_seconds": 0, "ingested_at": "2026-05-01T08:00:00.5"} for r in ids]
    rows = silver_layer(bronze_layer(messages(spark, payloads)), processed_at=RUN).orderBy("route_id").collect()
    assert sorted(r.route_id for r in rows) == sorted(["2 64 C A", "", "X Y", "A B", "AB"])
    assert {r.stop_id for r in rows} == {"\tS1"}
    assert {r.trip_id for r in rows} == {" "}
    assert {r.ingested_at for r in rows} == {dt.datetime(2026, 5, 1, 8, 0, 0, 500000)}


def _staging_rows(spark, rows):
    schema = "trip_id string, route_id string, stop_id string, stop_sequence int, delay_seconds int, delay_minutes double, delay_category string, is_delayed string, ingested_at string, processed_at string"
    return staging_from_warehouse(spark.createDataFrame(rows, schema))


def test_means_round_half_away_and_no_negative_zero(spark):
    base = ("T", "R", "S", 1, 0, 0.0, "on_time", "False", "2026-05-01 08:00:00", "2026-05-01 09:00:00")

    def row(route, minutes):
        return (base[0], route, *base[2:5], minutes, *base[6:])

    rows = [row("A", 1.0), row("A", 1.01), row("B", -1.0), row("B", -1.01), row("C", -0.02)] + [row("C", 0.0)] * 4
    by_route = {r.route_id: r.avg_delay_minutes for r in marts.delay_by_route(_staging_rows(spark, rows)).collect()}
    assert by_route["A"] == 1.01 and by_route["B"] == -1.01
    assert by_route["C"] == 0.0 and str(by_route["C"]) == "0.0"


def test_worst_stops_ties_break_by_ids(spark):
    rows = []
    for g in range(101):
        for _ in range(10):
            rows.append(("T", "R", f"S{g:03d}", 1, 60, 1.0, "minor", "False", "2026-05-01 08:00:00", "2026-05-01 09:00:00"))
    top = marts.worst_stops(_staging_rows(spark, rows)).collect()
    assert len(top) == 100
    assert [r.stop_id for r in top] == [f"S{g:03d}" for g in range(100)]


def test_staging_from_copy_types(spark):
    rows = [
        ("T", "R", "S", 1, 0, 0.0, "late", "TRUE", "NaT", "2026-05-01 09:00:00.25"),
        ("", "R", "S", 1, 0, 0.0, "on_time", "False", "2026-05-01 08:00:00", "2026-05-01 09:00:00"),
        ("T", None, "S", 1, 0, 0.0, "on_time", "False", "2026-05-01 08:00:00", "2026-05-01 09:00:00"),
        ("T", "", "", 1, 0, 0.0, None, "maybe", "2026-02-30 08:00:00", "2026-05-01 09:00:00"),
    ]
    out = _staging_rows(spark, rows).orderBy("delay_category").collect()
    assert len(out) == 2
    assert (out[1].is_delayed, out[1].ingested_at, out[1].processed_at) == (True, None, dt.datetime(2026, 5, 1, 9, 0, 0, 250000))
    assert (out[0].is_delayed, out[0].ingested_at, out[0].delay_category) == (None, None, None)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_zone(spark, zone):
    from tests.conftest import data_root
    from latewatch.plans import warehouse_reports as wr
    from latewatch.plans.topic_audits import ingest_lag_percentiles

    root = data_root("sf0.001")
    jobs = [wr.network_delay_timeseries, wr.weekday_hour_heatmap, ingest_lag_percentiles, wr.route_rolling_hour_delay]
    utc = [sorted(map(tuple, j(spark, root).collect())) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = [sorted(map(tuple, j(spark, root).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_payload_must_be_one_strict_json_object(spark):
    # made-up malformed payloads for the test
    payloads = ['{"trip_id": "A"} trailing', "{'trip_id': 'B'}", '{"trip_id": NaN}', ' {"trip_id": "C"} \n']
    rows = bronze_layer(messages(spark, payloads)).orderBy("kafka_timestamp").collect()
    assert [r.trip_id for r in rows] == [None, None, None, "C"]


def test_payloads_that_only_begin_or_end_like_an_object(spark):
    # made-up malformed payloads for the test
    bad = [
        '{"trip_id":"a"}]', '{"trip_id":"a"}] junk', '{"trip_id":"a"}],[{"trip_id":"b"}', '{"trip_id":"a"},{"trip_id":"b"}',
        '{"trip_id":"a"}}', '[{"trip_id":"a"}]', '{"trip_id":"a"},', ',{"trip_id":"a"}', '"trip_id"', "null", "7", "{", "}",
        '{"trip_id":"a"},{"end of payload":1}',
    ]
    parsed = parse_messages(messages(spark, bad), "offset").orderBy("offset").collect()
    assert [tuple(r)[:6] for r in parsed] == [(None,) * 6] * len(bad)
    assert sorted(r.offset for r in quarantine(messages(spark, bad)).collect()) == list(range(len(bad)))


def test_nested_values_are_no_texts(spark):
    # made-up payloads for the test
    payloads = {
        '{"trip_id":[1],"x":1,"x":2}': None, '{"trip_id":{"a":1},"route_id":"R"}': None, '{"trip_id":true}': None,
        '{"trip_id":[]}': None, '{"trip_id":"true","x":[1]}': "true", '{"trip_id":"[1]","x":{}}': "[1]", '{"trip_id":17,"x":false}': "17",
        '{"trip_id":1.5}': "1.5", '{"trip_id":null,"x":[]}': None,
    }
    parsed = parse_messages(messages(spark, list(payloads)), "offset").orderBy("offset").collect()
    assert [r.trip_id for r in parsed] == list(payloads.values())
    assert parsed[1].route_id == "R"


def test_results_do_not_depend_on_ansi_mode(spark):
    from tests.conftest import data_root
    from latewatch.plans import topic_jobs, warehouse_reports as wr

    root = data_root("odd")
    jobs = [topic_jobs.topic_delay_by_route, wr.route_delay_percentiles, wr.trip_delay_progression, topic_jobs.layer_row_counts]
    strict = [sorted(map(tuple, j(spark, root).collect())) for j in jobs]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = [sorted(map(tuple, j(spark, root).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert strict == lenient
