"""Streams read a table stored as one file or as a folder, and payloads parse strictly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latewatch.functions.times import parse_iso_time, parse_text_time
from latewatch.operators.layers import bronze_layer
from latewatch.plans.topic_audits import quarantine
from latewatch.schemas import TOPIC_SCHEMA
from latewatch.sources.tables import stream_table
from latewatch.streaming import jobs, sinks
from tests.conftest import data_root


def test_streams_read_a_folder_of_part_files_and_later_ones(spark, tmp_path):
    landed = spark.read.parquet(data_root("sf0.001") + "/topic_messages.parquet")
    table = str(tmp_path / "topic_messages.parquet")
    landed.repartition(5).write.parquet(table)
    count = landed.count()
    assert jobs.topic_to_bronze_stream(spark, str(tmp_path)).count() == count

    def run() -> int:
        query = jobs.start_bronze_stream(
            stream_table(spark, str(tmp_path), "topic_messages", TOPIC_SCHEMA), str(tmp_path / "bronze"),
            str(tmp_path / "checkpoint"), available_now=True)
        sinks.run_to_end(query)
        return spark.read.parquet(str(tmp_path / "bronze")).count()

    assert run() == count
    landed.limit(7).write.mode("append").parquet(table)
    assert run() == count + 7


@pytest.mark.parametrize(("payload", "trip", "delay"), [  # made-up payloads
    ('{"trip_id":"a","delay_seconds":5}', "a", 5),
    (' {"trip_id":7} \n', "7", None),
    ('{"trip_id":"a"}{"trip_id":"b"}', None, None),
    ('{"trip_id":"a"},{"trip_id":"b"}', None, None),
    ('{"trip_id":"a"}}', None, None),
    ('{"trip_id":"a"} junk }', None, None),
    ('[{"trip_id":"a"}]', None, None),
    ('{"trip_id":true,"delay_seconds":5}', None, 5),
    ('{"trip_id":{"x":1},"delay_seconds":5}', None, 5),
    ('{"trip_id":[1],"delay_seconds":5}', None, 5),
    ('{"trip_id":"x: true","delay_seconds":5}', "x: true", 5),
    ('{"trip_id":"a","delay_seconds":"5"}', "a", None),
    ("", None, None), ("null", None, None), ('{"trip_id":"a"', None, None),
])
def test_payload_is_one_object_with_plain_texts(spark, payload, trip, delay):
    messages = spark.createDataFrame(
        [(None, payload.encode(), "t", 0, 1, dt.datetime(2026, 3, 2), 0)], TOPIC_SCHEMA)
    row = bronze_layer(messages).first()
    assert (row.trip_id, row.delay_seconds) == (trip, delay)
    assert quarantine(messages).count() == (trip is None and delay is None)


def test_times_with_a_line_feed_are_not_times(spark):
    row = spark.range(1).select(
        parse_iso_time(F.lit("2026-03-02T10:00:00\n")), parse_text_time(F.lit("2026-03-02 10:00:00\n")),
        parse_iso_time(F.lit("2026-03-02T10:00:00")), parse_text_time(F.lit("2026-03-02 10:00:00"))).first()
    assert row[0] is None and row[1] is None and row[2] == row[3] == dt.datetime(2026, 3, 2, 10)
