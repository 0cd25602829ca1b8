"""Silver jobs whose output carries a run time: checked on every other column."""

from __future__ import annotations

import collections
import json

from latewatch.operators.layers import staging_from_warehouse
from latewatch.plans import feed_jobs, topic_jobs
from latewatch.plans.sql_text import SILVER_NO_RUN_TIME, STAGING_FROM_SILVER
from latewatch.schemas import SILVER_COLUMNS
from latewatch.streaming import jobs as stream_jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

WITHOUT_RUN_TIME = [c for c in SILVER_COLUMNS if c != "processed_at"]


def test_rebuild_matches_silver_sql(spark):
    root = data_root("odd")
    silver = topic_jobs.bronze_to_silver_rebuild(spark, root)
    assert silver.columns == SILVER_COLUMNS
    assert_same_rows(silver, root, SILVER_NO_RUN_TIME, WITHOUT_RUN_TIME)
    assert silver.select("processed_at").distinct().count() == 1


def test_staging_from_silver_matches_sql(spark):
    root = data_root("odd")
    assert_same_rows(topic_jobs.staging_from_silver(spark, root), root, STAGING_FROM_SILVER, WITHOUT_RUN_TIME)


def test_warehouse_export_round_trips_through_staging(spark):
    root = data_root("odd")
    loaded = topic_jobs.silver_to_warehouse_refresh(spark, root)
    assert loaded.columns == [c.upper() for c in SILVER_COLUMNS]
    assert {r.IS_DELAYED for r in loaded.select("IS_DELAYED").distinct().collect()} <= {"True", "False"}
    back = staging_from_warehouse(loaded)
    direct = topic_jobs.staging_from_silver(spark, root)
    bag = lambda df: collections.Counter(map(tuple, df.select(*WITHOUT_RUN_TIME).collect()))
    assert bag(back) == bag(direct)


def test_preview_rows_come_from_silver(spark):
    root = data_root("odd")
    preview = topic_jobs.silver_preview(spark, root).select(*WITHOUT_RUN_TIME).collect()
    silver = collections.Counter(map(tuple, topic_jobs.silver_from_topic(spark, root).select(*WITHOUT_RUN_TIME).collect()))
    assert len(preview) == 5
    for row, n in collections.Counter(map(tuple, preview)).items():
        assert silver[row] >= n


def test_feed_files_stream_equals_batch_and_publishes_each_row(spark):
    root = data_root("sf0.01")
    batch = feed_jobs.feed_files_to_topic(spark, root)
    streamed = stream_jobs.feed_files_stream_to_topic(spark, root)
    bag = lambda df: collections.Counter(map(tuple, df.collect()))
    assert bag(batch) == bag(streamed)
    assert batch.count() > 0


def test_feed_files_messages_round_trip(spark):
    from latewatch.operators.feed_flatten import observation_messages

    root = data_root("sf0.01")
    observations = feed_jobs.file_observations(feed_jobs.read_feed_files(spark, root))
    messages = observation_messages(observations, poll_time="fetched_at").collect()
    got = collections.Counter()
    for m in messages:
        o = json.loads(bytes(m.value))
        got[(o["trip_id"], o["route_id"], o["stop_id"], o["stop_sequence"], o["delay_seconds"], o["ingested_at"])] += 1
    want = collections.Counter()
    for r in observations.collect():
        t = r.fetched_at
        text = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "")
        want[(r.trip_id, r.route_id, r.stop_id, r.stop_sequence, r.delay_seconds, text)] += 1
    assert got == want
