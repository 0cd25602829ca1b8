"""Streams end where a batch over the same input ends."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from latewatch.plans.topic_audits import quarantine
from latewatch.plans.topic_jobs import silver_from_topic
from latewatch.schemas import SILVER_COLUMNS
from latewatch.sources.tables import read_topic
from latewatch.streaming import jobs
from tests.conftest import data_root

WITHOUT_RUN_TIME = [c for c in SILVER_COLUMNS if c != "processed_at"]


def test_stream_silver_equals_batch_silver(spark):
    root = data_root("odd")
    streamed = collections.Counter(map(tuple, jobs.stream_silver_append(spark, root).select(*WITHOUT_RUN_TIME).collect()))
    batch = collections.Counter(map(tuple, silver_from_topic(spark, root).select(*WITHOUT_RUN_TIME).collect()))
    assert streamed == batch


def test_category_counts_sum_to_landed_rows(spark):
    root = data_root("odd")
    counts = jobs.stream_category_running_counts(spark, root).collect()
    landed = spark.read.parquet(root + "/topic_messages.parquet").count()
    assert sum(r.rows for r in counts) == landed
    assert all(r.delay_category is not None for r in counts)


def test_quarantine_stream_keeps_bronze_whole(spark):
    from latewatch.plans.topic_audits import MALFORMED_QUARANTINE_SQL
    from latewatch.schemas import BRONZE_SCHEMA, TOPIC_SCHEMA
    from latewatch.sources.storage import new_run_dir
    from latewatch.sources.tables import stream_table
    from latewatch.streaming import sinks
    from tests.oracle import assert_same_rows

    root = data_root("odd")
    assert_same_rows(jobs.malformed_message_quarantine(spark, root), root, MALFORMED_QUARANTINE_SQL)
    run = new_run_dir(spark, "quarantine_test")
    q = sinks.start(
        stream_table(spark, root, "topic_messages", TOPIC_SCHEMA),
        writer=jobs.bronze_and_quarantine_writer(f"{run}/bronze", f"{run}/quarantine"),
        checkpoint=f"{run}/checkpoint", available_now=True,
    )
    sinks.run_to_end(q)
    landed = spark.read.parquet(root + "/topic_messages.parquet").count()
    assert spark.read.schema(BRONZE_SCHEMA).parquet(f"{run}/bronze").count() == landed


def test_bounded_route_windows_match_exact_ones(spark):
    from latewatch.schemas import TOPIC_SCHEMA
    from latewatch.sources.storage import new_run_dir
    from latewatch.sources.tables import stream_table
    from latewatch.streaming import sinks

    root = data_root("odd")
    exact = {(r.window_start, r.route_id): tuple(r) for r in jobs.stream_route_window_delay(spark, root).collect()}
    run = new_run_dir(spark, "bounded_windows_test")
    q = jobs.start_route_windows(
        stream_table(spark, root, "topic_messages", TOPIC_SCHEMA), f"{run}/table", f"{run}/checkpoint",
        allowed_lateness="1 day", available_now=True,
    )
    sinks.run_to_end(q)
    finished = jobs.read_route_windows(spark, f"{run}/table", finished_only=True).collect()
    assert finished
    for r in finished:
        assert tuple(r) == exact[(r.window_start, r.route_id)]
    # the watermark is at least the latest window start minus the allowed lateness
    cutoff = max(k[0] for k in exact) - dt.timedelta(days=1)
    must_be_final = {k for k, v in exact.items() if v[1] <= cutoff}
    assert must_be_final <= {(r.window_start, r.route_id) for r in finished}


def test_micro_batches_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    messages = read_topic(spark, data_root("odd"))
    monkeypatch.setattr(type(messages), "persist", lambda *_: pytest.fail("the batch is held in memory"))
    jobs.bronze_and_quarantine_writer(f"{tmp_path}/bronze", f"{tmp_path}/quarantine")(messages, 0)
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == messages.count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == quarantine(messages).count()
