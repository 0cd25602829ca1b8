"""Folders and tables that readers only see whole."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from latewatch.operators.layers import bronze_layer
from latewatch.plans.feed_jobs import file_observations
from latewatch.plans.feed_topic import publish_new_files, published_files, read_published_topic
from latewatch.plans.pipeline import refresh_from_files
from latewatch.plans.topic_jobs import read_run_reports, read_silver, rebuild_silver
from latewatch.schemas import PAYLOAD_FIELDS, TOPIC_SCHEMA
from latewatch.sources.folders import folder_names, newest_version, publish_folder, publish_version
from latewatch.sources.storage import new_run_dir
from latewatch.sources.tables import read_feed_landing, read_topic
from latewatch.sources.topic import read_topic_stream
from latewatch.streaming.bronze_table import compact, read_bronze, start_batched_bronze, table_folders
from latewatch.streaming.sinks import run_to_end
from tests.conftest import data_root


def bag(df, *columns):
    return collections.Counter(map(tuple, df.select(*columns or df.columns).collect()))


def test_folders_appear_whole_and_once(spark):
    parent = new_run_dir(spark, "test_folders")
    with pytest.raises(FileNotFoundError):
        newest_version(spark, parent)
    first = publish_version(spark, parent, spark.range(3).write.parquet)

    def fails(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("half way")

    with pytest.raises(RuntimeError):
        publish_version(spark, parent, fails)
    assert newest_version(spark, parent) == first and folder_names(spark, parent) == ["version-000000001"]
    with pytest.raises(FileExistsError):
        publish_folder(spark, parent, "version-000000001", spark.range(1).write.parquet)
    assert spark.read.parquet(first).count() == 3


def test_failed_rebuild_leaves_the_previous_silver(spark):
    run = new_run_dir(spark, "test_rebuild")
    bronze = bronze_layer(read_topic(spark, data_root("sf0.001")))
    rebuild_silver(bronze.where("delay_category = 'minor'"), f"{run}/silver", f"{run}/reports")
    before = bag(read_silver(spark, f"{run}/silver"))
    with pytest.raises(Exception, match="stop here"):
        broken = bronze.withColumn("trip_id", F.when(F.col("delay_seconds") > 600, F.raise_error(F.lit("stop here"))).otherwise(F.col("trip_id")))
        rebuild_silver(broken.withColumn("trip_id", F.col("trip_id").cast("string")), f"{run}/silver", f"{run}/reports")
    assert bag(read_silver(spark, f"{run}/silver")) == before
    reports = {(row.run, row.delay_category): row for row in read_run_reports(spark, f"{run}/reports").collect()}
    assert {row.status for (number, _), row in reports.items() if number == 2} == {"failed"}
    assert reports[1, "__all__"].result_rows == reports[2, "__all__"].result_rows == sum(before.values())
    assert reports[2, "__all__"].source_rows == bronze.count() and reports[2, "severe"].result_rows == 0


def test_compaction_between_batches(spark):
    run, topic = new_run_dir(spark, "test_compaction"), read_topic(spark, data_root("sf0.001"))
    table = f"{run}/bronze"

    def stream(number):
        topic.where(F.pmod("offset", F.lit(4)) == number).write.parquet(f"{run}/landing/portion={number}")
        messages = read_topic_stream(spark, f"{run}/landing", recursive=True)
        run_to_end(start_batched_bronze(messages, table, f"{run}/checkpoint", available_now=True))

    assert read_bronze(spark, table).count() == 0 and not compact(spark, table)
    stream(0)
    stream(1)
    before = bag(read_bronze(spark, table))
    assert compact(spark, table) and len(table_folders(spark, table)) == 1
    assert bag(read_bronze(spark, table)) == before and not compact(spark, table)
    stream(2)
    stream(3)
    assert len(table_folders(spark, table)) == 3
    assert compact(spark, table) and len(table_folders(spark, table)) == 2
    assert bag(read_bronze(spark, table)) == bag(bronze_layer(topic))


def test_files_are_published_once(spark):
    topic = f"{new_run_dir(spark, 'test_publish')}/topic"
    files = read_feed_landing(spark, data_root("sf0.001"))
    half = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    assert publish_new_files(half, topic) and publish_new_files(files, topic) and not publish_new_files(files, topic)
    assert published_files(spark, topic).count() == files.count()

    messages = read_published_topic(spark, topic)
    assert messages.schema == TOPIC_SCHEMA
    # Every position once, and no gaps.
    for row in messages.groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.max("offset").alias("m")).collect():
        assert row.n == row.d == row.m + 1
    published = bronze_layer(messages).select(*PAYLOAD_FIELDS)
    expected = file_observations(files).withColumn("ingested_at", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss"))
    assert bag(published) == bag(expected, *PAYLOAD_FIELDS)


def test_files_to_marts_twice(spark):
    home, files = new_run_dir(spark, "test_refresh"), read_feed_landing(spark, data_root("sf0.001"))
    first = bag(refresh_from_files(files, home, fail_on_error=False).marts["mart_delay_by_route"])
    second = refresh_from_files(files, home, fail_on_error=False)
    assert bag(second.marts["mart_delay_by_route"]) == first and first
    assert second.checks.count() == 10
