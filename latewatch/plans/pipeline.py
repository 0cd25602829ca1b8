"""The whole refresh: topic or feed files to Bronze, Silver, staging, the four marts and the checks."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.layers import staging_from_silver
from latewatch.plans.feed_topic import publish_new_files, stream_published
from latewatch.plans.sql_text import STAGING_FROM_SILVER
from latewatch.plans.topic_jobs import bronze_from_topic, rebuild_silver, write_bronze
from latewatch.plans.warehouse_models import build_marts, create_staging_view, quality_checks_sql, run_quality_checks
from latewatch.schemas import BRONZE_SCHEMA
from latewatch.sources.storage import new_run_dir, read_files
from latewatch.sources.tables import read_feed_landing
from latewatch.streaming.jobs import start_bronze_stream
from latewatch.streaming.sinks import run_to_end


@dataclass
class RefreshResult:
    silver: DataFrame
    marts: dict
    checks: DataFrame


def refresh_from_bronze(
    bronze: DataFrame, run: str, *, fail_on_error: bool = True, run_time: _dt.datetime | None = None
) -> RefreshResult:
    """Rebuild Silver from the whole of Bronze, the staging view and the marts, and evaluate the ten checks last.

    A failing error check raises unless ``fail_on_error`` is false.
    """
    silver = rebuild_silver(bronze, f"{run}/silver", f"{run}/reports", run_time=run_time)
    staging = create_staging_view(staging_from_silver(silver))
    built = build_marts(staging)
    checks = run_quality_checks(staging, built, fail_on_error=fail_on_error)
    return RefreshResult(silver, built, checks)


def refresh(
    spark: SparkSession,
    root: str,
    *,
    run_dir: str | None = None,
    fail_on_error: bool = True,
    run_time: _dt.datetime | None = None,
) -> RefreshResult:
    """Append the landed topic to Bronze and refresh every layer after it."""
    run = run_dir or new_run_dir(spark, "refresh")
    write_bronze(bronze_from_topic(spark, root), f"{run}/bronze")
    bronze = read_files(spark, f"{run}/bronze", BRONZE_SCHEMA)
    return refresh_from_bronze(bronze, run, fail_on_error=fail_on_error, run_time=run_time)


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole run from the landed topic; returns the ten-check report."""
    return refresh(spark, root, fail_on_error=False).checks


def refresh_from_files(files: DataFrame, home: str, *, fail_on_error: bool = True) -> RefreshResult:
    """Publish landed feed files to the topic in ``home``, stream the topic into Bronze and refresh every layer.

    Run again with the same ``home``, it publishes and streams only files that
    have landed since.
    """
    spark = files.sparkSession
    publish_new_files(files, f"{home}/topic")
    messages = stream_published(spark, f"{home}/topic")
    run_to_end(start_bronze_stream(messages, f"{home}/bronze", f"{home}/checkpoint", available_now=True))
    return refresh_from_bronze(read_files(spark, f"{home}/bronze", BRONZE_SCHEMA), home, fail_on_error=fail_on_error)


def feed_to_marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """From raw feed files to the marts; returns the stored route mart."""
    home = new_run_dir(spark, "feed_to_marts_refresh")
    return refresh_from_files(read_feed_landing(spark, root), home, fail_on_error=False).marts["mart_delay_by_route"]


# Reference SQL (DuckDB): the ten-check report over staging read from Silver.
END_TO_END_CHECKS_SQL = quality_checks_sql(STAGING_FROM_SILVER)
