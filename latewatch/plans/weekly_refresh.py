"""Refresh Silver and the marts week by week, reading only the new week's messages.

A week's run is one folder: its Silver rows, their totals by stop, route and
hour, its trip ids and its log entry.  The folder appears as a whole, so a
week is either in all of them or in none, and running it again adds nothing.
Totals add up, so the marts are brought up to date from the small tables of
totals, and earlier weeks' Silver is never read again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import count_where, rounded_pct, utc_date, utc_hour, utc_wall_clock
from latewatch.functions.measures import hundredths, ratio_round2
from latewatch.operators.layers import bronze_layer, silver_layer, staging_from_silver
from latewatch.schemas import SILVER_SCHEMA
from latewatch.settings import DEFAULT_RULES, DelayRules
from latewatch.sources.folders import folder_names, publish_folder
from latewatch.sources.storage import new_run_dir, publish_table, read_files
from latewatch.sources.tables import read_topic

LOGGED = ["total_records", "total_trips", "total_routes", "total_stops", "overall_avg_delay_minutes", "overall_delay_rate_pct"]


def delay_totals(staging: DataFrame) -> DataFrame:
    """Totals by stop, route and hour of day, from which all marts but the number of trips follow.

    ``minutes`` is the exact sum of delay minutes in hundredths, over ``timed`` rows.
    """
    categories = [count_where(F.col("delay_category") == name).alias(name) for name in ("severe", "moderate", "minor")]
    return staging.groupBy("stop_id", "route_id", utc_hour("ingested_at").alias("hour_of_day")).agg(
        F.count("*").alias("stops"), count_where(F.col("is_delayed")).alias("delayed"),
        F.sum(hundredths("delay_minutes")).alias("minutes"), F.count("delay_minutes").alias("timed"), *categories,
        F.max("delay_minutes").alias("longest"))


def marts_from_totals(totals: DataFrame, trips: DataFrame, rules: DelayRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The four marts, equal to those built from the staging rows behind ``totals``; ``trips`` holds their trip ids."""
    rows, mean = F.coalesce(F.sum("stops"), F.lit(0)), ratio_round2(F.sum("minutes"), F.sum("timed"))
    delayed, severe = F.sum("delayed"), F.sum("severe")
    rate = rounded_pct(delayed, rows)
    routes = totals.groupBy("route_id").agg(
        rows.alias("total_stops"), delayed.alias("delayed_stops"), mean.alias("avg_delay_minutes"),
        F.max("longest").alias("max_delay_minutes"), rate.alias("delay_rate_pct"), severe.alias("severe_count"),
        F.sum("moderate").alias("moderate_count"), F.sum("minor").alias("minor_count"))
    hours = totals.groupBy("hour_of_day").agg(
        rows.alias("total_stops"), delayed.alias("delayed_stops"), mean.alias("avg_delay_minutes"), rate.alias("delay_rate_pct"))
    stops = totals.groupBy("stop_id", "route_id").agg(
        rows.alias("total_observations"), mean.alias("avg_delay_minutes"), F.max("longest").alias("max_delay_minutes"),
        severe.alias("severe_count"), rounded_pct(severe, rows).alias("severe_rate_pct"),
    ).where(F.col("total_observations") >= rules.min_support)
    network = totals.agg(
        rows.alias("total_records"), F.count_distinct("route_id").alias("total_routes"), F.count_distinct("stop_id").alias("total_stops"),
        mean.alias("overall_avg_delay_minutes"), delayed.alias("total_delayed"), severe.alias("total_severe"),
        F.sum("moderate").alias("total_moderate"), F.sum("minor").alias("total_minor"), rate.alias("overall_delay_rate_pct"))
    # One row on either side.
    summary = network.crossJoin(trips.agg(F.count_distinct("trip_id").alias("total_trips")))
    return {
        "mart_delay_by_route": routes,
        "mart_delay_by_hour": hours,
        "mart_worst_stops": stops.orderBy(F.desc("avg_delay_minutes"), "stop_id", "route_id").limit(rules.top_k),
        "mart_delay_summary": summary.select(
            "total_records", "total_trips", *[name for name in network.columns if name != "total_records"]),
    }


def _stored_parts(spark: SparkSession, folders: list[str]) -> tuple[DataFrame, DataFrame]:
    totals, trips = (spark.read.parquet(*[f"{folder}/{part}" for folder in folders]) for part in ("totals", "trips"))
    return totals, trips


def _instant(day: _dt.date) -> Column:
    """Midnight UTC of ``day``, as a literal that a scan can filter by."""
    return F.timestamp_seconds(F.lit((day - _dt.date(1970, 1, 1)).days * 86_400))


def refresh_week(messages: DataFrame, monday: _dt.date, home: str) -> dict[str, DataFrame]:
    """Add the week that begins on ``monday`` to the tables in ``home`` and bring the four stored marts up to date.

    Of ``messages``, only those sent in that week are read.  A week that
    ``home`` holds already is left as it is.
    """
    spark = messages.sparkSession
    weeks, week = f"{home}/weeks", monday.isoformat()
    earlier = folder_names(spark, weeks)
    if week not in earlier:
        new = messages.where((F.col("timestamp") >= _instant(monday)) & (F.col("timestamp") < _instant(monday + _dt.timedelta(7))))

        def write(path: str) -> None:
            silver_layer(bronze_layer(new)).write.parquet(f"{path}/silver")
            silver = read_files(spark, f"{path}/silver", SILVER_SCHEMA)
            staging = staging_from_silver(silver)
            delay_totals(staging).write.parquet(f"{path}/totals")
            staging.select("trip_id").distinct().write.parquet(f"{path}/trips")
            summary = marts_from_totals(*_stored_parts(spark, [path, *(f"{weeks}/{name}" for name in earlier)]))["mart_delay_summary"]
            summary.select(
                F.lit(monday).alias("week_start"), F.lit(new.count()).cast("long").alias("bronze_rows"),
                F.lit(silver.count()).cast("long").alias("silver_rows"), *LOGGED).write.parquet(f"{path}/log")

        publish_folder(spark, weeks, week, write)
    built = marts_from_totals(*_stored_parts(spark, [f"{weeks}/{name}" for name in folder_names(spark, weeks)]))
    return {name: publish_table(mart, name) for name, mart in built.items()}


def read_weeks(spark: SparkSession, home: str, part: str) -> DataFrame:
    """One of the tables that grow by week: ``silver`` or ``log``."""
    return spark.read.parquet(*[f"{home}/weeks/{week}/{part}" for week in folder_names(spark, f"{home}/weeks")])


def incremental_marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run every week in which messages were sent, in order; returns the log of the runs."""
    messages, home = read_topic(spark, root), new_run_dir(spark, "incremental_marts_refresh")
    monday = F.trunc(utc_date(utc_wall_clock("timestamp")), "week")
    for row in messages.select(monday.alias("monday")).distinct().orderBy("monday").collect():
        refresh_week(messages, row.monday, home)
    return read_weeks(spark, home, "log")
