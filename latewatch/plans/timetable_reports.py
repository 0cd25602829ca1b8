"""Reports that set the feed's delays against the timetable's trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import count_where, rounded_pct
from latewatch.functions.measures import hundredths, ratio_round2
from latewatch.operators.layers import staging_from_warehouse
from latewatch.plans.topic_jobs import bronze_from_topic
from latewatch.sources.tables import read_scheduled_trips, read_warehouse_copy


def direction_delay(staging: DataFrame, trips: DataFrame) -> DataFrame:
    """Delay measures per route and direction of travel.

    The direction is that of the timetable's trip of the same id, NULL if
    there is none.  Delays are added up per trip first, so the join sees each
    trip once and a busy route stays small.
    """
    per_trip = staging.groupBy("trip_id", "route_id").agg(
        F.count("*").alias("stops"), count_where(F.col("is_delayed")).alias("delayed"),
        F.sum(hundredths("delay_minutes")).alias("minutes"), F.count("delay_minutes").alias("timed"))
    total = F.sum("stops")
    return per_trip.join(trips.select("trip_id", "direction_id"), "trip_id", "left").groupBy("route_id", "direction_id").agg(
        total.alias("total_stops"), F.sum("delayed").alias("delayed_stops"),
        ratio_round2(F.sum("minutes"), F.sum("timed")).alias("avg_delay_minutes"),
        rounded_pct(F.sum("delayed"), total).alias("delay_rate_pct"))


def route_direction_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay per route and direction, since a line often runs late one way only."""
    return direction_delay(staging_from_warehouse(read_warehouse_copy(spark, root)), read_scheduled_trips(spark, root))


def unreported_trips(trips: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per route, how many of the timetable's ``trips`` no message in ``bronze`` mentions.

    Only the messages' distinct trip ids are shuffled.
    """
    reported = bronze.select("trip_id").distinct().withColumn("reported", F.lit(True))
    missing = F.col("reported").isNull()
    return trips.join(reported, "trip_id", "left").groupBy("route_id").agg(
        F.count("*").alias("scheduled_trips"), count_where(missing).alias("unreported_trips"),
        rounded_pct(count_where(missing), F.count("*")).alias("unreported_pct"),
        F.count_distinct(F.when(missing, F.col("service_date"))).alias("days_affected"))


def unreported_trips_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose scheduled trips never show up in the feed: missing services that delay reports can't see."""
    return unreported_trips(read_scheduled_trips(spark, root), bronze_from_topic(spark, root))
