"""Flatten decoded feed snapshots into one observation per stop update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions import iso_text, utc_wall_clock


def observations_of(entities: Column | str) -> Column:
    """The observations in a feed's entities, as an array in feed order; rules as in :func:`flatten_entities`."""
    reporting = F.filter(entities, lambda entity: entity["trip_update"]["stop_time_update"].isNotNull())

    def of_trip(entity: Column) -> Column:
        trip = entity["trip_update"]["trip"]
        return F.transform(entity["trip_update"]["stop_time_update"], lambda stop: F.struct(
            F.coalesce(trip["trip_id"], F.lit("")).alias("trip_id"),
            F.coalesce(trip["route_id"], F.lit("")).alias("route_id"),
            F.coalesce(stop["stop_id"], F.lit("")).alias("stop_id"),
            F.coalesce(stop["stop_sequence"], F.lit(0)).cast("int").alias("stop_sequence"),
            F.coalesce(stop["arrival"]["delay"], F.lit(0)).cast("int").alias("delay_seconds")))

    return F.flatten(F.transform(reporting, of_trip))


def flatten_entities(snapshots: DataFrame, *, keep: list[str]) -> DataFrame:
    """One row per stop-time update of each entity that carries a trip update.

    Entities without a trip update are skipped and a trip update with no
    stops emits nothing (inner explodes).  Unset ids read as '' and an unset
    sequence as 0; the delay is the arrival delay, 0 when the arrival or its
    delay is unset.  Departures are never read.  ``keep`` names snapshot
    columns carried onto every row.
    """
    return snapshots.select(*keep, F.inline(observations_of("entity")))


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decoded snapshots (``source_file, fetched_at, entity``) to observations.

    ``ingested_at`` is the snapshot's fetch time, shared by all its rows.
    """
    flat = flatten_entities(snapshots, keep=["source_file", "fetched_at"])
    return flat.select(
        "source_file", "trip_id", "route_id", "stop_id", "stop_sequence", "delay_seconds",
        F.col("fetched_at").alias("ingested_at"),
    )


def observation_messages(observations: DataFrame, *, poll_time: str = "ingested_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """Observations to unkeyed topic messages: ``(key, value, timestamp)`` and the columns to ``keep``.

    ``value`` is UTF-8 JSON with the six payload keys; ``ingested_at`` is the
    poll time as UTC ISO text with microseconds when non-zero.  ``timestamp``
    is the poll time.  ``poll_time`` may be an instant or a UTC wall-clock
    (TIMESTAMP_NTZ) column.
    """
    dtype = dict(observations.dtypes)[poll_time]
    wall = F.col(poll_time) if dtype == "timestamp_ntz" else utc_wall_clock(poll_time)
    instant = F.col(poll_time) if dtype != "timestamp_ntz" else F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(poll_time))
    )
    payload = F.struct(
        "trip_id", "route_id", "stop_id", "stop_sequence", "delay_seconds", iso_text(wall).alias("ingested_at")
    )
    return observations.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(payload).cast("binary").alias("value"),
        instant.alias("timestamp"),
        *keep,
    )
