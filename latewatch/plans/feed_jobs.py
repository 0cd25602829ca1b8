"""Feed jobs: scan and decode landed feed files, flatten snapshots, publish to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.operators.feed_flatten import flatten_entities, flatten_snapshots, observation_messages
from latewatch.sources.feed import decode_feed, with_fetch_time
from latewatch.sources.storage import new_run_dir
from latewatch.sources.tables import read_feed_files, read_snapshots
from latewatch.sources.topic import publish_messages, read_published

OBSERVATION_COLUMNS = ["path", "trip_id", "route_id", "stop_id", "stop_sequence", "delay_seconds", "fetched_at"]


def feed_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed files as raw bytes with their fetch time."""
    return with_fetch_time(read_feed_files(spark, root))


def feed_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file decoded into its entities, or an error text when it does not parse."""
    return decode_feed(read_feed_files(spark, root))


def file_observations(files: DataFrame) -> DataFrame:
    """Landed files to observations: decode, skip files that do not parse, flatten with defaults.

    ``fetched_at`` (from the file name) is carried through the decoder, so
    no join is needed to put it back on the rows.
    """
    timed = with_fetch_time(files)
    decoded = decode_feed(timed, carry=("fetched_at",)).where(F.col("entity").isNotNull())
    flat = flatten_entities(decoded, keep=["path", "fetched_at"])
    return flat.select(*OBSERVATION_COLUMNS)


def feed_files_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Producer job: decode landed files, flatten, publish one JSON message per observation.

    Files are decoded once: the observations are stored, then published
    from the stored copy.  Returns the observations that were published.
    """
    run = new_run_dir(spark, "feed_files_to_topic")
    file_observations(read_feed_files(spark, root)).write.parquet(f"{run}/observations")
    observations = spark.read.parquet(f"{run}/observations")
    publish_messages(observation_messages(observations, poll_time="fetched_at"), f"{run}/topic")
    return observations


def feed_flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    """Decoded snapshots flattened to one observation per stop update."""
    return flatten_snapshots(read_snapshots(spark, root))


def snapshot_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every snapshot observation as an unkeyed JSON message; return the topic read back."""
    run = new_run_dir(spark, "snapshot_topic_publish")
    messages = observation_messages(flatten_snapshots(read_snapshots(spark, root)))
    publish_messages(messages, f"{run}/topic")
    return read_published(spark, f"{run}/topic").select("value", "timestamp")


def entity_counts(entity: str = "entity") -> list:
    """Per-snapshot counts over its entity array, computed with higher-order functions."""
    ents = F.col(entity)
    tus = F.filter(ents, lambda e: e["trip_update"].isNotNull())
    stops = F.flatten(F.transform(tus, lambda e: F.coalesce(e["trip_update"]["stop_time_update"], F.array())))
    return [ents, tus, stops]


def payload_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: whether it decodes, and its entity, trip-update and stop-update counts."""
    files = read_feed_files(spark, root)
    decoded = decode_feed(files, carry=("length",))
    ents, tus, stops = entity_counts()
    ok = F.col("entity").isNotNull()
    return decoded.select(
        "path",
        "length",
        ok.alias("decodes"),
        F.when(ok, F.size(ents)).cast("long").alias("entities"),
        F.when(ok, F.size(tus)).cast("long").alias("trip_updates"),
        F.when(ok, F.size(stops)).cast("long").alias("stop_updates"),
    )


def snapshot_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: entities, trip updates, stop updates and the defaults the flattener applies."""
    snaps = read_snapshots(spark, root)
    ents = F.col("entity")
    tus = F.filter(ents, lambda e: e["trip_update"].isNotNull())
    empty = F.filter(tus, lambda e: F.coalesce(F.size(e["trip_update"]["stop_time_update"]), F.lit(0)) <= 0)
    # each stop update paired with its trip's ids
    pairs = F.flatten(
        F.transform(
            tus,
            lambda e: F.transform(
                F.coalesce(e["trip_update"]["stop_time_update"], F.array()),
                lambda s: F.struct(
                    (s["arrival"].isNull() | s["arrival"]["delay"].isNull()).alias("no_delay"),
                    (
                        e["trip_update"]["trip"]["trip_id"].isNull()
                        | e["trip_update"]["trip"]["route_id"].isNull()
                        | s["stop_id"].isNull()
                    ).alias("no_id"),
                ),
            ),
        )
    )
    return snaps.select(
        "source_file",
        "fetched_at",
        F.size(ents).cast("long").alias("entities"),
        F.size(tus).cast("long").alias("trip_updates"),
        F.size(pairs).cast("long").alias("stop_updates"),
        F.size(empty).cast("long").alias("empty_trip_updates"),
        F.size(F.filter(pairs, lambda p: p["no_delay"])).cast("long").alias("missing_delay"),
        F.size(F.filter(pairs, lambda p: p["no_id"])).cast("long").alias("missing_ids"),
    )


def staleness(snapshots: DataFrame) -> DataFrame:
    """``(source_file, fetched_at, stale)``: does a snapshot repeat its predecessor unchanged?

    A collector is the file's folder.  Predecessors are found on small key
    rows only (name, time and a 64-bit content hash), with the ordering
    window split by UTC day; the first snapshot of a day looks back to the
    last snapshot of the collector's previous day through one summary row
    per day.  Hash matches are then confirmed by comparing the full entity
    arrays, so the answer is exact.
    """
    keyed = snapshots.select(
        "source_file",
        "fetched_at",
        F.regexp_extract("source_file", r"^(.*/)", 1).alias("_collector"),
        F.xxhash64("entity").alias("_h"),
    ).withColumn("_day", F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)))
    order = ["fetched_at", "source_file"]
    w = Window.partitionBy("_collector", "_day").orderBy(*order)
    within = keyed.withColumn("_prev", F.lag(F.struct("source_file", "_h")).over(w))
    last_of_day = keyed.groupBy("_collector", "_day").agg(F.max(F.struct(*order, "_h")).alias("_last"))
    wd = Window.partitionBy("_collector").orderBy("_day")
    carry = last_of_day.withColumn("_carry", F.lag(F.struct(F.col("_last.source_file").alias("source_file"), F.col("_last._h").alias("_h"))).over(wd))
    carry = carry.select("_collector", "_day", "_carry")
    firsts = within.where(F.col("_prev").isNull()).drop("_prev").join(carry, on=["_collector", "_day"], how="left")
    firsts = firsts.withColumnRenamed("_carry", "_prev")
    linked = within.where(F.col("_prev").isNotNull()).unionByName(firsts)
    candidates = linked.where(F.col("_prev._h") == F.col("_h")).select(
        "source_file", F.col("_prev.source_file").alias("_prev_file")
    )
    full = snapshots.select("source_file", "entity")
    confirmed = (
        candidates.join(full, on="source_file")
        .join(full.select(F.col("source_file").alias("_prev_file"), F.col("entity").alias("_prev_entity")), on="_prev_file")
        .where(F.col("entity").eqNullSafe(F.col("_prev_entity")))
        .select("source_file", F.lit(True).alias("_stale"))
    )
    return linked.join(confirmed, on="source_file", how="left").select(
        "source_file", "fetched_at", F.coalesce("_stale", F.lit(False)).alias("stale")
    )


def snapshot_staleness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flag polls that repeat the previous poll of the same collector unchanged."""
    return staleness(read_snapshots(spark, root))


# Reference SQL (DuckDB) over the landed tables.
FEED_SNAPSHOT_SCAN_SQL = r"""
SELECT path,
       coalesce(try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\d{8}T\d{6}Z', 0), '%Y%m%dT%H%M%SZ'),
                CAST(timezone('UTC', modificationTime) AS TIMESTAMP)) AS fetched_at,
       length, content
FROM feed_payloads
"""

FLATTEN_SQL = """
SELECT source_file, coalesce(trip_id, '') AS trip_id, coalesce(route_id, '') AS route_id,
       coalesce(s.stop_id, '') AS stop_id, CAST(coalesce(s.stop_sequence, 0) AS INTEGER) AS stop_sequence,
       CAST(coalesce(s.arrival.delay, 0) AS INTEGER) AS delay_seconds, fetched_at AS ingested_at
FROM (
  SELECT source_file, fetched_at, e.trip_update.trip.trip_id AS trip_id, e.trip_update.trip.route_id AS route_id,
         unnest(e.trip_update.stop_time_update) AS s
  FROM (SELECT source_file, fetched_at, unnest(entity) AS e FROM feed_snapshots) x
  WHERE e.trip_update IS NOT NULL
) y
"""

SNAPSHOT_HEALTH_SQL = """
SELECT source_file, fetched_at, CAST(len(entity) AS BIGINT) AS entities,
       CAST(len(tus) AS BIGINT) AS trip_updates, CAST(len(stops) AS BIGINT) AS stop_updates,
       CAST(len(list_filter(tus, lambda t: coalesce(len(t.trip_update.stop_time_update), 0) = 0)) AS BIGINT) AS empty_trip_updates,
       CAST(len(list_filter(stops, lambda s: s.no_delay)) AS BIGINT) AS missing_delay,
       CAST(len(list_filter(stops, lambda s: s.no_id)) AS BIGINT) AS missing_ids
FROM (
  SELECT *, flatten(list_transform(tus, lambda t: list_transform(coalesce(t.trip_update.stop_time_update, []),
              lambda s: struct_pack(no_delay := s.arrival IS NULL OR s.arrival.delay IS NULL,
                               no_id := t.trip_update.trip.trip_id IS NULL OR t.trip_update.trip.route_id IS NULL
                                        OR s.stop_id IS NULL)))) AS stops
  FROM (SELECT *, list_filter(entity, lambda e: e.trip_update IS NOT NULL) AS tus FROM feed_snapshots) a
) b
"""

STALENESS_SQL = """
SELECT source_file, fetched_at, coalesce(prev IS NOT DISTINCT FROM entity AND has_prev, false) AS stale FROM (
  SELECT source_file, fetched_at, entity,
         lag(entity) OVER w AS prev, lag(source_file) OVER w IS NOT NULL AS has_prev
  FROM feed_snapshots
  WINDOW w AS (PARTITION BY regexp_extract(source_file, '^(.*/)', 1) ORDER BY fetched_at, source_file)
) s
"""
