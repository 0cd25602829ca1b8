"""Streaming jobs over the topic and the feed landing folder.

Each job builds its streaming plan with the same layer functions as the
batch jobs and starts it with a checkpoint.  The ``(spark, root)`` entry
points run a job with an available-now trigger over everything landed in
``root`` and return the sink's table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewatch.functions import count_where, rounded_mean, rounded_pct, utc_date, utc_hour
from latewatch.operators.feed_flatten import observation_messages
from latewatch.operators.layers import bronze_layer, micro_batch_time, silver_layer, staging_from_silver
from latewatch.plans.feed_jobs import OBSERVATION_COLUMNS, file_observations
from latewatch.plans.topic_audits import quarantine
from latewatch.plans.marts import hour_delay_sql
from latewatch.plans.sql_text import BRONZE, SILVER_NO_RUN_TIME, STAGING_FROM_SILVER, count_if, mean2
from latewatch.schemas import BRONZE_SCHEMA, FEED_FILE_SCHEMA, PAYLOAD_FIELDS, SILVER_SCHEMA, TOPIC_SCHEMA
from latewatch.settings import DEFAULT_RULES, DelayRules
from latewatch.sources.storage import new_run_dir, read_files
from latewatch.sources.tables import FEED_FILE_TABLE, TOPIC_TABLE, stream_table
from latewatch.streaming import sinks

POSITION = ["topic", "partition", "offset"]


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, TOPIC_TABLE, TOPIC_SCHEMA)


def _silver_stream(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return silver_layer(bronze_layer(messages), DEFAULT_RULES, micro_batch_time(), carry=carry)


def _run_changelog(spark, job, plan, keys, schema, run_dir=None) -> DataFrame:
    """Run an update-mode aggregation over everything landed and read its table back.

    ``run_dir`` reuses an earlier run's table and checkpoint, so the job
    resumes where it stopped instead of starting over.
    """
    run = run_dir or new_run_dir(spark, job)
    q = sinks.start(
        plan, writer=sinks.changelog_writer(f"{run}/table"), checkpoint=f"{run}/checkpoint",
        output_mode="update", available_now=True,
    )
    sinks.run_to_end(q)
    return sinks.read_changelog(spark, f"{run}/table", keys, schema)


# Bronze and Silver -------------------------------------------------------------

def start_bronze_stream(messages: DataFrame, bronze_path: str, checkpoint: str, **trigger):
    """Append every message, parsed and categorised, to the Bronze table (append-only)."""
    return sinks.start(bronze_layer(messages), path=bronze_path, checkpoint=checkpoint, **trigger)


def topic_to_bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole landed topic into Bronze; return Bronze as read back."""
    run = new_run_dir(spark, "topic_to_bronze_stream")
    sinks.run_to_end(start_bronze_stream(_topic_stream(spark, root), f"{run}/bronze", f"{run}/checkpoint", available_now=True))
    return read_files(spark, f"{run}/bronze", BRONZE_SCHEMA)


def bronze_and_quarantine_writer(bronze_path: str, quarantine_path: str):
    """``foreachBatch`` function: every message to Bronze, unusable ones also to quarantine.

    Each write reads the batch from its source: held between the writes, the
    messages would take many times their size in storage.  Each output goes to
    the batch's own folder, so a replayed batch overwrites its files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        bronze_layer(batch).write.mode("overwrite").parquet(f"{bronze_path}/_batch={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_path}/_batch={batch_id}")

    return write


QUARANTINE = T.StructType([f for f in TOPIC_SCHEMA.fields if f.name in (*POSITION, "timestamp", "value")])


def malformed_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into Bronze and set unusable messages aside; return the quarantine table."""
    run = new_run_dir(spark, "malformed_message_quarantine")
    q = sinks.start(
        _topic_stream(spark, root), writer=bronze_and_quarantine_writer(f"{run}/bronze", f"{run}/quarantine"),
        checkpoint=f"{run}/checkpoint", available_now=True,
    )
    sinks.run_to_end(q)
    return spark.read.schema(QUARANTINE).parquet(f"{run}/quarantine").select(*POSITION, "timestamp", "value")


def start_silver_stream(messages: DataFrame, silver_path: str, checkpoint: str, **trigger):
    """Clean messages into Silver continuously, partitioned by category."""
    return sinks.start(_silver_stream(messages), path=silver_path, checkpoint=checkpoint, partition_by=["delay_category"], **trigger)


def stream_silver_append(spark: SparkSession, root: str) -> DataFrame:
    """Silver appended micro-batch by micro-batch; return Silver as read back."""
    run = new_run_dir(spark, "stream_silver_append")
    sinks.run_to_end(start_silver_stream(_topic_stream(spark, root), f"{run}/silver", f"{run}/checkpoint", available_now=True))
    return read_files(spark, f"{run}/silver", SILVER_SCHEMA)


# Running aggregates --------------------------------------------------------------

CATEGORY_COUNTS = T.StructType([T.StructField("delay_category", T.StringType()), T.StructField("rows", T.LongType())])


def category_counts(messages: DataFrame) -> DataFrame:
    """Bronze messages per category, updated every micro-batch."""
    return bronze_layer(messages).groupBy("delay_category").agg(F.count(F.lit(1)).alias("rows"))


def stream_category_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running Bronze message count per category, state kept in the checkpoint."""
    return _run_changelog(spark, "stream_category_running_counts", category_counts(_topic_stream(spark, root)), ["delay_category"], CATEGORY_COUNTS)


ROUTE_WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("observations", T.LongType()),
        T.StructField("delayed_stops", T.LongType()),
        T.StructField("avg_delay_minutes", T.DoubleType()),
    ]
)


def route_window_delay(messages: DataFrame, minutes: int = 15, allowed_lateness: str | None = None) -> DataFrame:
    """Silver rows per 15-minute message-time window (epoch-aligned) and route.

    By default there is no watermark, so a row however late still updates
    its window; state holds one entry per (window, route), which grows with
    time, not with rows.  With ``allowed_lateness`` (e.g. ``"2 hours"``) a
    watermark bounds the state: a window is final once the watermark passes
    its end, and rows arriving later than that are not counted.
    """
    rows = _silver_stream(messages, carry=("kafka_timestamp",))
    if allowed_lateness:
        rows = rows.withWatermark("kafka_timestamp", allowed_lateness)
    agg = rows.groupBy(F.window("kafka_timestamp", f"{minutes} minutes").alias("w"), "route_id").agg(
        F.count(F.lit(1)).alias("observations"),
        count_where(F.col("is_delayed")).alias("delayed_stops"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "route_id", "observations", "delayed_stops", "avg_delay_minutes",
    )


def start_route_windows(
    messages: DataFrame, table_path: str, checkpoint: str, *, allowed_lateness: str | None = None, **trigger
):
    """Run the window report: an updated changelog table, or finished windows only.

    Without ``allowed_lateness`` every micro-batch writes its updated
    windows (read with :func:`read_route_windows`); with it, finished
    windows are appended once to a plain table and their state is dropped.
    """
    plan = route_window_delay(messages, allowed_lateness=allowed_lateness)
    if allowed_lateness:
        return sinks.start(plan, path=table_path, checkpoint=checkpoint, output_mode="append", **trigger)
    return sinks.start(plan, writer=sinks.changelog_writer(table_path), checkpoint=checkpoint, output_mode="update", **trigger)


def read_route_windows(spark: SparkSession, table_path: str, *, finished_only: bool = False) -> DataFrame:
    """The window table: latest value per window, or the appended finished windows."""
    if finished_only:
        return spark.read.schema(ROUTE_WINDOWS).parquet(table_path)
    return sinks.read_changelog(spark, table_path, ["window_start", "window_end", "route_id"], ROUTE_WINDOWS)


def stream_route_window_delay(spark: SparkSession, root: str) -> DataFrame:
    """Windowed route delay over the whole landed topic, every late row counted."""
    run = new_run_dir(spark, "stream_route_window_delay")
    q = start_route_windows(_topic_stream(spark, root), f"{run}/table", f"{run}/checkpoint", available_now=True)
    sinks.run_to_end(q)
    return read_route_windows(spark, f"{run}/table")


HOURLY = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("total_stops", T.LongType()),
        T.StructField("delayed_stops", T.LongType()),
        T.StructField("avg_delay_minutes", T.DoubleType()),
        T.StructField("delay_rate_pct", T.DoubleType()),
    ]
)


def hourly_delay_rate(messages: DataFrame) -> DataFrame:
    """The hour-of-day report over streamed staging rows."""
    staged = staging_from_silver(_silver_stream(messages))
    rows = F.count(F.lit(1))
    return staged.groupBy(utc_hour("ingested_at").alias("hour_of_day")).agg(
        rows.alias("total_stops"),
        count_where(F.col("is_delayed")).alias("delayed_stops"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        rounded_pct(count_where(F.col("is_delayed")), F.count(F.lit(1))).alias("delay_rate_pct"),
    )


def stream_hourly_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day report kept current from the stream; the full result is rewritten each batch."""
    run = new_run_dir(spark, "stream_hourly_delay_rate")
    q = sinks.start(
        hourly_delay_rate(_topic_stream(spark, root)), writer=sinks.overwrite_writer(f"{run}/table"),
        checkpoint=f"{run}/checkpoint", output_mode="complete", available_now=True,
    )
    sinks.run_to_end(q)
    return spark.read.schema(HOURLY).parquet(f"{run}/table").orderBy(F.asc_nulls_last("hour_of_day"))


# Deduplication ---------------------------------------------------------------------

def message_dedup(messages: DataFrame) -> DataFrame:
    """Each topic position once; state keyed by position lives in the checkpoint."""
    return messages.dropDuplicates(POSITION).select(*POSITION, "timestamp", "value")


def stream_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each landed topic position once, appended to a table as the topic streams."""
    run = new_run_dir(spark, "stream_message_dedup")
    q = sinks.start(message_dedup(_topic_stream(spark, root)), path=f"{run}/table", checkpoint=f"{run}/checkpoint", available_now=True)
    sinks.run_to_end(q)
    schema = T.StructType([f for f in TOPIC_SCHEMA.fields if f.name in (*POSITION, "timestamp", "value")])
    return read_files(spark, f"{run}/table", schema).select(*POSITION, "timestamp", "value")


OBS_DEDUP = T.StructType(
    [f for f in BRONZE_SCHEMA.fields if f.name in PAYLOAD_FIELDS]
    + [T.StructField("first_kafka_timestamp", T.TimestampType()), T.StructField("copies", T.LongType())]
)


def observation_dedup(messages: DataFrame) -> DataFrame:
    """One row per identical payload (NULL equal to NULL): earliest message time and copies."""
    b = bronze_layer(messages).where(F.col("ingested_at").isNotNull())
    return b.groupBy(*PAYLOAD_FIELDS).agg(
        F.min("kafka_timestamp").alias("first_kafka_timestamp"), F.count(F.lit(1)).alias("copies")
    )


def stream_observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload content with its earliest message time and copies."""
    return _run_changelog(spark, "stream_observation_dedup", observation_dedup(_topic_stream(spark, root)), PAYLOAD_FIELDS, OBS_DEDUP)


# Stop visits -------------------------------------------------------------------------

VISIT = ["trip_id", "route_id", "stop_id", "poll_date"]

VISIT_LATEST = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("poll_date", T.DateType()),
        T.StructField("observations", T.LongType()),
        T.StructField("latest_ingested_at", T.TimestampNTZType()),
        T.StructField("latest_delay_seconds", T.IntegerType()),
        T.StructField("delay_category", T.StringType()),
    ]
)


def _visits(messages: DataFrame) -> DataFrame:
    s = _silver_stream(messages).where(F.col("ingested_at").isNotNull())
    return s.withColumn("poll_date", utc_date("ingested_at"))


def visit_latest(messages: DataFrame) -> DataFrame:
    """Per stop visit: observations and the latest report (latest time, then largest delay).

    ``max(struct(time, delay, category))`` does not depend on arrival order
    or batch boundaries, so merging batch after batch gives the same table.
    """
    v = _visits(messages)
    agg = v.groupBy(*VISIT).agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(F.struct("ingested_at", "delay_seconds", "delay_category")).alias("_l"),
    )
    return agg.select(
        *VISIT, "observations",
        F.col("_l.ingested_at").alias("latest_ingested_at"),
        F.col("_l.delay_seconds").alias("latest_delay_seconds"),
        F.col("_l.delay_category").alias("delay_category"),
    )


def stop_visit_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stop-visit table with each visit's latest report, merged batch by batch."""
    return _run_changelog(spark, "stop_visit_latest_upsert", visit_latest(_topic_stream(spark, root)), VISIT, VISIT_LATEST)


ALERTS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("poll_date", T.DateType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("max_delay_seconds", T.IntegerType()),
        T.StructField("severe_observations", T.LongType()),
    ]
)


def severe_alerts(messages: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """One alert per stop visit reported more than 15 minutes late."""
    v = _visits(messages).where(F.col("delay_seconds") > rules.moderate_max)
    return v.groupBy(*VISIT).agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.count(F.lit(1)).alias("severe_observations"),
    )


def stream_severe_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert row per stop visit reported more than fifteen minutes late."""
    return _run_changelog(spark, "stream_severe_delay_alerts", severe_alerts(_topic_stream(spark, root)), VISIT, ALERTS)


# Feed files to the topic ---------------------------------------------------------------

OBSERVATIONS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def feed_publisher(observations_path: str, topic_path: str):
    """``foreachBatch`` function: keep the batch's observations and publish them as messages.

    The messages are made from the observations as written, so files are
    decoded once.  Both writes go to the batch's own folder, so a replayed
    batch rewrites rather than repeats them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        written = f"{observations_path}/_batch={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        messages = observation_messages(read_files(batch.sparkSession, written, batch.schema), poll_time="fetched_at")
        messages.select("key", "value", "timestamp").write.mode("overwrite").parquet(f"{topic_path}/_batch={batch_id}")

    return write


def start_feed_stream(files: DataFrame, observations_path: str, topic_path: str, checkpoint: str, **trigger):
    """Stream landed feed files to topic messages; each file is processed once."""
    return sinks.start(file_observations(files), writer=feed_publisher(observations_path, topic_path), checkpoint=checkpoint, **trigger)


def feed_files_stream_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed feed files into topic messages; return the published observations."""
    run = new_run_dir(spark, "feed_files_stream_to_topic")
    files = stream_table(spark, root, FEED_FILE_TABLE, FEED_FILE_SCHEMA)
    sinks.run_to_end(start_feed_stream(files, f"{run}/observations", f"{run}/topic", f"{run}/checkpoint", available_now=True))
    return spark.read.schema(OBSERVATIONS).parquet(f"{run}/observations").select(*OBSERVATION_COLUMNS)


# Reference SQL (DuckDB) over the landed tables: the final result of each stream.
BRONZE_STREAM_SQL = f"SELECT trip_id, route_id, stop_id, stop_sequence, delay_seconds, ingested_at, kafka_timestamp, delay_category FROM ({BRONZE}) b"

MESSAGE_DEDUP_SQL = 'SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages'

OBSERVATION_DEDUP_SQL = f"""
SELECT trip_id, route_id, stop_id, stop_sequence, delay_seconds, ingested_at,
       min(kafka_timestamp) AS first_kafka_timestamp, count(*) AS copies
FROM ({BRONZE}) b WHERE ingested_at IS NOT NULL GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = f"SELECT delay_category, count(*) AS rows FROM ({BRONZE}) b GROUP BY 1"

ROUTE_WINDOW_SQL = f"""
SELECT to_timestamp(w / 1e6) AS window_start, to_timestamp((w + 900000000) / 1e6) AS window_end, route_id,
       count(*) AS observations, {count_if('is_delayed')} AS delayed_stops, {mean2('delay_minutes')} AS avg_delay_minutes
FROM (SELECT *, epoch_us(kafka_timestamp) - (epoch_us(kafka_timestamp) % 900000000) AS w FROM ({SILVER_NO_RUN_TIME}) s) x
GROUP BY w, route_id
"""

HOURLY_RATE_SQL = hour_delay_sql(STAGING_FROM_SILVER)

_VISITS = f"SELECT *, CAST(ingested_at AS DATE) AS poll_date FROM ({SILVER_NO_RUN_TIME}) s WHERE ingested_at IS NOT NULL"

VISIT_LATEST_SQL = f"""
SELECT trip_id, route_id, stop_id, poll_date, observations, l.t AS latest_ingested_at, l.d AS latest_delay_seconds,
       l.c AS delay_category
FROM (
  SELECT trip_id, route_id, stop_id, poll_date, count(*) AS observations,
         max(struct_pack(t := ingested_at, d := delay_seconds, c := delay_category)) AS l
  FROM ({_VISITS}) v GROUP BY 1, 2, 3, 4
) g
"""

SEVERE_ALERTS_SQL = f"""
SELECT trip_id, route_id, stop_id, poll_date, min(ingested_at) AS first_seen, max(delay_seconds) AS max_delay_seconds,
       count(*) AS severe_observations
FROM ({_VISITS}) v WHERE delay_seconds > 900 GROUP BY 1, 2, 3, 4
"""
