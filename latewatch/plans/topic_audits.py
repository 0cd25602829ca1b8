"""Audits of the landed topic: landing integrity, payload hygiene and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.functions import count_where, epoch_micros, normalize_route, parse_iso_time, utc_date
from latewatch.operators.layers import parse_messages
from latewatch.operators.percentiles import exact_percentiles
from latewatch.schemas import PAYLOAD_FIELDS
from latewatch.settings import DEFAULT_RULES
from latewatch.sources.storage import new_run_dir, publish_table
from latewatch.sources.tables import read_topic
from latewatch.plans.sql_text import BRONZE, BRONZE_FROM_TOPIC, SILVER_NO_RUN_TIME
from latewatch.plans.topic_jobs import bronze_from_topic, silver_from_topic

POSITION = ["topic", "partition", "offset"]

# Offsets are grouped into blocks of this many for gap finding, so that no
# window partition holds more than one block of a topic partition.
OFFSET_BLOCK = 1 << 20


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Topic positions landed more than once, with the number of rows at each."""
    topic = read_topic(spark, root)
    return topic.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def offset_gaps(topic: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Holes between consecutive distinct offsets of each topic partition.

    Offsets are ordered within fixed-size blocks of a partition (a window
    per block, never per whole partition); the hole between the last offset
    of one non-empty block and the first of the next is found from one
    summary row per block.  Repeated positions need no deduplication pass: a
    repeat follows its twin with no hole between them.
    """
    positions = topic.select("topic", "partition", "offset").where(F.col("offset").isNotNull())
    blocked = positions.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    w = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    inner = blocked.withColumn("_prev", F.lag("offset").over(w)).where(F.col("offset") > F.col("_prev") + 1)
    inner = inner.select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    ends = blocked.groupBy("topic", "partition", "_blk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("_blk")
    across = ends.withColumn("_prev_hi", F.lag("_hi").over(wb)).where(F.col("_lo") > F.col("_prev_hi") + 1)
    across = across.select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in the landed offset ranges of each topic partition."""
    return offset_gaps(read_topic(spark, root))


def duplicate_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payloads landed more than once: copies, distinct positions and the first message time.

    Payload bytes are only shuffled for candidates: every message is first
    counted by a 64-bit hash and the byte length (a few bytes per row), and
    only messages whose (hash, length) occurs twice or more are grouped by
    their exact bytes.  Counting per (payload, position) first avoids a
    distinct aggregate, and partial aggregation folds replays early.
    """
    topic = read_topic(spark, root).where(F.col("value").isNotNull() & (F.length("value") > 0))
    keyed = topic.withColumn("_h", F.xxhash64("value")).withColumn("_len", F.length("value"))
    repeated = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h", "_len")
    candidates = keyed.join(repeated, on=["_h", "_len"], how="left_semi")
    per_position = candidates.groupBy("value", *POSITION).agg(
        F.count(F.lit(1)).alias("_c"), F.min("timestamp").alias("_t")
    )
    per_value = per_position.groupBy("value").agg(
        F.sum("_c").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("positions"),
        F.min("_t").alias("first_timestamp"),
    )
    return per_value.where(F.col("copies") > 1)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload yields no usable field, with position, time and value unchanged."""
    parsed = parse_messages(messages, *POSITION, "timestamp", "value")
    return parsed.where(F.coalesce(*[F.col(name).cast("string") for name in PAYLOAD_FIELDS]).isNull()).select(*POSITION, "timestamp", "value")


def malformed_message_quarantine_batch(spark: SparkSession, root: str) -> DataFrame:
    """Unusable messages of the whole landed topic, stored as table ``topic_quarantine``."""
    return publish_table(quarantine(read_topic(spark, root)), "topic_quarantine")


def silver_rejects_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows Silver drops, counted by the first rule that drops them."""
    rules = DEFAULT_RULES
    b = bronze_from_topic(spark, root)
    d = F.col("delay_seconds")
    reason = (
        F.when(F.col("trip_id").isNull() | F.col("route_id").isNull() | F.col("stop_id").isNull(), F.lit("null_id"))
        .when(d.isNull(), F.lit("null_delay"))
        .when((d < rules.min_delay) | (d > rules.max_delay), F.lit("out_of_range"))
    )
    return b.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def route_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw spellings and observations per normalised route id."""
    b = bronze_from_topic(spark, root).where(F.col("route_id").isNotNull())
    per_raw = b.groupBy(normalize_route("route_id").alias("_norm"), "route_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_raw.groupBy(F.col("_norm").alias("route_id")).agg(
        F.count(F.lit(1)).alias("raw_spellings"), F.sum("_c").cast("long").alias("observations")
    )


def _lagged(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with a parseable poll time and their topic lag in microseconds."""
    b = bronze_from_topic(spark, root).select("ingested_at", "kafka_timestamp")
    b = b.select(parse_iso_time("ingested_at").alias("ingested_at"), "kafka_timestamp").where(F.col("ingested_at").isNotNull())
    return b.select(
        "ingested_at",
        (F.unix_micros("kafka_timestamp") - epoch_micros("ingested_at")).alias("lag_us"),
    )


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per poll date: messages and exact median, 95th percentile and maximum topic lag.

    The topic is parsed once into a narrow ``(poll_date, lag_us)`` table in
    the shared folder, which both percentile passes then read.  Lags are
    microsecond values, nearly all distinct, so the exact percentile first
    counts one-second buckets and then only the rows of the buckets holding
    the target ranks.
    """
    lagged = _lagged(spark, root).select(utc_date("ingested_at").alias("poll_date"), "lag_us")
    narrow = f"{new_run_dir(spark, 'ingest_lag_percentiles')}/lags"
    lagged.write.parquet(narrow)
    lags = spark.read.parquet(narrow)
    pct = exact_percentiles(
        lags, ["poll_date"], "lag_us", {"p50": 50, "p95": 95}, bucket=F.floor(F.col("lag_us") / F.lit(1_000_000))
    )
    return pct.select(
        "poll_date",
        F.col("n").cast("long").alias("messages"),
        (F.col("p50") / F.lit(1e6)).alias("p50_lag_seconds"),
        (F.col("p95") / F.lit(1e6)).alias("p95_lag_seconds"),
        (F.col("max_value") / F.lit(1e6)).alias("max_lag_seconds"),
    )


def late_message_audit(spark: SparkSession, root: str, late_after_seconds: int = 300) -> DataFrame:
    """Polls with messages landed more than five minutes after the poll."""
    late = _lagged(spark, root).where(F.col("lag_us") > F.lit(late_after_seconds * 1_000_000))
    return late.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("late_messages"), (F.max("lag_us") / F.lit(1e6)).alias("max_lag_seconds")
    )


def poll_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poll time: Silver rows, distinct trips, routes and stops, and zero delays."""
    s = silver_from_topic(spark, root)
    return (
        s.groupBy("ingested_at")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("trip_id").alias("trips"),
            F.count_distinct("route_id").alias("routes"),
            F.count_distinct("stop_id").alias("stops"),
            count_where(F.col("delay_seconds") == 0).alias("zero_delay"),
        )
        .orderBy(F.asc_nulls_first("ingested_at"))
    )


# Reference SQL (DuckDB) over the landed tables.
CHECK_UNIQUE_SQL = """
SELECT topic, "partition", "offset", count(*) AS n FROM topic_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing FROM (
  SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages) d
) g WHERE "offset" > prev + 1
"""

DUPLICATE_PAYLOAD_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT (topic, "partition", "offset")) AS positions,
       min("timestamp") AS first_timestamp
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
"""

MALFORMED_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", value FROM (
  SELECT m.*, b.* EXCLUDE (kafka_timestamp) FROM (SELECT *, row_number() OVER () AS rid FROM topic_messages) m
  JOIN (SELECT *, row_number() OVER () AS rid FROM ({BRONZE_FROM_TOPIC}) x) b USING (rid)
) j WHERE trip_id IS NULL AND route_id IS NULL AND stop_id IS NULL AND stop_sequence IS NULL
      AND delay_seconds IS NULL AND ingested_at IS NULL
"""

SILVER_REJECTS_SQL = f"""
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN trip_id IS NULL OR route_id IS NULL OR stop_id IS NULL THEN 'null_id'
              WHEN delay_seconds IS NULL THEN 'null_delay'
              WHEN delay_seconds < -3600 OR delay_seconds > 7200 THEN 'out_of_range' END AS reason
  FROM ({BRONZE}) b
) r WHERE reason IS NOT NULL GROUP BY reason
"""

ROUTE_SPELLING_SQL = rf"""
SELECT upper(trim(regexp_replace(route_id, '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')) AS route_id,
       count(DISTINCT route_id) AS raw_spellings, count(*) AS observations
FROM ({BRONZE}) b WHERE route_id IS NOT NULL GROUP BY 1
"""

_LAGGED = rf"""
SELECT ts AS ingested_at, epoch_us(kafka_timestamp) - epoch_us(ts) AS lag_us FROM (
  SELECT kafka_timestamp,
         CASE WHEN regexp_full_match(ingested_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast(replace(ingested_at, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM ({BRONZE}) b
) t WHERE ts IS NOT NULL
"""

INGEST_LAG_SQL = f"""
SELECT poll_date, CAST(max(n) AS BIGINT) AS messages,
       min(CASE WHEN cum >= ((50 * n + 99) // 100) THEN lag_us END) / 1e6 AS p50_lag_seconds,
       min(CASE WHEN cum >= ((95 * n + 99) // 100) THEN lag_us END) / 1e6 AS p95_lag_seconds,
       max(lag_us) / 1e6 AS max_lag_seconds
FROM (
  SELECT poll_date, lag_us, sum(c) OVER (PARTITION BY poll_date ORDER BY lag_us ROWS UNBOUNDED PRECEDING) AS cum,
         sum(c) OVER (PARTITION BY poll_date) AS n
  FROM (SELECT CAST(ingested_at AS DATE) AS poll_date, lag_us, count(*) AS c FROM ({_LAGGED}) l GROUP BY 1, 2) h
) w GROUP BY poll_date
"""

LATE_MESSAGE_SQL = f"""
SELECT ingested_at, count(*) AS late_messages, max(lag_us) / 1e6 AS max_lag_seconds
FROM ({_LAGGED}) l WHERE lag_us > 300000000 GROUP BY ingested_at
"""

POLL_VOLUME_SQL = f"""
SELECT ingested_at, count(*) AS observations, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
       count(DISTINCT stop_id) AS stops, CAST(sum(CASE WHEN delay_seconds = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_delay
FROM ({SILVER_NO_RUN_TIME}) s GROUP BY ingested_at ORDER BY ingested_at NULLS FIRST
"""
