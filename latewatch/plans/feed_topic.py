"""Publishing landed feed files to the topic, each file once.

One run of the publisher is one folder of the topic.  It holds the messages
and a ledger of the files they come from, and appears as a whole, so a file is
in the ledger exactly if its messages are in the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.operators.feed_flatten import observation_messages, observations_of
from latewatch.schemas import TOPIC_SCHEMA
from latewatch.sources.feed import decode_feed, with_fetch_time
from latewatch.sources.folders import folder_names, publish_folder
from latewatch.sources.topic import read_topic_stream

TOPIC_NAME = "rt-stop-updates"
TOPIC_PARTITIONS = 12

LEDGER_SCHEMA = "path string, fetched_at timestamp_ntz, partition int, first_offset long, messages long"


def published_files(spark: SparkSession, topic: str) -> DataFrame:
    """The ledger: every published file with the topic partition and offsets its messages have."""
    runs = folder_names(spark, topic)
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{topic}/{run}/files" for run in runs])


def read_published_topic(spark: SparkSession, topic: str) -> DataFrame:
    """All published messages."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(*[f"{topic}/{run}/messages" for run in folder_names(spark, topic)])


def stream_published(spark: SparkSession, topic: str) -> DataFrame:
    """The published messages as a stream; runs of the publisher still to come are new input."""
    return read_topic_stream(spark, f"{topic}/run-*/messages")


def _numbered(files: DataFrame, earlier: DataFrame) -> DataFrame:
    """Give each file a topic partition and the offsets after those of the files before it.

    Only files are put in order, one row each, never their messages.
    """
    used = earlier.groupBy("partition").agg(F.max(F.col("first_offset") + F.col("messages")).alias("used"))
    before = Window.partitionBy("partition").orderBy("fetched_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("partition", F.pmod(F.xxhash64("path"), F.lit(TOPIC_PARTITIONS)).cast("int"))
    first = F.coalesce("used", F.lit(0)) + F.coalesce(F.sum("messages").over(before), F.lit(0))
    return placed.join(used, "partition", "left").select(
        "path", "fetched_at", "partition", first.cast("long").alias("first_offset"), "messages")


def publish_new_files(files: DataFrame, topic: str) -> bool:
    """Publish the files that the topic doesn't hold yet; returns whether there were any.

    Each observation becomes a JSON message at a topic position of its own, and
    offsets have no gaps.  Files that don't decode are in the ledger with no
    messages, so they aren't tried again.
    """
    spark = files.sparkSession
    earlier = published_files(spark, topic)
    new = files.join(earlier.select("path"), "path", "left_anti")
    if new.isEmpty():
        return False

    def write(path: str) -> None:
        decoded = decode_feed(with_fetch_time(new), carry=("fetched_at",)).select(
            "path", "fetched_at", F.coalesce(observations_of("entity"), F.array()).alias("observations"))
        decoded.write.parquet(f"{path}/_decoded")
        stored = spark.read.schema(decoded.schema).parquet(f"{path}/_decoded")
        sizes = stored.select("path", "fetched_at", F.size("observations").cast("long").alias("messages"))
        _numbered(sizes, earlier).write.parquet(f"{path}/files")

        places = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/files").select("path", "partition", "first_offset")
        observations = stored.join(places, "path").select(
            "fetched_at", "partition", "first_offset", F.posexplode("observations").alias("place", "seen"))
        messages = observation_messages(
            observations.select("seen.*", "fetched_at", "partition", (F.col("first_offset") + F.col("place")).alias("offset")),
            poll_time="fetched_at", keep=("partition", "offset"))
        messages.withColumns({"topic": F.lit(TOPIC_NAME), "timestampType": F.lit(0)}).select(
            *TOPIC_SCHEMA.fieldNames()).write.parquet(f"{path}/messages")

    publish_folder(spark, topic, f"run-{len(folder_names(spark, topic)) + 1:09d}", write)
    return True
