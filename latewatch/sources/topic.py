"""The observation topic: read landed messages as a batch or a stream, publish messages.

Offline the topic is a folder of files in the column layout of Spark's
Kafka source (``key, value, topic, partition, offset, timestamp,
timestampType``); with a broker the same functions use the ``kafka`` format
(the Kafka connector package must be on the classpath).  Messages are
written by the executors, partition by partition; nothing passes through
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from latewatch.schemas import TOPIC_SCHEMA

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a broker: bootstrap servers, topic name and extra client options."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)


def read_topic_stream(
    spark: SparkSession,
    source: str | KafkaTopic,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The topic as a stream from the earliest position, with the declared message schema.

    ``recursive`` watches sub-folders too (files landed in batches of folders).
    """
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .options(**source.options)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(source)


def read_topic_batch(spark: SparkSession, source: str | KafkaTopic, *, fmt: str = "parquet") -> DataFrame:
    """The whole landed topic as a batch."""
    if isinstance(source, KafkaTopic):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .options(**source.options)
            .load()
        )
    return spark.read.format(fmt).schema(TOPIC_SCHEMA).load(source)


def publish_messages(messages: DataFrame, target: str | KafkaTopic, *, fmt: str = "parquet") -> None:
    """Append unkeyed messages (``key, value, timestamp``) to the topic."""
    if isinstance(target, KafkaTopic):
        (
            messages.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers).option("topic", target.topic)
            .options(**target.options).save()
        )
        return
    messages.select("key", "value", "timestamp").write.format(fmt).mode("append").save(target)


def read_published(spark: SparkSession, target: str, *, fmt: str = "parquet") -> DataFrame:
    """Messages published to a file-backed topic."""
    return spark.read.format(fmt).schema(PUBLISHED_SCHEMA).load(target)
