"""Declared schemas of every layer.

Streaming sources need them up front, and batch reads use them so that a
missing or empty input still has the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One observation as published on the topic (the JSON payload).
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])

# A landed topic message, in the column layout of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    PAYLOAD_SCHEMA.fields
    + [
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("delay_category", T.StringType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("delay_minutes", T.DoubleType()),
        T.StructField("delay_category", T.StringType()),
        T.StructField("is_delayed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# The warehouse copy: Silver with upper-case names and three text columns.
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField(f.name.upper(), T.StringType() if f.name in ("is_delayed", "ingested_at", "processed_at") else f.dataType)
        for f in SILVER_SCHEMA.fields
    ]
)

# A landed feed file, in the layout of Spark's binaryFile source.
FEED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The decoded entities: only the fields the flattener reads.
STOP_TIME_UPDATE_TYPE = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.IntegerType()),
        T.StructField("arrival", T.StructType([T.StructField("delay", T.IntegerType())])),
    ]
)
ENTITY_TYPE = T.StructType(
    [
        T.StructField(
            "trip_update",
            T.StructType(
                [
                    T.StructField(
                        "trip",
                        T.StructType(
                            [T.StructField("trip_id", T.StringType()), T.StructField("route_id", T.StringType())]
                        ),
                    ),
                    T.StructField("stop_time_update", T.ArrayType(STOP_TIME_UPDATE_TYPE)),
                ]
            ),
        )
    ]
)
DECODED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entity", T.ArrayType(ENTITY_TYPE)),
        T.StructField("decode_error", T.StringType()),
    ]
)
