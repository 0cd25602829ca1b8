"""Landed input tables, one folder holding ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.schemas import TOPIC_SCHEMA

TOPIC_TABLE = "topic_messages"
SNAPSHOT_TABLE = "feed_snapshots"
FEED_FILE_TABLE = "feed_payloads"
FEED_LANDING_TABLE = "feed_landing"
SCHEDULED_TRIPS_TABLE = "scheduled_trips"
WAREHOUSE_COPY_TABLE = "transit_cleaned_copy"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root``."""
    if name == TOPIC_TABLE:
        return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TOPIC_TABLE)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOT_TABLE)


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_FILE_TABLE)


def read_feed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed files that collectors landed minute by minute."""
    return read_table(spark, root, FEED_LANDING_TABLE)


def read_scheduled_trips(spark: SparkSession, root: str) -> DataFrame:
    """The timetable's trips: ``trip_id, route_id, direction_id, service_date``."""
    return read_table(spark, root, SCHEDULED_TRIPS_TABLE)


def read_warehouse_copy(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy, column names lower-cased (the warehouse shows them upper-case)."""
    df = read_table(spark, root, WAREHOUSE_COPY_TABLE)
    return df.toDF(*[c.lower() for c in df.columns])


def stream_table(spark: SparkSession, root: str, name: str, schema, **options) -> DataFrame:
    """Landed table ``name`` as a file stream with a declared schema.

    The table is one file or a folder of part files.  Its path is given as a
    pattern that only it matches: a stream then reads either layout, and files
    added later are new micro-batches.
    """
    path = table_path(root, name)
    return spark.readStream.schema(schema).options(**options).parquet(f"{path[:-1]}[{path[-1]}]")
