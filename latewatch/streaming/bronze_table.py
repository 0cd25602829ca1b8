"""A Bronze table that a stream fills in small batches and a maintenance job compacts.

Every micro-batch is a folder of its own, named by its number.  Compaction
writes the batches since the last one again as fewer, larger files, in a folder
named by the last batch it covers.  Readers take the compacted folders and the
batches after them.  All of these appear whole, so a reader always finds the
complete table, and the stream and its checkpoint know nothing of compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.layers import bronze_layer
from latewatch.schemas import BRONZE_SCHEMA
from latewatch.sources.folders import folder_names, publish_folder
from latewatch.streaming import sinks


def _number(folder: str) -> int:
    return int(folder.rsplit("-", 1)[1])


def batch_writer(table: str):
    """``foreachBatch`` function that adds a batch to the table; a batch replayed after a restart adds nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id:09d}"
        if name not in folder_names(spark, f"{table}/batches"):
            publish_folder(spark, f"{table}/batches", name, batch.write.parquet)

    return write


def start_batched_bronze(messages: DataFrame, table: str, checkpoint: str, **trigger):
    """Append every message, parsed and categorised, to a table that can be compacted."""
    return sinks.start(bronze_layer(messages), writer=batch_writer(table), checkpoint=checkpoint, **trigger)


def table_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that hold the table at this moment."""
    compacted = folder_names(spark, f"{table}/compacted")
    covered = _number(compacted[-1]) if compacted else -1
    batches = [name for name in folder_names(spark, f"{table}/batches") if _number(name) > covered]
    return [f"{table}/compacted/{name}" for name in compacted] + [f"{table}/batches/{name}" for name in batches]


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The whole table, compacted or not."""
    folders = table_folders(spark, table)
    return spark.read.schema(BRONZE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], BRONZE_SCHEMA)


def compact(spark: SparkSession, table: str) -> bool:
    """Merge the batches since the last compaction; returns whether there were any.

    Spark sizes the new files by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    The row count is checked before readers are switched over.  Small files
    stay until the storage's own retention removes them, as readers may still
    be using them.
    """
    batches = [folder for folder in table_folders(spark, table) if "/batches/" in folder]
    if not batches:
        return False
    small = spark.read.schema(BRONZE_SCHEMA).parquet(*batches)

    def write(path: str) -> None:
        small.hint("rebalance").write.parquet(path)
        before, after = small.count(), spark.read.schema(BRONZE_SCHEMA).parquet(path).count()
        if before != after:
            raise RuntimeError(f"compaction of {table} wrote {after} of {before} rows")

    publish_folder(spark, f"{table}/compacted", f"upto-{_number(batches[-1]):09d}", write)
    return True
