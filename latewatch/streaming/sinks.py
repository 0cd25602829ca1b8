"""Sinks for streaming results that are updated rather than appended.

Without a transactional table format, an updated key is handled as a
changelog: every micro-batch writes the rows it changed into its own
``_batch=<id>`` folder, overwriting that folder, so a replayed batch (after
a restart) rewrites the same files instead of adding duplicates.  Reading
the table keeps, per key, the row of the latest batch.  Complete-mode
results are small by construction and are rewritten in full each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from latewatch.schemas import with_field

BATCH_COLUMN = "_batch"


def changelog_writer(path: str):
    """``foreachBatch`` function appending a batch's changed rows, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """The current rows of a changelog table: per key, the row from the latest batch."""
    names = [f.name for f in schema.fields]
    values = [c for c in names if c not in keys]
    raw = spark.read.schema(with_field(schema, BATCH_COLUMN, T.LongType())).parquet(path)
    latest = raw.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]).select(*names)


def overwrite_writer(path: str):
    """``foreachBatch`` function replacing the whole table with the batch (complete mode)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start(
    df: DataFrame,
    *,
    checkpoint: str,
    name: str | None = None,
    path: str | None = None,
    writer=None,
    output_mode: str = "append",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    processing_time: str | None = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start a checkpointed streaming write.

    ``writer`` (a ``foreachBatch`` function) or ``path`` (a file sink) picks
    the sink.  ``available_now`` processes what has landed and stops, for
    scheduled incremental runs; otherwise a processing-time trigger runs
    until stopped.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    if writer is not None:
        return w.foreachBatch(writer).start()
    w = w.format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
