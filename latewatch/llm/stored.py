"""Intermediate tables in the shared work folder.

A stored table cuts lineage: a lost executor costs the tasks it was running,
not the stages before.  It is Parquet, so later reads prune columns, and the
optimizer knows its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewatch.sources.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
