"""Folders that appear whole.

A folder is written under a name that readers skip and then renamed, which is
one step on a file system such as HDFS.  A run that fails half way leaves
nothing a reader could find.  Tables are built from such folders: a new
version of a table is one, and so is one batch of a growing table.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from latewatch.sources.storage import run_id


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Names of the published folders in ``parent``, in order; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return sorted(name for name in names if name[0] not in "_.")


def publish_folder(spark: SparkSession, parent: str, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a hidden folder, then show it as ``parent/name``; returns that path.

    Raises FileExistsError if another run has published the name meanwhile.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    hidden, shown = f"{parent}/_{name}-{run_id()}", f"{parent}/{name}"
    write(hidden)
    source, target = hadoop.Path(hidden), hadoop.Path(shown)
    configuration = spark._jsc.hadoopConfiguration()
    context = hadoop.FileContext.getFileContext(source.getFileSystem(configuration).getUri(), configuration)
    try:
        context.rename(source, target, spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in str(error.java_exception):
            raise FileExistsError(shown) from error
        raise
    return shown


def publish_version(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Publish the next version of a table; readers find the earlier one until it is complete."""
    versions = folder_names(spark, table)
    number = int(versions[-1].removeprefix("version-")) + 1 if versions else 1
    return publish_folder(spark, table, f"version-{number:09d}", write)


def newest_version(spark: SparkSession, table: str) -> str:
    """Folder of the newest complete version of a table."""
    versions = folder_names(spark, table)
    if not versions:
        raise FileNotFoundError(f"{table} has no complete version")
    return f"{table}/{versions[-1]}"
