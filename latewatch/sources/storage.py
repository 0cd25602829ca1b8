"""Where jobs keep their tables, and how a table is replaced.

All tables and stream checkpoints live under the shared folder the cluster
names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.  A published table is written to a fresh versioned folder
and only then is the catalog name pointed at it, so a failed rebuild leaves
the previous version in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    When the session names none, the catalog's warehouse folder (shared by
    definition) is used and registered as the checkpoint folder, so later
    calls agree.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_latewatch")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_id() -> str:
    """A unique, time-ordered name for one run of a job."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_dir(spark)}/runs/{job}/{run_id()}"


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh versioned folder for the next version of table ``name``."""
    return f"{work_dir(spark)}/tables/{name}/v-{run_id()}"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(
    df: DataFrame,
    name: str,
    *,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as catalog table ``name``, replacing any earlier version.

    The data is written to a fresh folder first; only once that succeeded is
    the catalog name pointed at it, so a failed rebuild leaves the previous
    version in place.  An unpartitioned table of the same columns is switched
    in one catalog operation; any other is dropped and created anew.  Returns
    the table as read back from storage, with the columns in the order of
    ``df`` (a partitioned layout moves partition columns last).
    """
    spark = df.sparkSession
    location = path or table_location(spark, name)
    write_files(df, location, partition_by=partition_by, fmt=fmt)
    if not partition_by and spark.catalog.tableExists(name):
        earlier = spark.table(name)
        if earlier.dtypes == df.dtypes and fmt in str(spark.sql(f"DESCRIBE EXTENDED {_quoted(name)}").where("col_name = 'Provider'").first()):
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING {fmt}{partitioned} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quoted(name)} RECOVER PARTITIONS")
    return spark.table(name).select(*df.columns)


def write_files(
    df: DataFrame, path: str, *, partition_by: list[str] | None = None, fmt: str = "parquet", mode: str = "overwrite"
) -> None:
    """Write ``df`` to a path (no catalog entry)."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_files(spark: SparkSession, path: str, schema, *, fmt: str = "parquet") -> DataFrame:
    """Read a written table back with its declared schema, columns in declared order."""
    names = [f.name for f in schema.fields]
    return spark.read.format(fmt).schema(schema).load(path).select(*names)
