"""The warehouse copy of Silver: export layout, full refresh and scan.

The copy has upper-case column names and renders the flag and both
timestamps as text.  A refresh replaces the whole table in one parallel
write from the executors: a catalog table by default, or any JDBC database
(``truncate`` keeps the table definition, so the target is created only if
absent).  Nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import ntz_text
from latewatch.sources.storage import publish_table


def to_warehouse_layout(silver: DataFrame) -> DataFrame:
    """Silver in the warehouse layout: names upper-cased, flag and times as text.

    The flag reads 'True' or 'False'; times read 'YYYY-MM-DD HH:MM:SS' plus the
    fraction without trailing zeros; a NULL stays NULL.
    """
    text = {
        "is_delayed": F.when(F.col("is_delayed"), F.lit("True")).when(~F.col("is_delayed"), F.lit("False")),
        "ingested_at": ntz_text("ingested_at"),
        "processed_at": ntz_text("processed_at"),
    }
    return silver.select(*[text.get(c, F.col(c)).alias(c.upper()) for c in silver.columns])


@dataclass(frozen=True)
class WarehouseTarget:
    """Where the copy lives: a catalog table, or a JDBC table when ``url`` is set."""

    table: str = "transit_cleaned"
    url: str | None = None
    properties: dict = field(default_factory=dict)


def full_refresh(df: DataFrame, target: WarehouseTarget) -> DataFrame:
    """Replace the target's rows with ``df`` and return the table as read back."""
    spark = df.sparkSession
    if target.url:
        (
            df.write.format("jdbc").mode("overwrite").option("truncate", "true")
            .option("url", target.url).option("dbtable", target.table).options(**target.properties).save()
        )
        return read_warehouse(spark, target)
    return publish_table(df, target.table)


def read_warehouse(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    """The warehouse table by name."""
    if target.url:
        return spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table).options(
            **target.properties
        ).load()
    return spark.table(target.table)
