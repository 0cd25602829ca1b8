"""Batch jobs over the landed topic: Bronze, the Silver rebuild, export and profiles.

Bronze is the topic parsed row for row; Silver is Bronze cleaned and
filtered.  Both are narrow transformations, so a report over Silver is a
single scan of the topic followed by its aggregation: Catalyst prunes the
topic to ``value`` and ``timestamp`` and fuses parse, clean and partial
aggregation into one codegen stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import count_where
from latewatch.operators.layers import (
    bronze_layer,
    preview_rows,
    silver_keep,
    silver_layer,
    staging_from_silver as _staging_from_silver,
)
from latewatch.operators.percentiles import exact_percentiles
from latewatch.plans import marts
from latewatch.plans.sql_text import BRONZE, SILVER_NO_RUN_TIME, STAGING_FROM_SILVER
from latewatch.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from latewatch.settings import CATEGORIES, DEFAULT_RULES, DelayRules
from latewatch.sources.folders import folder_names, newest_version, publish_version
from latewatch.sources.storage import new_run_dir, read_files, write_files
from latewatch.sources.tables import read_topic, read_warehouse_copy
from latewatch.sources.warehouse import WarehouseTarget, full_refresh, to_warehouse_layout


def bronze_from_topic(spark: SparkSession, root: str, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Bronze over the landed topic in folder ``root`` (lazy; nothing is written)."""
    return bronze_layer(read_topic(spark, root), rules)


def silver_from_topic(
    spark: SparkSession, root: str, rules: DelayRules = DEFAULT_RULES, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Silver over the landed topic in folder ``root`` (lazy; nothing is written)."""
    return silver_layer(bronze_from_topic(spark, root, rules), rules, run_time)


def bronze_layer_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bronze over the whole landed topic as a batch: every landed row, parsed and categorised."""
    return bronze_from_topic(spark, root)


ALL_CATEGORIES = "__all__"


def category_counts(rows: DataFrame, name: str) -> DataFrame:
    """``delay_category`` and its number of rows, and the total under ``__all__``."""
    counts = rows.groupBy(F.col("delay_category").alias("delay_category")).agg(F.count("*").alias(name))
    total = rows.agg(F.count("*").alias(name)).select(F.lit(ALL_CATEGORIES).alias("delay_category"), name)
    return counts.unionByName(total)


def store_run_report(reports: str, status: str, source: DataFrame, result: DataFrame) -> None:
    """Add a run to the table of run reports: rows it covered and rows found afterwards, per category."""
    spark = source.sparkSession
    both = category_counts(source, "source_rows").join(category_counts(result, "result_rows"), "delay_category", "full").select(
        F.lit(len(folder_names(spark, reports)) + 1).alias("run"), F.lit(status).alias("status"), "delay_category",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("source_rows", "result_rows")])
    publish_version(spark, reports, lambda path: both.coalesce(1).write.parquet(path))


def read_run_reports(spark: SparkSession, reports: str) -> DataFrame:
    """All stored run reports: ``run, status, delay_category, source_rows, result_rows``."""
    return spark.read.parquet(*[f"{reports}/{name}" for name in folder_names(spark, reports)])


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Write a batch of Bronze rows (unpartitioned, append-only layout)."""
    write_files(bronze, path, mode="append")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The newest complete Silver table."""
    return read_files(spark, newest_version(spark, silver_path), SILVER_SCHEMA)


def rebuild_silver(
    bronze: DataFrame,
    silver_path: str,
    reports_path: str,
    rules: DelayRules = DEFAULT_RULES,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Rebuild Silver from all of Bronze, partitioned by category, and return it as read back.

    Readers keep the previous Silver until the new one is complete, also if
    this run fails.  Either way the run's row counts are stored as a report.
    """
    spark = bronze.sparkSession
    silver = silver_layer(bronze, rules, run_time)
    try:
        publish_version(spark, silver_path, lambda path: write_files(silver, path, partition_by=["delay_category"]))
    except Exception:
        earlier = read_silver(spark, silver_path) if folder_names(spark, silver_path) else bronze.limit(0)
        store_run_report(reports_path, "failed", bronze, earlier)
        raise
    stored = read_silver(spark, silver_path)
    store_run_report(reports_path, "succeeded", bronze, stored)
    return stored


def bronze_to_silver_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Land Bronze from the topic, rebuild Silver from it, return Silver as read back."""
    run = new_run_dir(spark, "bronze_to_silver_rebuild")
    write_bronze(bronze_from_topic(spark, root), f"{run}/bronze")
    return rebuild_silver(read_files(spark, f"{run}/bronze", BRONZE_SCHEMA), f"{run}/silver", f"{run}/reports")


def staging_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """Staging read straight from Silver: rows with an empty trip id dropped."""
    return _staging_from_silver(silver_from_topic(spark, root))


def silver_load_verification(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver, read it back from storage and compare total and per-category counts.

    The rows meant for the table are counted during the write itself
    (``observe``), so the topic is scanned once.
    """
    run = new_run_dir(spark, "silver_load_verification")
    silver = silver_from_topic(spark, root)
    planned = Observation("planned")
    metrics = [F.count(F.lit(1)).alias("__all__")] + [
        count_where(F.col("delay_category") == c).alias(c) for c in CATEGORIES
    ]
    silver = silver.observe(planned, *metrics)
    write_files(silver, f"{run}/silver", partition_by=["delay_category"])
    source = planned.get
    if sum(int(source[c] or 0) for c in CATEGORIES) != source["__all__"]:
        raise RuntimeError("Silver holds a category outside the four known ones")
    stored = read_files(spark, f"{run}/silver", SILVER_SCHEMA)
    target = stored.groupBy("delay_category").agg(F.count(F.lit(1)).alias("target_rows"))
    target = target.unionByName(stored.agg(F.count(F.lit(1)).alias("target_rows")).select(F.lit("__all__").alias("delay_category"), "target_rows"))
    src_rows = [(name, int(source[name] or 0)) for name in ["__all__", *CATEGORIES] if name == "__all__" or int(source[name] or 0) > 0]
    src = spark.createDataFrame(src_rows, "delay_category string, source_rows long")
    both = src.join(target, on="delay_category", how="full_outer")
    return both.select(
        "delay_category",
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"),
        (F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0))).alias("matches"),
    )


def export_silver(silver: DataFrame, target: WarehouseTarget, reports_path: str) -> DataFrame:
    """Full refresh of the warehouse copy; stores its row counts as a report and returns the loaded table."""
    loaded = full_refresh(to_warehouse_layout(silver), target)
    store_run_report(reports_path, "succeeded", silver, loaded)
    return loaded


def silver_to_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the warehouse copy with Silver in full; return the loaded table."""
    run = new_run_dir(spark, "silver_to_warehouse_refresh")
    write_files(silver_from_topic(spark, root), f"{run}/silver", partition_by=["delay_category"])
    silver = read_files(spark, f"{run}/silver", SILVER_SCHEMA)
    return export_silver(silver, WarehouseTarget(table="transit_cleaned"), f"{run}/reports")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of Bronze, Silver, staging and the warehouse copy; one pass over the topic."""
    bronze = bronze_from_topic(spark, root)
    keep = silver_keep()
    staged = keep & (F.col("trip_id") != F.lit(""))
    counts = bronze.agg(
        F.count(F.lit(1)).alias("bronze"), count_where(keep).alias("silver"), count_where(staged).alias("staging")
    )
    layers = counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("layer"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows")) for n in ("bronze", "silver", "staging")]
            )
        ).alias("_r")
    ).select("_r.*")
    copy = read_warehouse_copy(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("warehouse_copy").alias("layer"), F.col("rows").cast("long")
    )
    return layers.unionByName(copy)


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact category on Bronze, Silver (one pass over the topic) and the warehouse copy."""
    bronze = bronze_from_topic(spark, root)
    per = bronze.groupBy("delay_category").agg(
        F.count(F.lit(1)).alias("bronze"), count_where(silver_keep()).alias("silver")
    )
    layered = per.select(
        "delay_category",
        F.explode(F.array(F.struct(F.lit("bronze").alias("layer"), F.col("bronze").alias("rows")), F.struct(F.lit("silver").alias("layer"), F.col("silver").alias("rows")))).alias("_r"),
    ).select(F.col("_r.layer").alias("layer"), "delay_category", F.col("_r.rows").cast("long").alias("rows"))
    layered = layered.where(F.col("rows") > 0)
    copy = read_warehouse_copy(spark, root).groupBy("delay_category").agg(F.count(F.lit(1)).alias("rows"))
    copy = copy.select(F.lit("warehouse_copy").alias("layer"), "delay_category", F.col("rows").cast("long"))
    layer_rank = F.when(F.col("layer") == "bronze", 0).when(F.col("layer") == "silver", 1).otherwise(2)
    return layered.unionByName(copy).orderBy(layer_rank, F.desc("rows"), F.asc("delay_category"))


def delayed_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per value of the delayed flag."""
    return silver_from_topic(spark, root).groupBy("is_delayed").agg(F.count(F.lit(1)).alias("rows"))


def five_number_summary(values: DataFrame, column: str) -> DataFrame:
    """``(statistic, value)``: min, exact 25/50/75% and max of ``column``; NULLs on no rows."""
    joined = exact_percentiles(values, [], column, {"p25": 25, "p50": 50, "p75": 75}).select(
        F.col("min_value").alias("mn"), "p25", "p50", "p75", F.col("max_value").alias("mx")
    )
    return joined.select(
        F.explode(
            F.array(
                F.struct(F.lit("min").alias("statistic"), F.col("mn").cast("double").alias("value")),
                F.struct(F.lit("25%").alias("statistic"), F.col("p25").cast("double").alias("value")),
                F.struct(F.lit("50%").alias("statistic"), F.col("p50").cast("double").alias("value")),
                F.struct(F.lit("75%").alias("statistic"), F.col("p75").cast("double").alias("value")),
                F.struct(F.lit("max").alias("statistic"), F.col("mx").cast("double").alias("value")),
            )
        ).alias("_r")
    ).select("_r.*")


def delay_five_number_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, quartiles and max of Silver delay minutes."""
    return five_number_summary(silver_from_topic(spark, root), "delay_minutes")


def delay_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of Silver delay minutes in one bounded-memory pass."""
    q = silver_from_topic(spark, root).agg(
        F.percentile_approx("delay_minutes", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name).alias("statistic"), F.col("q")[i].cast("double").alias("value")) for i, name in enumerate(["25%", "50%", "75%"])]
            )
        ).alias("_r")
    ).select("_r.*")


def silver_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Five Silver rows for a quick look (any five)."""
    return preview_rows(silver_from_topic(spark, root), n).select(*SILVER_COLUMNS)


def topic_delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    """The route report computed from the topic through Bronze, Silver and staging."""
    return marts.delay_by_route(_staging_from_silver(silver_from_topic(spark, root)))


def topic_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Network KPIs computed from the topic through Bronze, Silver and staging."""
    return marts.delay_summary(_staging_from_silver(silver_from_topic(spark, root)))


# Reference SQL (DuckDB) over the landed tables.
BRONZE_SQL = f"SELECT trip_id, route_id, stop_id, stop_sequence, delay_seconds, ingested_at, kafka_timestamp, delay_category FROM ({BRONZE}) b"

_SILVER = SILVER_NO_RUN_TIME
_STAGED = STAGING_FROM_SILVER

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS rows FROM ({BRONZE}) b
UNION ALL SELECT 'silver', count(*) FROM ({_SILVER}) s
UNION ALL SELECT 'staging', count(*) FROM ({_STAGED}) st
UNION ALL SELECT 'warehouse_copy', count(*) FROM transit_cleaned_copy
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT 'bronze' AS layer, delay_category, count(*) AS rows FROM ({BRONZE}) b GROUP BY 2
UNION ALL SELECT 'silver', delay_category, count(*) FROM ({_SILVER}) s GROUP BY 2
UNION ALL SELECT 'warehouse_copy', delay_category, count(*) FROM transit_cleaned_copy GROUP BY 2
"""

DELAYED_BREAKDOWN_SQL = f"SELECT is_delayed, count(*) AS rows FROM ({_SILVER}) s GROUP BY 1"

_FIVE = {"p25": 25, "p50": 50, "p75": 75}
DELAY_FIVE_NUMBER_SQL = f"""
WITH h AS (SELECT delay_minutes AS v, count(*) AS c FROM ({_SILVER}) s GROUP BY 1),
     w AS (SELECT v, sum(c) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum, sum(c) OVER () AS n FROM h),
     q AS (SELECT min(v) AS mn, max(v) AS mx,
                  {", ".join(f"min(CASE WHEN cum >= (({p} * n + 99) // 100) THEN v END) AS {k}" for k, p in _FIVE.items())}
           FROM w)
SELECT 'min' AS statistic, mn AS value FROM q UNION ALL SELECT '25%', p25 FROM q
UNION ALL SELECT '50%', p50 FROM q UNION ALL SELECT '75%', p75 FROM q UNION ALL SELECT 'max', mx FROM q
"""

TOPIC_DELAY_BY_ROUTE_SQL = marts.route_delay_sql(_STAGED)
TOPIC_NETWORK_SUMMARY_SQL = marts.summary_sql(_STAGED)

LOAD_VERIFICATION_SQL = f"""
SELECT delay_category, n AS source_rows, n AS target_rows, true AS matches FROM (
  SELECT delay_category, count(*) AS n FROM ({_SILVER}) s GROUP BY 1
  UNION ALL SELECT '__all__', count(*) FROM ({_SILVER}) s
) c
"""
