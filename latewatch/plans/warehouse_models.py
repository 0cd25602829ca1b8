"""Warehouse models: the staging view, the four marts as tables, the ten checks.

Each job takes the folder of landed tables, reads the warehouse copy, exposes
staging as the view ``stg_transit_cleaned`` and publishes marts as catalog
tables that replace their earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.layers import staging_from_warehouse
from latewatch.operators.quality import DECLARED_CHECKS, QualityCheckFailed, quality_report
from latewatch.plans import marts
from latewatch.plans.sql_text import STAGING_FROM_COPY
from latewatch.sources.storage import publish_table
from latewatch.sources.tables import read_warehouse_copy

STAGING_VIEW = "stg_transit_cleaned"

# Row order of each mart when read back (a stored table has no order).
_MART_ORDER = {
    "mart_delay_by_route": lambda: [F.desc("avg_delay_minutes"), F.asc("route_id")],
    "mart_delay_by_hour": lambda: [F.asc_nulls_last("hour_of_day")],
    "mart_worst_stops": lambda: [F.desc("avg_delay_minutes"), F.asc("stop_id"), F.asc("route_id")],
}


def create_staging_view(staging: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Expose staging as a temporary view; the marts select from it."""
    staging.createOrReplaceTempView(name)
    return staging.sparkSession.table(name)


def warehouse_staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Staging over the warehouse copy, exposed as ``stg_transit_cleaned``."""
    return create_staging_view(staging_from_warehouse(read_warehouse_copy(spark, root)))


def save_mart(staging: DataFrame, name: str) -> DataFrame:
    """Build mart ``name`` from staging and store it as a table, replacing the previous one."""
    stored = publish_table(marts.MART_BUILDERS[name](staging), name)
    order = _MART_ORDER.get(name)
    return stored.orderBy(*order()) if order else stored


def build_marts(staging: DataFrame) -> dict[str, DataFrame]:
    """Rebuild all four marts as stored tables; returns them as read back."""
    view = create_staging_view(staging)
    return {name: save_mart(view, name) for name in marts.MART_BUILDERS}


def _mart_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return save_mart(warehouse_staging_view(spark, root), name)

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the warehouse copy and store it as a table."
    return job


mart_delay_by_route = _mart_job("mart_delay_by_route")
mart_delay_by_hour = _mart_job("mart_delay_by_hour")
mart_worst_stops = _mart_job("mart_worst_stops")
mart_delay_summary = _mart_job("mart_delay_summary")


def warehouse_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """Model run: staging view plus the four mart tables; one row per mart with its row count."""
    built = build_marts(staging_from_warehouse(read_warehouse_copy(spark, root)))
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count")
        for name in built
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_quality_checks(staging: DataFrame, built: dict[str, DataFrame], *, fail_on_error: bool = True) -> DataFrame:
    """Evaluate the ten checks; raise :class:`QualityCheckFailed` on a failing error check.

    The report is small (ten rows) and is materialised once, so raising does
    not re-run the checks.
    """
    report = quality_report(staging, built)
    if fail_on_error:
        rows = report.collect()
        failing = [r for r in rows if r["status"] == "fail"]
        if failing:
            raise QualityCheckFailed(failing)
        return report.sparkSession.createDataFrame(rows, report.schema)
    return report


def warehouse_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """The ten declared checks on staging and the marts built from the warehouse copy."""
    staging = warehouse_staging_view(spark, root)
    built = build_marts(staging)
    return run_quality_checks(staging, built, fail_on_error=False)


# Reference SQL (DuckDB): the model run and its checks over a staging relation.
def marts_build_sql(staging: str) -> str:
    """Row count of each mart built over the ``staging`` relation."""
    parts = [
        ("mart_delay_by_route", marts.route_delay_sql(staging)),
        ("mart_delay_by_hour", marts.hour_delay_sql(staging)),
        ("mart_worst_stops", marts.worst_stops_sql(staging)),
        ("mart_delay_summary", marts.summary_sql(staging)),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM ({sql}) m" for name, sql in parts)


def quality_checks_sql(staging: str) -> str:
    """The ten-check report over the ``staging`` relation and the marts built from it."""
    route, hour, worst = marts.route_delay_sql(staging), marts.hour_delay_sql(staging), marts.worst_stops_sql(staging)
    rows = []
    for model, source in (("stg_transit_cleaned", staging), ("mart_delay_by_route", route), ("mart_delay_by_hour", hour), ("mart_worst_stops", worst)):
        for m, col, check, severity in DECLARED_CHECKS:
            if m != model:
                continue
            if check == "not_null":
                failures = f"SELECT count(*) FROM ({source}) t WHERE {col} IS NULL"
            elif check == "unique":
                failures = f"SELECT count(*) FROM (SELECT {col} FROM ({source}) t WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d"
            else:
                failures = (
                    f"SELECT count(DISTINCT {col}) FROM ({source}) t WHERE {col} IS NOT NULL "
                    "AND {col} NOT IN ('on_time', 'minor', 'moderate', 'severe')".replace("{col}", col)
                )
            rows.append(
                f"SELECT '{model}' AS model, '{col}' AS column_name, '{check}' AS check_name, '{severity}' AS severity, "
                f"CAST(({failures}) AS BIGINT) AS failures"
            )
    body = "\nUNION ALL\n".join(rows)
    return f"""
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM ({body}) c
"""


MARTS_BUILD_SQL = marts_build_sql(STAGING_FROM_COPY)
QUALITY_TESTS_SQL = quality_checks_sql(STAGING_FROM_COPY)
