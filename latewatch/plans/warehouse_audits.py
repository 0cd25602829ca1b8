"""Checks and audits of the warehouse copy and its staging view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import count_where, delay_category, delay_minutes
from latewatch.functions.times import SPACE_PATTERN
from latewatch.operators import quality
from latewatch.plans.sql_text import STAGING_FROM_COPY
from latewatch.plans.warehouse_models import warehouse_staging_view
from latewatch.settings import DEFAULT_RULES
from latewatch.sources.tables import read_warehouse_copy

NOT_NULL_COLUMNS = ["trip_id", "route_id", "stop_id", "delay_category"]


def failing_not_null(staging: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Staging rows breaking each not-null check, tagged with the column; one scan."""
    tags = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return staging.select(F.explode(tags).alias("column_name"), "trip_id", "route_id", "stop_id", "delay_seconds", "delay_category", "ingested_at")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows with a NULL trip, route, stop or category."""
    return failing_not_null(warehouse_staging_view(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Categories in staging outside the four accepted values, with their row counts."""
    return quality.check_accepted_values(warehouse_staging_view(spark, root), "delay_category")


def warehouse_copy_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Text values in the copy that will not convert back to a flag or a timestamp."""
    copy = read_warehouse_copy(spark, root)
    flag = F.col("is_delayed")
    flag_bad = flag.isNotNull() & ~F.lower(flag).isin("true", "false")

    def time_bad(c):
        col = F.col(c)
        valid = col.rlike(SPACE_PATTERN) & col.try_cast("timestamp_ntz").isNotNull()
        return col.isNotNull() & ~F.coalesce(valid, F.lit(False))

    cells = F.array(
        F.struct(F.lit("is_delayed").alias("column_name"), flag.alias("bad_value"), flag_bad.alias("bad")),
        F.struct(F.lit("ingested_at").alias("column_name"), F.col("ingested_at").alias("bad_value"), time_bad("ingested_at").alias("bad")),
        F.struct(F.lit("processed_at").alias("column_name"), F.col("processed_at").alias("bad_value"), time_bad("processed_at").alias("bad")),
    )
    bad = copy.select(F.explode(F.filter(cells, lambda c: c["bad"])).alias("_c")).select("_c.column_name", "_c.bad_value")
    return bad.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("rows"))


def delay_rule_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose category, flag or minutes disagree with their delay in seconds."""
    rules = DEFAULT_RULES
    copy = read_warehouse_copy(spark, root)
    s = F.col("delay_seconds")
    expected_flag = F.when(s > rules.delayed_above, F.lit("True")).otherwise(F.lit("False"))
    cat_bad = F.coalesce(F.col("delay_category") != delay_category(s, rules), F.lit(True))
    flag_bad = F.coalesce(F.col("is_delayed") != expected_flag, F.lit(True))
    minutes_bad = F.coalesce(F.col("delay_minutes") != delay_minutes(s), F.lit(True))
    counts = copy.agg(
        count_where(cat_bad).alias("category"), count_where(flag_bad).alias("flag"), count_where(minutes_bad).alias("minutes")
    )
    return counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("failures")) for r in ("category", "flag", "minutes")]
            )
        ).alias("_r")
    ).select("_r.*")


# Reference SQL (DuckDB) over the landed tables.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, trip_id, route_id, stop_id, delay_seconds, delay_category, ingested_at "
    f"FROM ({STAGING_FROM_COPY}) s WHERE {c} IS NULL"
    for c in NOT_NULL_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT delay_category, count(*) AS rows FROM ({STAGING_FROM_COPY}) s
WHERE delay_category IS NOT NULL AND delay_category NOT IN ('on_time', 'minor', 'moderate', 'severe')
GROUP BY delay_category
"""

_TIME_OK = r"(regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') AND try_cast({c} AS TIMESTAMP) IS NOT NULL)"

WAREHOUSE_COPY_TYPE_AUDIT_SQL = f"""
SELECT column_name, bad_value, count(*) AS rows FROM (
  SELECT 'is_delayed' AS column_name, is_delayed AS bad_value FROM transit_cleaned_copy
  WHERE is_delayed IS NOT NULL AND lower(is_delayed) NOT IN ('true', 'false')
  UNION ALL
  SELECT 'ingested_at', ingested_at FROM transit_cleaned_copy
  WHERE ingested_at IS NOT NULL AND NOT coalesce({_TIME_OK.format(c='ingested_at')}, false)
  UNION ALL
  SELECT 'processed_at', processed_at FROM transit_cleaned_copy
  WHERE processed_at IS NOT NULL AND NOT coalesce({_TIME_OK.format(c='processed_at')}, false)
) b GROUP BY 1, 2
"""

DELAY_RULE_CONSISTENCY_SQL = """
WITH x AS (
  SELECT *, CASE WHEN delay_seconds <= 0 THEN 'on_time' WHEN delay_seconds <= 300 THEN 'minor'
                 WHEN delay_seconds <= 900 THEN 'moderate' ELSE 'severe' END AS want_category,
            CASE WHEN delay_seconds > 60 THEN 'True' ELSE 'False' END AS want_flag,
            CAST(round(CAST(delay_seconds AS DECIMAL(12, 0)) / 60, 2) AS DOUBLE) AS want_minutes
  FROM transit_cleaned_copy
)
SELECT 'category' AS rule, CAST(count(*) FILTER (WHERE coalesce(delay_category <> want_category, true)) AS BIGINT) AS failures FROM x
UNION ALL SELECT 'flag', CAST(count(*) FILTER (WHERE coalesce(is_delayed <> want_flag, true)) AS BIGINT) FROM x
UNION ALL SELECT 'minutes', CAST(count(*) FILTER (WHERE coalesce(delay_minutes <> want_minutes, true)) AS BIGINT) FROM x
"""
