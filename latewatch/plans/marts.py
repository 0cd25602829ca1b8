"""The four report marts, read from the staging view.

Every measure is a plain or conditional ``sum``/``count``/``max``, so each
mart is one two-stage hash aggregation: partial aggregation runs before the
shuffle and absorbs even a route that carries a large share of all rows.
Means and rates are rounded exactly (see :mod:`latewatch.functions.measures`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions import count_where, rounded_mean, rounded_pct, utc_hour
from latewatch.plans.sql_text import STAGING_FROM_COPY, count_if, mean2, pct2
from latewatch.settings import DEFAULT_RULES, DelayRules

def _rows():
    return F.count(F.lit(1))


def _category(name: str):
    return count_where(F.col("delay_category") == F.lit(name))


def delay_by_route(staging: DataFrame) -> DataFrame:
    """One row per exact route id, worst rounded mean first (ties by route id)."""
    return (
        staging.groupBy("route_id")
        .agg(
            _rows().alias("total_stops"),
            count_where(F.col("is_delayed")).alias("delayed_stops"),
            rounded_mean("delay_minutes").alias("avg_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
            rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
            _category("severe").alias("severe_count"),
            _category("moderate").alias("moderate_count"),
            _category("minor").alias("minor_count"),
        )
        .orderBy(F.desc("avg_delay_minutes"), F.asc("route_id"))
    )


def delay_by_hour(staging: DataFrame) -> DataFrame:
    """One row per observed UTC hour of the poll time; unknown times form a NULL hour."""
    return (
        staging.groupBy(utc_hour("ingested_at").alias("hour_of_day"))
        .agg(
            _rows().alias("total_stops"),
            count_where(F.col("is_delayed")).alias("delayed_stops"),
            rounded_mean("delay_minutes").alias("avg_delay_minutes"),
            rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
        )
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def worst_stops(staging: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Top stop/route pairs by rounded mean delay among pairs with enough observations.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``top_k`` groups and only those reach the final merge.
    """
    return (
        staging.groupBy("stop_id", "route_id")
        .agg(
            _rows().alias("total_observations"),
            rounded_mean("delay_minutes").alias("avg_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
            _category("severe").alias("severe_count"),
            rounded_pct(_category("severe"), _rows()).alias("severe_rate_pct"),
        )
        .where(F.col("total_observations") >= rules.min_support)
        .orderBy(F.desc("avg_delay_minutes"), F.asc("stop_id"), F.asc("route_id"))
        .limit(rules.top_k)
    )


def delay_summary(staging: DataFrame) -> DataFrame:
    """Exactly one row of network KPIs; empty input gives zero counts and NULL measures."""
    return staging.agg(
        _rows().alias("total_records"),
        F.count_distinct("trip_id").alias("total_trips"),
        F.count_distinct("route_id").alias("total_routes"),
        F.count_distinct("stop_id").alias("total_stops"),
        rounded_mean("delay_minutes").alias("overall_avg_delay_minutes"),
        count_where(F.col("is_delayed")).alias("total_delayed"),
        _category("severe").alias("total_severe"),
        _category("moderate").alias("total_moderate"),
        _category("minor").alias("total_minor"),
        rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("overall_delay_rate_pct"),
    )


MART_BUILDERS = {
    "mart_delay_by_route": delay_by_route,
    "mart_delay_by_hour": delay_by_hour,
    "mart_worst_stops": worst_stops,
    "mart_delay_summary": delay_summary,
}

# Reference SQL over any staging relation, named by what each mart computes.
def route_delay_sql(staging: str) -> str:
    return f"""
SELECT route_id, count(*) AS total_stops, {count_if('is_delayed')} AS delayed_stops,
       {mean2('delay_minutes')} AS avg_delay_minutes, max(delay_minutes) AS max_delay_minutes,
       {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct,
       {count_if("delay_category = 'severe'")} AS severe_count,
       {count_if("delay_category = 'moderate'")} AS moderate_count,
       {count_if("delay_category = 'minor'")} AS minor_count
FROM ({staging}) st GROUP BY route_id
"""


def hour_delay_sql(staging: str) -> str:
    return f"""
SELECT CAST(hour(ingested_at) AS INTEGER) AS hour_of_day, count(*) AS total_stops,
       {count_if('is_delayed')} AS delayed_stops, {mean2('delay_minutes')} AS avg_delay_minutes,
       {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct
FROM ({staging}) st GROUP BY 1
"""


def worst_stops_sql(staging: str) -> str:
    return f"""
SELECT * FROM (
  SELECT stop_id, route_id, count(*) AS total_observations, {mean2('delay_minutes')} AS avg_delay_minutes,
         max(delay_minutes) AS max_delay_minutes, {count_if("delay_category = 'severe'")} AS severe_count,
         {pct2(count_if("delay_category = 'severe'"), 'count(*)')} AS severe_rate_pct
  FROM ({staging}) st GROUP BY stop_id, route_id HAVING count(*) >= 10
) g ORDER BY avg_delay_minutes DESC, stop_id, route_id LIMIT 100
"""


def summary_sql(staging: str) -> str:
    return f"""
SELECT count(*) AS total_records, count(DISTINCT trip_id) AS total_trips,
       count(DISTINCT route_id) AS total_routes, count(DISTINCT stop_id) AS total_stops,
       {mean2('delay_minutes')} AS overall_avg_delay_minutes,
       {count_if('is_delayed')} AS total_delayed,
       {count_if("delay_category = 'severe'")} AS total_severe,
       {count_if("delay_category = 'moderate'")} AS total_moderate,
       {count_if("delay_category = 'minor'")} AS total_minor,
       {pct2(count_if('is_delayed'), 'count(*)')} AS overall_delay_rate_pct
FROM ({staging}) st
"""


DELAY_BY_ROUTE_SQL = route_delay_sql(STAGING_FROM_COPY)
DELAY_BY_HOUR_SQL = hour_delay_sql(STAGING_FROM_COPY)
WORST_STOPS_SQL = worst_stops_sql(STAGING_FROM_COPY)
DELAY_SUMMARY_SQL = summary_sql(STAGING_FROM_COPY)
