"""Declarative data checks: not-null, unique and accepted values.

Each check returns its failing rows (or values) as a DataFrame, and the
report runs all declared checks with one aggregation per checked table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.settings import CATEGORIES


class QualityCheckFailed(RuntimeError):
    """Raised when a check of severity 'error' finds failures."""

    def __init__(self, failing_rows):
        self.failing = failing_rows
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failing_rows)
        super().__init__(f"data checks failed: {names}")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL key values that occur more than once, with their count ``n``."""
    keys = [F.col(c) for c in columns]
    present = None
    for k in keys:
        present = k.isNotNull() if present is None else present & k.isNotNull()
    return df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values=CATEGORIES) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match) with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


# The ten checks: (model, column, check, severity).
DECLARED_CHECKS = [
    ("stg_transit_cleaned", "trip_id", "not_null", "error"),
    ("stg_transit_cleaned", "route_id", "not_null", "error"),
    ("stg_transit_cleaned", "stop_id", "not_null", "error"),
    ("stg_transit_cleaned", "delay_category", "not_null", "error"),
    ("stg_transit_cleaned", "delay_category", "accepted_values", "warn"),
    ("mart_delay_by_route", "route_id", "not_null", "error"),
    ("mart_delay_by_route", "route_id", "unique", "error"),
    ("mart_delay_by_hour", "hour_of_day", "not_null", "error"),
    ("mart_delay_by_hour", "hour_of_day", "unique", "error"),
    ("mart_worst_stops", "stop_id", "not_null", "error"),
]


def _failure_count(check: str, column: str, df: DataFrame) -> Column:
    c = F.col(column)
    if check == "not_null":
        return F.sum(F.when(c.isNull(), 1).otherwise(0))
    if check == "accepted_values":
        return F.count_distinct(F.when(~c.isin(list(CATEGORIES)), c))
    raise ValueError(check)


def quality_report(staging: DataFrame, built: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(model, column_name, check_name, severity, failures, status)``, one row per check.

    not_null counts NULL rows; unique counts distinct non-NULL values seen more
    than once; accepted_values counts distinct non-NULL values outside the four
    categories.  status is 'pass' with no failures, else 'warn' or 'fail' by
    severity.
    """
    tables = {"stg_transit_cleaned": staging, **built}
    parts = []
    for model in dict.fromkeys(m for m, *_ in checks):
        mine = [(col, chk, sev) for m, col, chk, sev in checks if m == model]
        df = tables[model]
        simple = [(col, chk, sev) for col, chk, sev in mine if chk != "unique"]
        if simple:
            aggs = [_failure_count(chk, col, df).cast("long").alias(f"_f{i}") for i, (col, chk, _) in enumerate(simple)]
            row = df.agg(*aggs)
            stack = [
                F.struct(
                    F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit(chk).alias("check_name"),
                    F.lit(sev).alias("severity"), F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("long").alias("failures"),
                )
                for i, (col, chk, sev) in enumerate(simple)
            ]
            parts.append(row.select(F.explode(F.array(*stack)).alias("_r")).select("_r.*"))
        for col, chk, sev in mine:
            if chk == "unique":
                dup = check_unique(df, [col]).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                parts.append(
                    dup.select(
                        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit(chk).alias("check_name"),
                        F.lit(sev).alias("severity"), "failures",
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return report.withColumn("status", status)
