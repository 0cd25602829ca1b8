"""Exact, engine-independent rounding of means and rates.

A mean is ``round(sum / n, 2)`` with halves away from zero.  Averaging
doubles and rounding the result is not repeatable across engines or
partitionings, so both the mean and the rate are computed from integer sums:
with ``s`` hundredths summed over ``n`` values, the rounded mean in hundredths
is ``sign(s) * ((2|s| + n) div 2n)``.  The sums are plain ``sum`` aggregates,
so partial (map-side) aggregation absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hundredths(value: Column | str) -> Column:
    """A 2-decimal value as an exact integer count of hundredths."""
    return F.round(_col(value) * 100).cast("long")


def ratio_round2(numerator_hundredths: Column, count: Column) -> Column:
    """``numerator / count`` rounded to hundredths, halves away from zero, as DOUBLE.

    ``numerator_hundredths`` is an integer already scaled by 100.  A zero count
    gives NULL, and a result of zero is written ``0.0``, never ``-0.0``.
    """
    n = F.when(count != 0, count.cast("long"))
    s = numerator_hundredths.cast("long")
    q = F.call_function("div", F.lit(2) * F.abs(s) + n, F.lit(2) * n)
    signed = F.when(s < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast("double")


def rounded_mean(value: Column | str) -> Column:
    """Aggregate: exact mean of a 2-decimal column, rounded to 2 decimals."""
    v = _col(value)
    return ratio_round2(F.sum(hundredths(v)), F.count(v))


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true (NULL counts as false)."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")


def rounded_pct(matches: Column, total: Column) -> Column:
    """``100 * matches / total`` rounded to 2 decimals, halves away from zero."""
    return ratio_round2(matches.cast("long") * F.lit(10000), total)
