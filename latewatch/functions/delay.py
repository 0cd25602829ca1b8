"""Delay rules: category, minutes, the delayed flag and the plausible range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.settings import DEFAULT_RULES, DelayRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delay_category(seconds: Column | str, rules: DelayRules = DEFAULT_RULES) -> Column:
    """``on_time`` / ``minor`` / ``moderate`` / ``severe``; upper bounds inclusive.

    An unknown (NULL) delay falls through every comparison and is ``severe``.
    """
    s = _col(seconds)
    return (
        F.when(s <= rules.on_time_max, F.lit("on_time"))
        .when(s <= rules.minor_max, F.lit("minor"))
        .when(s <= rules.moderate_max, F.lit("moderate"))
        .otherwise(F.lit("severe"))
    )


def delay_minutes(seconds: Column | str) -> Column:
    """Seconds / 60 rounded to 2 decimals, halves away from zero.

    Exact integer arithmetic: the hundredths are ``sign(s) * ((200|s| + 60)
    div 120)``, so 1 second gives 0.02 and -1 second -0.02 on every engine.
    """
    s = _col(seconds).cast("long")
    k = F.call_function("div", F.lit(200) * F.abs(s) + F.lit(60), F.lit(120))
    return (F.when(s < 0, -k).otherwise(k) / F.lit(100.0)).cast("double")


def is_delayed(seconds: Column | str, rules: DelayRules = DEFAULT_RULES) -> Column:
    """True only above the threshold; an unknown delay is not delayed."""
    return F.coalesce(_col(seconds) > rules.delayed_above, F.lit(False))


def in_delay_range(seconds: Column | str, rules: DelayRules = DEFAULT_RULES) -> Column:
    """Plausible delays, both ends inclusive; NULL is not in range."""
    return F.coalesce(_col(seconds).between(rules.min_delay, rules.max_delay), F.lit(False))
