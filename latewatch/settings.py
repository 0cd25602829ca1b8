"""Thresholds used by the cleaning rules and the reports."""

from __future__ import annotations

from dataclasses import dataclass

# The four delay categories, from earliest to latest.
CATEGORIES = ("on_time", "minor", "moderate", "severe")


@dataclass(frozen=True)
class DelayRules:
    """Cut-offs, in seconds unless stated otherwise.

    A delay of at most ``on_time_max`` is on time, at most ``minor_max`` minor,
    at most ``moderate_max`` moderate and anything else (an unknown delay
    included) severe.  A stop counts as delayed above ``delayed_above``.
    Silver keeps delays in ``[min_delay, max_delay]``.  The worst-stop report
    needs ``min_support`` observations per group and keeps ``top_k`` groups.
    """

    on_time_max: int = 0
    minor_max: int = 300
    moderate_max: int = 900
    delayed_above: int = 60
    min_delay: int = -3600
    max_delay: int = 7200
    min_support: int = 10
    top_k: int = 100


DEFAULT_RULES = DelayRules()
