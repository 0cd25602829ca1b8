"""latewatch: public-transport punctuality analytics on Apache Spark.

Real-time trip-update feeds are decoded and flattened into stop-level
observations, landed on a message topic, parsed into an append-only Bronze
table, cleaned into a partitioned Silver table and exported to a warehouse
copy.  Reports (delay by route, by hour, worst stops, network KPIs and many
more), data-quality checks and audits are plain DataFrame functions, so the
same code runs as a batch job or inside Structured Streaming.
"""

from latewatch.settings import DelayRules, DEFAULT_RULES

__all__ = ["DelayRules", "DEFAULT_RULES"]
