"""Reports over the staging view of the warehouse copy.

All of them are grouped aggregations over staging.  Measures are sums and
counts (partial aggregation absorbs hot routes); windows only ever run over
already aggregated rows, and the rolling window is split by day so that no
task holds a route's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.functions import (
    count_where,
    epoch_micros,
    hundredths,
    ratio_round2,
    rounded_mean,
    rounded_pct,
    utc_date,
    utc_hour,
)
from latewatch.operators.percentiles import exact_percentiles
from latewatch.plans.sql_text import STAGING_FROM_COPY, count_if, mean2, pct2, ratio2
from latewatch.plans.warehouse_models import warehouse_staging_view
from latewatch.settings import CATEGORIES, DEFAULT_RULES


def _rows():
    return F.count(F.lit(1))


def _staging(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_staging_view(spark, root)


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return _staging(spark, root).where(F.col("ingested_at").isNotNull())


def route_hour_delay_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Delay measures per exact route and UTC hour of the poll time."""
    s = _staging(spark, root)
    return s.groupBy("route_id", utc_hour("ingested_at").alias("hour_of_day")).agg(
        _rows().alias("total_stops"),
        count_where(F.col("is_delayed")).alias("delayed_stops"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
    )


def daily_route_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delay measures per UTC poll date and exact route."""
    s = _staging(spark, root)
    return s.groupBy(utc_date("ingested_at").alias("poll_date"), "route_id").agg(
        _rows().alias("total_stops"),
        count_where(F.col("is_delayed")).alias("delayed_stops"),
        count_where(F.col("delay_category") == "severe").alias("severe_count"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
    )


def route_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 95th percentile of delay minutes per route."""
    pct = exact_percentiles(_staging(spark, root), ["route_id"], "delay_minutes", {"p50": 50, "p90": 90, "p95": 95})
    return pct.select(
        "route_id",
        F.col("n").cast("long").alias("observations"),
        F.col("p50").alias("p50_delay_minutes"),
        F.col("p90").alias("p90_delay_minutes"),
        F.col("p95").alias("p95_delay_minutes"),
    )


VISIT = ["trip_id", "route_id", "stop_id", "poll_date"]


def final_delay_per_visit(timed: DataFrame) -> DataFrame:
    """One row per stop visit (trip, route, stop, UTC poll date) with its last reported delay.

    The latest report is ``max(struct(ingested_at, delay_seconds))``: the
    latest time, and the largest delay among reports at that time.
    """
    latest = F.max(F.struct(F.col("ingested_at"), F.col("delay_seconds"))).alias("_last")
    per = timed.groupBy(*[c for c in VISIT if c != "poll_date"], utc_date("ingested_at").alias("poll_date")).agg(
        _rows().alias("observations"), latest
    )
    return per.select(
        *VISIT,
        "observations",
        F.col("_last.ingested_at").alias("final_ingested_at"),
        F.col("_last.delay_seconds").alias("final_delay_seconds"),
    )


def stop_visit_final_delay(spark: SparkSession, root: str) -> DataFrame:
    """Repeated poll observations collapsed to one row per stop visit with its last delay."""
    return final_delay_per_visit(_timed(spark, root))


def trip_delay_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per trip and poll: stops reported and the delay change from first to last stop."""
    return delay_progression(_timed(spark, root))


def delay_progression(t: DataFrame) -> DataFrame:
    """The delay change from first to last stop of each trip and poll in timed observations."""
    seq = F.col("stop_sequence")
    known = seq.isNotNull()
    first = F.min(F.when(known, F.struct(seq.alias("s"), (-F.col("delay_seconds").cast("long")).alias("neg_d"))))
    last = F.max(F.when(known, F.struct(seq.alias("s"), F.col("delay_seconds").alias("d"))))
    per = t.groupBy("trip_id", "route_id", "ingested_at").agg(
        _rows().alias("stops"), first.alias("_first"), last.alias("_last")
    )
    return per.select(
        "trip_id",
        "route_id",
        "ingested_at",
        "stops",
        F.col("_first.s").alias("first_sequence"),
        F.col("_last.s").alias("last_sequence"),
        (-F.col("_first.neg_d")).cast("int").alias("first_delay_seconds"),
        F.col("_last.d").alias("last_delay_seconds"),
        (F.col("_last.d") + F.col("_first.neg_d")).cast("int").alias("delay_gain_seconds"),
    )


def top_routes_per_day(spark: SparkSession, root: str, k: int = 10, min_observations: int = 20) -> DataFrame:
    """Each day's ``k`` latest-running routes among routes with enough observations that day."""
    t = _timed(spark, root)
    per = t.groupBy(utc_date("ingested_at").alias("poll_date"), "route_id").agg(
        _rows().alias("observations"), rounded_mean("delay_minutes").alias("avg_delay_minutes")
    )
    per = per.where(F.col("observations") >= min_observations)
    w = Window.partitionBy("poll_date").orderBy(F.desc("avg_delay_minutes"), F.asc("route_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("poll_date", "rank", "route_id", "observations", "avg_delay_minutes")


def route_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Share of each delay category per route, one column per category."""
    s = _staging(spark, root)
    return s.groupBy("route_id").agg(
        _rows().alias("total_stops"),
        *[rounded_pct(count_where(F.col("delay_category") == c), _rows()).alias(f"{c}_pct") for c in CATEGORIES],
    )


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Delay by ISO weekday (1 Monday .. 7 Sunday) and UTC hour of the poll time."""
    t = _timed(spark, root)
    weekday = (F.weekday(utc_date("ingested_at")) + 1).cast("int")
    return t.groupBy(weekday.alias("weekday"), utc_hour("ingested_at").alias("hour_of_day")).agg(
        _rows().alias("total_stops"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
    )


def early_running_report(spark: SparkSession, root: str) -> DataFrame:
    """Per route: how often and how far vehicles run ahead of schedule."""
    s = _staging(spark, root)
    early = count_where(F.col("delay_seconds") < 0)
    return s.groupBy("route_id").agg(
        _rows().alias("total_stops"),
        early.alias("early_stops"),
        rounded_pct(early, _rows()).alias("early_pct"),
        F.min("delay_minutes").alias("earliest_minutes"),
    )


def approx_distinct_trips_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct trips per UTC poll date, from one mergeable sketch per day.

    The sketch holds up to 2**14 trips, so smaller days are counted exactly.
    """
    t = _timed(spark, root)
    return t.groupBy(utc_date("ingested_at").alias("poll_date")).agg(
        _rows().alias("observations"),
        F.theta_sketch_estimate(F.theta_sketch_agg("trip_id", 14)).alias("approx_trips"),
    )


def approx_route_median_delay(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median delay per route from a mergeable quantile sketch."""
    s = _staging(spark, root)
    return s.groupBy("route_id").agg(
        _rows().alias("observations"),
        F.percentile_approx("delay_minutes", 0.5, accuracy).cast("double").alias("approx_median_minutes"),
    )


def route_visit_weighted_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per route: mean delay over observations and over distinct stop visits, in one pass.

    Rows are grouped per visit once; the observation mean is then summed
    from the visits' row counts and hundredths, the visit mean from their
    final delays.
    """
    t = _timed(spark, root)
    per_visit = t.groupBy(*[c for c in VISIT if c != "poll_date"], utc_date("ingested_at").alias("poll_date")).agg(
        _rows().alias("_n"),
        F.sum(hundredths("delay_minutes")).alias("_h"),
        F.max(F.struct(F.col("ingested_at"), F.col("delay_seconds"))).alias("_last"),
    )
    by_route = per_visit.groupBy("route_id").agg(
        F.sum("_n").cast("long").alias("observations"),
        _rows().alias("visits"),
        F.sum("_h").alias("_h"),
        F.sum(F.col("_last.delay_seconds")).cast("long").alias("_final"),
    )
    # mean of final_delay_seconds / 60 in hundredths is 100 * S / (60 * v) = 5 * S / (3 * v)
    return by_route.select(
        "route_id",
        "observations",
        "visits",
        ratio_round2(F.col("_h"), F.col("observations")).alias("observation_avg_minutes"),
        ratio_round2(F.col("_final") * 5, F.col("visits") * 3).alias("visit_avg_minutes"),
    )


def network_delay_timeseries(spark: SparkSession, root: str, bucket_minutes: int = 15) -> DataFrame:
    """Network delay per fifteen-minute bucket of poll time (UTC); empty buckets absent."""
    t = _timed(spark, root)
    width = bucket_minutes * 60 * 1_000_000
    us = epoch_micros("ingested_at")
    start_us = us - F.pmod(us, F.lit(width))
    bucket = F.timestamp_add("MICROSECOND", start_us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return t.groupBy(bucket.alias("bucket_start")).agg(
        _rows().alias("observations"),
        count_where(F.col("is_delayed")).alias("delayed_stops"),
        rounded_mean("delay_minutes").alias("avg_delay_minutes"),
        rounded_pct(count_where(F.col("is_delayed")), _rows()).alias("delay_rate_pct"),
    )


def rolling_mean_by_time(
    per_time: DataFrame, key: str, time_col: str, count_col: str, hundredths_col: str, window_minutes: int
) -> DataFrame:
    """Trailing-window sums over pre-aggregated ``(key, time)`` rows, split by day.

    Each row is placed in its own UTC day and, when it falls within the last
    ``window_minutes`` of a day, also in the next day; the range window then
    runs per (key, day), so no task ever holds a key's whole history.
    """
    span = window_minutes * 60 * 1_000_000
    day_us = 86_400 * 1_000_000
    us = epoch_micros(time_col)
    rows = per_time.withColumn("_us", us)
    home = F.floor(F.col("_us") / F.lit(day_us))
    spill = F.floor((F.col("_us") + F.lit(span)) / F.lit(day_us))
    placed = rows.withColumn("_home", home).withColumn(
        "_day", F.explode(F.array_distinct(F.array(home, spill)))
    )
    w = Window.partitionBy(key, "_day").orderBy("_us").rangeBetween(-span, 0)
    summed = placed.withColumn("_wn", F.sum(count_col).over(w)).withColumn("_wh", F.sum(hundredths_col).over(w))
    return summed.where(F.col("_day") == F.col("_home")).drop("_us", "_home", "_day")


def route_rolling_hour_delay(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame:
    """Per route and poll time t: mean delay over the route's rows in [t - 60 min, t]."""
    t = _timed(spark, root)
    per = t.groupBy("route_id", "ingested_at").agg(
        _rows().alias("_n"), F.sum(hundredths("delay_minutes")).alias("_h")
    )
    rolled = rolling_mean_by_time(per, "route_id", "ingested_at", "_n", "_h", window_minutes)
    return rolled.select(
        "route_id",
        "ingested_at",
        F.col("_wn").cast("long").alias("window_observations"),
        ratio_round2(F.col("_wh"), F.col("_wn")).alias("window_avg_minutes"),
    )


def worst_stops_any_route(spark: SparkSession, root: str) -> DataFrame:
    """Top stops by rounded mean delay over all routes serving them (at least 10 observations)."""
    rules = DEFAULT_RULES
    s = _staging(spark, root)
    return (
        s.groupBy("stop_id")
        .agg(
            _rows().alias("total_observations"),
            F.count_distinct("route_id").alias("routes"),
            rounded_mean("delay_minutes").alias("avg_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
        .where(F.col("total_observations") >= rules.min_support)
        .orderBy(F.desc("avg_delay_minutes"), F.asc("stop_id"))
        .limit(rules.top_k)
    )


def stop_route_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per exact stop id: distinct routes, distinct trips and observations."""
    s = _staging(spark, root)
    return s.groupBy("stop_id").agg(
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("trip_id").alias("trips"),
        _rows().alias("observations"),
    )


def on_time_performance(spark: SparkSession, root: str, early_limit: int = -60, late_limit: int = 300) -> DataFrame:
    """Per route: share of observations inside the on-time window (at most 1 min early, 5 min late).

    The usual transit punctuality measure: early running counts against a
    route as much as late running, unlike the mean delay.
    """
    s = _staging(spark, root)
    d = F.col("delay_seconds")
    inside = count_where(d.between(early_limit, late_limit))
    return s.groupBy("route_id").agg(
        _rows().alias("total_stops"),
        inside.alias("on_time_stops"),
        count_where(d < early_limit).alias("early_stops"),
        count_where(d > late_limit).alias("late_stops"),
        rounded_pct(inside, _rows()).alias("on_time_pct"),
    )


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide observations per whole minute of delay (floor of seconds / 60), with their share.

    The share's denominator comes from a window over the histogram rows,
    one per minute of delay, so it stays small whatever the row count.
    """
    s = _staging(spark, root)
    per = s.groupBy(F.floor(F.col("delay_seconds") / F.lit(60)).cast("int").alias("delay_minute")).agg(
        _rows().alias("observations")
    )
    total = F.sum("observations").over(Window.partitionBy())
    return per.select("delay_minute", "observations", rounded_pct(F.col("observations"), total).alias("share_pct"))


def stop_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trip updates that left out stops: ``missing_stops`` per trip, route and poll.

    A stop is missing from a poll if the trip reports it in the poll before
    and in the poll after, on the same UTC date, but not in this one: a sign
    of a truncated update.  Sequence 0 means that the feed set none.
    """
    trip = ["trip_id", "route_id", "poll_date"]
    t = _timed(spark, root).where(F.col("stop_sequence") > 0).withColumn("poll_date", utc_date("ingested_at"))
    polls = Window.partitionBy(*trip).orderBy("ingested_at")
    ranked = (
        t.select(*trip, "ingested_at", "stop_sequence").distinct()
        .withColumn("_poll", F.dense_rank().over(polls))
        .withColumn("_later", F.lead("_poll").over(Window.partitionBy(*trip, "stop_sequence").orderBy("_poll")))
    )
    left_out = ranked.where(F.col("_later") == F.col("_poll") + 2).groupBy(*trip, (F.col("_poll") + 1).alias("_poll")).agg(
        _rows().alias("missing_stops"))
    return left_out.join(ranked.select(*trip, "_poll", "ingested_at").distinct(), [*trip, "_poll"]).select(
        "trip_id", "route_id", "ingested_at", "missing_stops")


def route_delay_build_up(spark: SparkSession, root: str, gain_threshold: int = 60) -> DataFrame:
    """Per route: how much delay trips gain from their first to their last reported stop.

    Over trip updates reporting at least two distinct sequences:
    ``avg_gain_minutes`` is the exact mean gain in minutes (rounded to 2
    decimals, halves away from zero) and ``gaining_pct`` the share of
    updates gaining more than a minute.  Sequence 0, which means that the
    feed set none, is no stop position.
    """
    numbered = _timed(spark, root).where(F.col("stop_sequence") > 0)
    prog = delay_progression(numbered).where(F.col("first_sequence") < F.col("last_sequence"))
    gain = F.col("delay_gain_seconds")
    gaining = count_where(gain > gain_threshold)
    return prog.groupBy("route_id").agg(
        _rows().alias("trip_updates"),
        ratio_round2(F.sum(gain).cast("long") * 5, _rows() * 3).alias("avg_gain_minutes"),
        gaining.alias("gaining_updates"),
        rounded_pct(gaining, _rows()).alias("gaining_pct"),
    )


def severe_delay_recovery(spark: SparkSession, root: str, recovered_at_most: int = 300) -> DataFrame:
    """Per route: stop visits once reported severely late, and how many made the delay up.

    A visit (trip, route, stop, UTC poll date) is severe when any report of
    it exceeds the moderate limit (15 minutes); it recovered when its last
    report (latest time, largest delay among ties) is at most 5 minutes late.
    """
    rules = DEFAULT_RULES
    t = _timed(spark, root)
    per_visit = t.groupBy(*[c for c in VISIT if c != "poll_date"], utc_date("ingested_at").alias("poll_date")).agg(
        F.max("delay_seconds").alias("_worst"),
        F.max(F.struct(F.col("ingested_at"), F.col("delay_seconds"))).alias("_last"),
    )
    severe = per_visit.where(F.col("_worst") > rules.moderate_max)
    recovered = count_where(F.col("_last.delay_seconds") <= recovered_at_most)
    return severe.groupBy("route_id").agg(
        _rows().alias("severe_visits"),
        recovered.alias("recovered_visits"),
        rounded_pct(recovered, _rows()).alias("recovered_pct"),
    )


# Reference SQL (DuckDB) over the landed tables, one constant per report.
_STG = STAGING_FROM_COPY
_TIMED = f"SELECT * FROM ({STAGING_FROM_COPY}) s WHERE ingested_at IS NOT NULL"

ROUTE_HOUR_MATRIX_SQL = f"""
SELECT route_id, CAST(hour(ingested_at) AS INTEGER) AS hour_of_day, count(*) AS total_stops,
       {count_if('is_delayed')} AS delayed_stops, {mean2('delay_minutes')} AS avg_delay_minutes,
       {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct
FROM ({_STG}) st GROUP BY 1, 2
"""

DAILY_ROUTE_TREND_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS poll_date, route_id, count(*) AS total_stops,
       {count_if('is_delayed')} AS delayed_stops, {count_if("delay_category = 'severe'")} AS severe_count,
       {mean2('delay_minutes')} AS avg_delay_minutes, {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct
FROM ({_STG}) st GROUP BY 1, 2
"""


def _disc_percentile_sql(source: str, key: str, value: str, percents: dict[str, int]) -> str:
    picks = ", ".join(
        f"min(CASE WHEN cum >= (({p} * n + 99) // 100) THEN {value} END) AS {name}" for name, p in percents.items()
    )
    return f"""
SELECT {key}, max(n) AS n, {picks} FROM (
  SELECT {key}, {value}, sum(c) OVER (PARTITION BY {key} ORDER BY {value} ROWS UNBOUNDED PRECEDING) AS cum,
         sum(c) OVER (PARTITION BY {key}) AS n
  FROM (SELECT {key}, {value}, count(*) AS c FROM ({source}) x WHERE {value} IS NOT NULL GROUP BY 1, 2) h
) w GROUP BY {key}
"""


ROUTE_PERCENTILES_SQL = f"""
SELECT route_id, CAST(n AS BIGINT) AS observations, p50 AS p50_delay_minutes, p90 AS p90_delay_minutes,
       p95 AS p95_delay_minutes
FROM ({_disc_percentile_sql(_STG, 'route_id', 'delay_minutes', {'p50': 50, 'p90': 90, 'p95': 95})}) q
"""

STOP_VISIT_FINAL_SQL = f"""
SELECT trip_id, route_id, stop_id, poll_date, observations, l.t AS final_ingested_at, l.d AS final_delay_seconds
FROM (
  SELECT trip_id, route_id, stop_id, CAST(ingested_at AS DATE) AS poll_date, count(*) AS observations,
         max(struct_pack(t := ingested_at, d := delay_seconds)) AS l
  FROM ({_TIMED}) s GROUP BY 1, 2, 3, 4
) v
"""

TRIP_PROGRESSION_SQL = f"""
SELECT trip_id, route_id, ingested_at, stops, f.s AS first_sequence, l.s AS last_sequence,
       CAST(-f.nd AS INTEGER) AS first_delay_seconds, l.d AS last_delay_seconds,
       CAST(l.d + f.nd AS INTEGER) AS delay_gain_seconds
FROM (
  SELECT trip_id, route_id, ingested_at, count(*) AS stops,
         min(CASE WHEN stop_sequence IS NOT NULL THEN struct_pack(s := stop_sequence, nd := -delay_seconds) END) AS f,
         max(CASE WHEN stop_sequence IS NOT NULL THEN struct_pack(s := stop_sequence, d := delay_seconds) END) AS l
  FROM ({_TIMED}) t GROUP BY 1, 2, 3
) g
"""

TOP_ROUTES_PER_DAY_SQL = f"""
SELECT poll_date, CAST(rank AS INTEGER) AS rank, route_id, observations, avg_delay_minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_date ORDER BY avg_delay_minutes DESC, route_id) AS rank FROM (
    SELECT CAST(ingested_at AS DATE) AS poll_date, route_id, count(*) AS observations,
           {mean2('delay_minutes')} AS avg_delay_minutes
    FROM ({_TIMED}) t GROUP BY 1, 2 HAVING count(*) >= 20
  ) d
) r WHERE rank <= 10
"""

ROUTE_CATEGORY_PIVOT_SQL = f"""
SELECT route_id, count(*) AS total_stops,
       {pct2(count_if("delay_category = 'on_time'"), 'count(*)')} AS on_time_pct,
       {pct2(count_if("delay_category = 'minor'"), 'count(*)')} AS minor_pct,
       {pct2(count_if("delay_category = 'moderate'"), 'count(*)')} AS moderate_pct,
       {pct2(count_if("delay_category = 'severe'"), 'count(*)')} AS severe_pct
FROM ({_STG}) st GROUP BY route_id
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow(CAST(ingested_at AS DATE)) AS INTEGER) AS weekday, CAST(hour(ingested_at) AS INTEGER) AS hour_of_day,
       count(*) AS total_stops, {mean2('delay_minutes')} AS avg_delay_minutes,
       {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct
FROM ({_TIMED}) t GROUP BY 1, 2
"""

EARLY_RUNNING_SQL = f"""
SELECT route_id, count(*) AS total_stops, {count_if('delay_seconds < 0')} AS early_stops,
       {pct2(count_if('delay_seconds < 0'), 'count(*)')} AS early_pct, min(delay_minutes) AS earliest_minutes
FROM ({_STG}) st GROUP BY route_id
"""

ROUTE_VISIT_WEIGHTED_SQL = f"""
SELECT o.route_id, o.observations, v.visits, o.observation_avg_minutes, v.visit_avg_minutes FROM (
  SELECT route_id, count(*) AS observations, {mean2('delay_minutes')} AS observation_avg_minutes
  FROM ({_TIMED}) t GROUP BY route_id
) o JOIN (
  SELECT route_id, count(*) AS visits,
         {ratio2('CAST(sum(final_delay_seconds) AS BIGINT) * 5', 'count(*) * 3')} AS visit_avg_minutes
  FROM ({STOP_VISIT_FINAL_SQL}) f GROUP BY route_id
) v ON o.route_id = v.route_id
"""

NETWORK_TIMESERIES_SQL = f"""
SELECT make_timestamp(CAST(epoch_us(ingested_at) - (epoch_us(ingested_at) % 900000000) AS BIGINT)) AS bucket_start,
       count(*) AS observations, {count_if('is_delayed')} AS delayed_stops,
       {mean2('delay_minutes')} AS avg_delay_minutes, {pct2(count_if('is_delayed'), 'count(*)')} AS delay_rate_pct
FROM ({_TIMED}) t GROUP BY 1
"""

ROUTE_ROLLING_HOUR_SQL = f"""
SELECT route_id, ingested_at, CAST(wn AS BIGINT) AS window_observations, {ratio2('wh', 'wn')} AS window_avg_minutes FROM (
  SELECT route_id, ingested_at,
         sum(n) OVER w AS wn, sum(h) OVER w AS wh
  FROM (
    SELECT route_id, ingested_at, count(*) AS n, sum(CAST(round(delay_minutes * 100) AS BIGINT)) AS h
    FROM ({_TIMED}) t GROUP BY 1, 2
  ) p
  WINDOW w AS (PARTITION BY route_id ORDER BY ingested_at RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW)
) r
"""

WORST_STOPS_ANY_ROUTE_SQL = f"""
SELECT stop_id, count(*) AS total_observations, count(DISTINCT route_id) AS routes,
       {mean2('delay_minutes')} AS avg_delay_minutes, max(delay_minutes) AS max_delay_minutes
FROM ({_STG}) st GROUP BY stop_id HAVING count(*) >= 10
ORDER BY avg_delay_minutes DESC, stop_id LIMIT 100
"""

STOP_ROUTE_COVERAGE_SQL = f"""
SELECT stop_id, count(DISTINCT route_id) AS routes, count(DISTINCT trip_id) AS trips, count(*) AS observations
FROM ({_STG}) st GROUP BY stop_id
"""

STAGING_VIEW_SQL = STAGING_FROM_COPY

ON_TIME_PERFORMANCE_SQL = f"""
SELECT route_id, count(*) AS total_stops, {count_if('delay_seconds BETWEEN -60 AND 300')} AS on_time_stops,
       {count_if('delay_seconds < -60')} AS early_stops, {count_if('delay_seconds > 300')} AS late_stops,
       {pct2(count_if('delay_seconds BETWEEN -60 AND 300'), 'count(*)')} AS on_time_pct
FROM ({_STG}) st GROUP BY route_id
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT delay_minute, observations, {pct2('observations', 'sum(observations) OVER ()')} AS share_pct FROM (
  SELECT CAST(floor(delay_seconds / 60) AS INTEGER) AS delay_minute, count(*) AS observations
  FROM ({_STG}) st GROUP BY 1
) h
"""

STOP_SEQUENCE_GAPS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT trip_id, route_id, CAST(ingested_at AS DATE) AS d, ingested_at, stop_sequence AS q
  FROM ({_TIMED}) t WHERE stop_sequence > 0
), polls AS (
  SELECT *, lag(ingested_at) OVER w AS before, lead(ingested_at) OVER w AS after
  FROM (SELECT DISTINCT trip_id, route_id, d, ingested_at FROM seen) p
  WINDOW w AS (PARTITION BY trip_id, route_id, d ORDER BY ingested_at)
)
SELECT p.trip_id, p.route_id, p.ingested_at, count(*) AS missing_stops
FROM polls p
JOIN seen b ON b.trip_id = p.trip_id AND b.route_id = p.route_id AND b.ingested_at = p.before
JOIN seen a ON a.trip_id = p.trip_id AND a.route_id = p.route_id AND a.ingested_at = p.after AND a.q = b.q
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.trip_id = p.trip_id AND s.route_id = p.route_id
                  AND s.ingested_at = p.ingested_at AND s.q = b.q)
GROUP BY 1, 2, 3
"""

ROUTE_DELAY_BUILD_UP_SQL = f"""
SELECT route_id, count(*) AS trip_updates,
       {ratio2('CAST(sum(delay_gain_seconds) AS BIGINT) * 5', 'count(*) * 3')} AS avg_gain_minutes,
       {count_if('delay_gain_seconds > 60')} AS gaining_updates,
       {pct2(count_if('delay_gain_seconds > 60'), 'count(*)')} AS gaining_pct
FROM ({TRIP_PROGRESSION_SQL.replace("GROUP BY 1, 2, 3", "WHERE stop_sequence > 0 GROUP BY 1, 2, 3")}) p
WHERE first_sequence < last_sequence GROUP BY route_id
"""

SEVERE_DELAY_RECOVERY_SQL = f"""
SELECT route_id, count(*) AS severe_visits, {count_if('l.d <= 300')} AS recovered_visits,
       {pct2(count_if('l.d <= 300'), 'count(*)')} AS recovered_pct
FROM (
  SELECT trip_id, route_id, stop_id, CAST(ingested_at AS DATE) AS poll_date, max(delay_seconds) AS worst,
         max(struct_pack(t := ingested_at, d := delay_seconds)) AS l
  FROM ({_TIMED}) t GROUP BY 1, 2, 3, 4
) v WHERE worst > 900 GROUP BY route_id
"""
