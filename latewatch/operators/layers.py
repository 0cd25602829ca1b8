"""The Bronze, Silver and staging layers.

Every function here is a narrow transformation (filters and projections
only, no shuffle, no Python), so each layer runs as one whole-stage-codegen
span and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewatch.functions import (
    delay_category,
    delay_minutes,
    in_delay_range,
    is_delayed,
    normalize_route,
    parse_iso_time,
    parse_text_time,
    trim_stop,
    utc_wall_clock,
)
from latewatch.schemas import PAYLOAD_SCHEMA, SILVER_COLUMNS
from latewatch.settings import DEFAULT_RULES, DelayRules

ID_COLUMNS = ["trip_id", "route_id", "stop_id"]


# Strict JSON: no single-quoted strings and no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Put behind every payload before it is parsed; no message has this key.
PAYLOAD_END = "end of payload"


def _may_nest(text: Column) -> Column:
    """Whether some value in a JSON object may be a boolean, object or array; a quick test that errs on the safe side."""
    # Cut as bytes, which costs less than finding the third character.
    inside = F.substring(text.cast("binary"), 3, 2**31 - 1).cast("string")
    return inside.contains("{") | text.contains("[") | text.contains("true") | text.contains("false")


def _is_nested(text: Column, typed: Column, value: Column, name: str) -> Column:
    """Whether ``value``, read as text under ``name``, is a JSON boolean, object or array.

    ``typed`` is the message with the types of its values.  It is NULL if a key
    occurs twice; then the character after the key tells.
    """
    kind = F.schema_of_variant(F.try_variant_get(typed, f"$.{name}", "variant"))
    seen = value.rlike(r"^([\[{]|true$|false$)") & text.rlike(rf'"{name}"\s*:\s*[\[{{tf]')
    return F.coalesce(F.when(typed.isNull(), seen).otherwise(kind.rlike("^(BOOLEAN|ARRAY|OBJECT)")), F.lit(False))


def parse_messages(messages: DataFrame, *carry: Column | str) -> DataFrame:
    """The six payload fields of every message, and the columns to ``carry``.

    ``value`` is read as UTF-8 JSON.  A wrong-typed field (a quoted number, a
    fraction, an integer beyond 32 bits; a boolean, object or array for a
    text) is NULL on its own.  Text that is not exactly one JSON object gives
    all fields NULL; unknown keys are ignored.

    The text is parsed as an array in which a marker follows it.  Only one
    complete object leaves the marker as the second of two elements: text that
    closes the array early hides it, and any more elements push it back.

    The few messages that may hold a boolean, object or array are parsed once
    more, with the types of their values.

    What was parsed passes through a one-element ``explode``.  Filters on the
    fields then stay above it; pushed below, each would run a parser of its own.
    The parser itself runs before the ``explode``, as Spark compiles projections.
    """
    text = F.col("value").cast("string")
    marked = T.ArrayType(T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField(PAYLOAD_END, T.IntegerType())]))
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{PAYLOAD_END}":1}}]')), marked, STRICT_JSON)
    nested = F.when(_may_nest(text), F.struct(text.alias("text"), F.try_parse_json(text).alias("typed")))
    read = messages.select(*carry, elements.alias("_elements"), nested.alias("_nested"))
    parsed = read.select("*", F.explode(F.array(F.struct(
        F.col("_elements").alias("elements"), F.col("_nested").alias("nested")))).alias("_parsed")).drop("_elements", "_nested")
    first, second = F.get("_parsed.elements", F.lit(0)), F.get("_parsed.elements", F.lit(1))
    whole = (F.size("_parsed.elements") == 2) & (second[PAYLOAD_END] == 1)

    def field(name: str, kind: T.DataType) -> Column:
        if kind == T.StringType():
            is_nested = _is_nested(F.col("_parsed.nested.text"), F.col("_parsed.nested.typed"), first[name], name)
            whole_text = whole & (F.col("_parsed.nested").isNull() | ~is_nested)
            return F.when(whole_text, first[name]).alias(name)
        return F.when(whole, first[name]).alias(name)

    carried = [name for name in parsed.columns if name != "_parsed"]
    return parsed.select(*[field(f.name, f.dataType) for f in PAYLOAD_SCHEMA.fields], *carried)


def bronze_layer(messages: DataFrame, rules: DelayRules = DEFAULT_RULES) -> DataFrame:
    """Topic messages to Bronze: one row per message, none dropped.

    Columns: the six payload fields, ``kafka_timestamp`` (the message time) and
    ``delay_category``.
    """
    parsed = parse_messages(messages, F.col("timestamp").alias("kafka_timestamp"))
    return parsed.withColumn("delay_category", delay_category("delay_seconds", rules))


def run_time_literal(run_time: _dt.datetime | None = None) -> Column:
    """The run time as a UTC TIMESTAMP_NTZ literal, one value for a whole write."""
    if run_time is None:
        run_time = _dt.datetime.now(_dt.timezone.utc)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")


def silver_keep(rules: DelayRules = DEFAULT_RULES) -> Column:
    """The Silver filter: all three ids present and a plausible delay."""
    ids_present = F.lit(True)
    for name in ID_COLUMNS:
        ids_present = ids_present & F.col(name).isNotNull()
    return ids_present & in_delay_range("delay_seconds", rules)


def silver_layer(
    bronze: DataFrame,
    rules: DelayRules = DEFAULT_RULES,
    processed_at: Column | _dt.datetime | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Bronze to Silver: drop NULL ids and implausible delays, clean, derive.

    Routes are normalised, stops trimmed, trip ids left as they are.
    ``processed_at`` defaults to the current UTC time, one value per write.
    ``carry`` names Bronze columns (such as ``kafka_timestamp``) kept after
    the ten Silver columns.
    """
    if processed_at is None or isinstance(processed_at, _dt.datetime):
        processed_at = run_time_literal(processed_at)
    kept = bronze.where(silver_keep(rules))
    return kept.select(
        F.col("trip_id"),
        normalize_route("route_id").alias("route_id"),
        trim_stop("stop_id").alias("stop_id"),
        F.col("stop_sequence"),
        F.col("delay_seconds"),
        delay_minutes("delay_seconds").alias("delay_minutes"),
        F.col("delay_category"),
        is_delayed("delay_seconds", rules).alias("is_delayed"),
        parse_iso_time("ingested_at").alias("ingested_at"),
        processed_at.alias("processed_at"),
        *carry,
    )


def micro_batch_time() -> Column:
    """The current time as UTC TIMESTAMP_NTZ; one value per query or micro-batch."""
    return utc_wall_clock(F.current_timestamp())


def staging_keep() -> Column:
    """The staging filter: three ids present and a non-empty trip id."""
    return (
        F.col("trip_id").isNotNull()
        & F.col("route_id").isNotNull()
        & F.col("stop_id").isNotNull()
        & (F.col("trip_id") != F.lit(""))
    )


def staging_from_silver(silver: DataFrame) -> DataFrame:
    """Staging read straight from Silver: rows with an empty trip id dropped."""
    return silver.where(staging_keep()).select(*SILVER_COLUMNS)


def staging_from_warehouse(copy: DataFrame) -> DataFrame:
    """Staging over the warehouse copy: the staging filter, then the text columns typed.

    ``is_delayed`` 'True'/'False' (any case) to BOOLEAN, anything else NULL;
    both times from 'YYYY-MM-DD HH:MM:SS[.f]' text, anything else ('NaT') NULL.
    Column names are matched case-insensitively.
    """
    lowered = copy.toDF(*[c.lower() for c in copy.columns])
    flag = F.lower(F.col("is_delayed"))
    return lowered.where(staging_keep()).select(
        "trip_id",
        "route_id",
        "stop_id",
        F.col("stop_sequence").cast("int").alias("stop_sequence"),
        F.col("delay_seconds").cast("int").alias("delay_seconds"),
        F.col("delay_minutes").cast("double").alias("delay_minutes"),
        "delay_category",
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False)).alias("is_delayed"),
        parse_text_time("ingested_at").alias("ingested_at"),
        parse_text_time("processed_at").alias("processed_at"),
    )


def preview_rows(layer: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a layer (Bronze or Silver) for a quick look; each row at most once."""
    return layer.limit(n)
