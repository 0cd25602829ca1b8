"""Reference SQL building blocks (DuckDB dialect) for testing the Spark plans.

Each report module states, beside its Spark code, the SQL that defines what
the report returns over the landed tables.  These helpers spell the shared
rules once: the staging model, the Silver cleaning and the exact rounding.
"""

from __future__ import annotations


def mean2(value: str) -> str:
    """Exact mean of a 2-decimal column rounded to 2 decimals, halves away from zero."""
    s = f"sum(CAST(round({value} * 100) AS BIGINT))"
    n = f"count({value})"
    return ratio2(s, n)


def ratio2(hundredths_sum: str, n: str) -> str:
    """``hundredths_sum / n`` rounded to hundredths, halves away from zero, as DOUBLE."""
    return (
        f"CAST((CASE WHEN ({hundredths_sum}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({hundredths_sum}) + ({n})) // (2 * nullif({n}, 0))) AS DOUBLE) / 100.0"
    )


def pct2(matches: str, n: str) -> str:
    """``100 * matches / n`` rounded to 2 decimals, halves away from zero."""
    return ratio2(f"CAST({matches} AS BIGINT) * 10000", n)


def count_if(predicate: str) -> str:
    return f"CAST(sum(CASE WHEN {predicate} THEN 1 ELSE 0 END) AS BIGINT)"


# Staging over the warehouse copy.
STAGING_FROM_COPY = r"""
SELECT trip_id, route_id, stop_id,
       CAST(stop_sequence AS INTEGER) AS stop_sequence,
       CAST(delay_seconds AS INTEGER) AS delay_seconds,
       CAST(delay_minutes AS DOUBLE) AS delay_minutes,
       delay_category,
       CASE lower(is_delayed) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_delayed,
       CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN try_cast(ingested_at AS TIMESTAMP) END AS ingested_at,
       CASE WHEN regexp_full_match(processed_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN try_cast(processed_at AS TIMESTAMP) END AS processed_at
FROM transit_cleaned_copy
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND trip_id <> ''
"""

# Bronze over the landed topic: the six payload fields, typed as the parser types them.
BRONZE_FROM_TOPIC = r"""
SELECT
  CASE WHEN json_type(j, '$.trip_id') IN ('VARCHAR') THEN json_extract_string(j, '$.trip_id')
       WHEN json_type(j, '$.trip_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.trip_id') END AS trip_id,
  CASE WHEN json_type(j, '$.route_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.route_id') END AS route_id,
  CASE WHEN json_type(j, '$.stop_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.stop_id') END AS stop_id,
  CASE WHEN json_type(j, '$.stop_sequence') IN ('BIGINT', 'UBIGINT')
            AND try_cast(json_extract_string(j, '$.stop_sequence') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.stop_sequence') AS INTEGER) END AS stop_sequence,
  CASE WHEN json_type(j, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
            AND try_cast(json_extract_string(j, '$.delay_seconds') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.delay_seconds') AS INTEGER) END AS delay_seconds,
  CASE WHEN json_type(j, '$.ingested_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(j, '$.ingested_at') END AS ingested_at,
  kafka_timestamp
FROM (
  SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j, kafka_timestamp
  FROM (SELECT decode(value) AS s, "timestamp" AS kafka_timestamp FROM topic_messages) m
) p
"""


def bronze_with_category(bronze: str = BRONZE_FROM_TOPIC) -> str:
    return f"""
SELECT *, CASE WHEN delay_seconds <= 0 THEN 'on_time' WHEN delay_seconds <= 300 THEN 'minor'
               WHEN delay_seconds <= 900 THEN 'moderate' ELSE 'severe' END AS delay_category
FROM ({bronze}) b
"""


BRONZE = bronze_with_category()

SILVER_NO_RUN_TIME = rf"""
SELECT trip_id,
       upper(trim(regexp_replace(route_id, '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')) AS route_id,
       trim(stop_id, ' ') AS stop_id,
       stop_sequence, delay_seconds,
       CAST(round(CAST(delay_seconds AS DECIMAL(12, 0)) / 60, 2) AS DOUBLE) AS delay_minutes,
       delay_category,
       delay_seconds > 60 AS is_delayed,
       CASE WHEN regexp_full_match(ingested_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
            THEN try_cast(replace(ingested_at, 'T', ' ') AS TIMESTAMP) END AS ingested_at,
       kafka_timestamp
FROM ({BRONZE}) b
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
  AND delay_seconds BETWEEN -3600 AND 7200
"""

STAGING_FROM_SILVER = f"SELECT * FROM ({SILVER_NO_RUN_TIME}) s WHERE trip_id <> ''"
