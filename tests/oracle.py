"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TRANSIT_TABLES = ["topic_messages", "feed_snapshots", "feed_payloads", "transit_cleaned_copy"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TRANSIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def sql_rows(root: str, sql: str, columns):
    con = duck(root)
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, root: str, sql: str, columns=None, ordered: bool = False):
    cols = columns or spark_df.columns
    got = rows_of(spark_df, cols)
    want = sql_rows(root, sql, cols)
    if ordered:
        assert got == want
        return
    cg, cw = collections.Counter(got), collections.Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
