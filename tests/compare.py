"""Helpers to compare a Spark result with DuckDB over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

RAW_TABLES = (
    "shoppers", "purchases", "order_lines", "order_payments", "order_reviews", "products",
    "sellers", "category_names", "marketing_leads", "closed_deals", "sentiment_lexicon",
)


def duckdb_rows(raw_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           if not isinstance(x, tuple) else (False, "t", str(x))
                                           for x in r))


def assert_same(spark_df, raw_dir: str, sql: str):
    cols, expected = duckdb_rows(raw_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
