"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["visit_messages", "cart_messages", "visit_stats", "warehouse_stock", "global_stock",
          "score_snapshot", "relay_messages"]


def duck(tables_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, con, sql: str, columns: list[str] | None = None):
    """Assert equal columns and equal multisets of rows; return the row count."""
    got_cols = df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    if columns is not None:
        assert got_cols == columns, (got_cols, columns)
    assert got_cols == want_cols, (got_cols, want_cols)
    got = norm_rows(spark_rows(df))
    want = norm_rows(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark-only rows {extra}\nsql-only rows {missing}\n"
                             f"sizes {sum(got.values())} vs {sum(want.values())}")
    return sum(got.values())
