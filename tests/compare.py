"""Compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["triples", "dumps", "namespaces", "nt_lines", "changesets", "nation", "customer"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, columns, digits=6):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return Counter(tuple(_norm(v, digits) for v in r) for r in res)


def assert_same(df, con, sql, digits=6):
    cols = df.columns
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
