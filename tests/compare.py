"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("actors_raw", "extracted_cells", "associations", "legal_units", "establishments",
          "registry_history", "communes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalised(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff(expected: list[tuple], actual: list[tuple], ordered: bool = False) -> str:
    e, a = normalised(expected), normalised(actual)
    if ordered:
        return "" if e == a else f"order differs: first expected {e[:3]} actual {a[:3]}"
    ce, ca = Counter(e), Counter(a)
    if ce == ca:
        return ""
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    return f"rows expected={len(e)} actual={len(a)}; missing={missing}; extra={extra}"
