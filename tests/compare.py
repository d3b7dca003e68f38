"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["acct_log", "slurm_acct", "price_docs", "spot_quotes", "cloud_regions", "cloud_zones",
          "rate_card"]


def run_sql(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def same_rows(spark_rows, sql_rows) -> bool:
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_key)
    if Counter(a) == Counter(b):
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif u != w:
                return False
    return True
