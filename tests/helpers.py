"""Comparison helpers: Spark rows against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["log_lines", "log_envelopes", "log_entries", "anomaly_alerts", "incidents"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, list) or getattr(v, "ndim", 0):
        return tuple(_value(x) for x in v)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def normalise(records) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return normalise(duck(tables_dir).execute(sql).df().astype(object).itertuples(index=False))


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
