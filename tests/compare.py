"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("click_topic", "offset_commits", "text_lines", "page_catalog", "site_sections", "catalog_changes",
          "click_archive", "statistics_topic")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in row) for row in records]
    return sorted(normed, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall())


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when equal, else a short description of the differences."""
    if expected == actual:
        return ""
    exp, act = pd.Series(expected, dtype=object), pd.Series(actual, dtype=object)
    missing = [r for r in set(expected) - set(actual)][:limit]
    extra = [r for r in set(actual) - set(expected)][:limit]
    return (f"expected {len(exp)} rows, got {len(act)}; missing e.g. {missing}; unexpected e.g. {extra}")
