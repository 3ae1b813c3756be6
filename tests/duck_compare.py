"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "sales_drops",
    "drop_files",
    "sales_fact",
    "load_history",
    "products",
    "salespeople",
    "region_targets",
)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("num", format(decimal.Decimal(repr(v)).normalize(), "f"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("val", v)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, want = rows_of_duck(con, sql)
    assert list(df.columns) == cols
    got = rows_of_spark(df)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
