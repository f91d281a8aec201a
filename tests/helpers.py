"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["flights", "flight_lines", "flight_revisions", "aircraft_legs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples: an order-insensitive multiset."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    got, want = bag(df.collect()), bag(con.sql(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
