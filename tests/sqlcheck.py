"""Helpers that run a SQL statement stating a query's result in DuckDB over
the input Parquet tables and compare its rows with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["areas", "raw_venues", "web_pages", "poi_responses", "chart_responses", "search_responses",
          "catalog_responses", "listener_responses", "geocodes", "buildings"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = rows_of_sql(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
