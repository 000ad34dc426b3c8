"""Compare a DataFrame with a DuckDB query over the same tables, whatever the order of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples: an order-free multiset."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_as_sql(df, folder: str, sql: str) -> None:
    got = as_bag(tuple(r) for r in df.collect())
    want = as_bag(duck(folder).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
