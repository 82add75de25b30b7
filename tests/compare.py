"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers",
          "sellers", "products", "geolocation", "category_translation", "landing_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each source table loaded under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in rows]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def assert_same_rows(actual: tuple[list[str], list[tuple]],
                     expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert actual[0] == expected[0], (actual[0], expected[0])
    a = sorted(rows_of(actual[1]), key=_key)
    e = sorted(rows_of(expected[1]), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)):
                assert math.isclose(va, float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            elif isinstance(ve, float) and isinstance(va, int):
                assert math.isclose(float(va), ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
