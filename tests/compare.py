"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "gem_listings",
    "dealers",
    "tuning_grid",
    "training_examples",
    "model_states",
    "price_estimates",
    "listing_sales",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return _norm(list(v))
    return v


def close(a, b, rel: float = 1e-7, abs_: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row: list, key_idx: list[int]):
    return tuple((row[i] is None, str(row[i])) for i in key_idx)


def assert_same(spark_df, con, sql: str, keys: list[str], rel: float = 1e-7, abs_: float = 1e-7):
    """Same columns (by name), same row count, and rows equal after sorting by ``keys``."""
    cols, expected = duck_rows(con, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    key_idx = [cols.index(k) for k in keys]
    g = sorted((_norm(list(r)) for r in got), key=lambda r: _sort_key(r, key_idx))
    e = sorted((_norm(list(r)) for r in expected), key=lambda r: _sort_key(r, key_idx))
    for gr, er in zip(g, e):
        for c, gv, ev in zip(cols, gr, er):
            assert close(gv, ev, rel, abs_), f"column {c}: {gv!r} != {ev!r} in row {gr!r}"
