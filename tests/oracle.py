"""Comparing a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "datasets", "fit_runs", "initial_centers", "point_lines", "point_changes", "meter_readings",
    "part", "lineitem", "embeddings",
]


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, key: list[str], rel=1e-9, abs_=1e-9):
    cols, rows = run_sql(folder, sql)
    expected = {}
    for r in rows:
        d = dict(zip(cols, (_norm(v) for v in r)))
        expected[tuple(d[k] for k in key)] = d
    got = {}
    for r in spark_df.collect():
        d = {k: _norm(v) for k, v in r.asDict(recursive=True).items()}
        got[tuple(d[k] for k in key)] = d
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    missing = set(expected) - set(got)
    extra = set(got) - set(expected)
    assert not missing and not extra, (list(missing)[:5], list(extra)[:5])
    for k, e in expected.items():
        g = got[k]
        for c in cols:
            assert close(g[c], e[c], rel, abs_), (k, c, g[c], e[c])
    return len(expected)
