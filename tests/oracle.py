"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb

TABLES = [
    "sim_runs",
    "trace_lines",
    "link_windows",
    "congestion_samples",
    "scored_rows",
    "tick_scores",
    "run_pairs",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql, tol=0.0):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if a == b:
                continue
            if tol and isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b or (a != a and b != b), (g, w)
