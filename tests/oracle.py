"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_matches(spark_df, sql: str, folder: str, key=None, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).fetchdf()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    if key is None:
        keyf = lambda r: tuple(str(x) for x in r)
    else:
        idx = [cols.index(k) for k in key]
        keyf = lambda r: tuple(str(r[i]) for i in idx)
    g.sort(key=keyf)
    w.sort(key=keyf)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                assert pd.Timestamp(x) == pd.Timestamp(y), (c, a, b)
            else:
                assert _same(x, y, rel, abs_tol), (c, a, b)
