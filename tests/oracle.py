"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["ratings", "movies", "movies_wide", "links", "tags", "viewers", "genres", "occupations",
               "newcomer_ratings", "points", "probes"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return ("",)
    if hasattr(v, "ndim") and v.ndim > 0:
        return ("l",) + tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy" and hasattr(v, "dtype") and v.dtype.kind in "iuf":
        v = float(v)
        if math.isnan(v):
            return ("",)
        return ("n", round(v, 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return ("d",) + tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return ("t", v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    try:
        if pd.isna(v):
            return ("",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return ("t", pd.Timestamp(v).isoformat())
    return ("v", v)


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, data_dir: str):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
