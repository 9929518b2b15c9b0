"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "order_history",
    "order_topic",
    "status_topic",
    "restaurant_topic",
    "consumer_topic",
    "documents",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a, e = rows(actual, cols), rows(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y, c in zip(ra, re_, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (c, ra, re_)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def land_files(spark, frames, target: str, start: int = 0) -> str:
    """Write each DataFrame of ``frames`` as one Parquet file in ``target``, oldest first."""
    import glob
    import time

    os.makedirs(target, exist_ok=True)
    base = time.time() - 100
    for i, frame in enumerate(frames, start=start):
        staging = f"{target}/_staging{i:03d}"
        frame.coalesce(1).write.parquet(staging)
        part = glob.glob(f"{staging}/part-*.parquet")[0]
        dest = f"{target}/batch-{i:03d}.parquet"
        os.link(part, dest)
        os.utime(dest, (base + i, base + i))
    return target
