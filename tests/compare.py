"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["landed_pings", "feed_payloads", "landing_csv", "check_rules"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None,
                rel=1e-9, abs_=1e-9, key: list[str] | None = None) -> None:
    """Compare a Spark DataFrame with a pandas frame as multisets of rows."""
    got = spark_df.toPandas()
    cols = columns or [c for c in expected.columns]
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    g = rows(got, cols)
    e = rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        gmap = {tuple(r[i] for i in idx): r for r in g}
        for r in e:
            k = tuple(r[i] for i in idx)
            assert k in gmap, f"missing key {k}"
            other = gmap[k]
            for c, x, y in zip(cols, other, r):
                assert close(x, y, rel, abs_), f"{k}: column {c}: spark {x!r} vs reference {y!r}"
        return
    for x, y in zip(g, e):
        for c, a, b in zip(cols, x, y):
            assert close(a, b, rel, abs_), f"column {c}: spark {a!r} vs reference {b!r}\n{x}\n{y}"
