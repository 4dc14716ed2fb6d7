"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payments", "payment_feed", "events", "window_specs", "snapshot_times", "gen_profiles",
          "payment_landings")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> list[str]:
    """Differences between two results joined on ``key`` (empty when equal)."""
    problems = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns {sorted(got.columns)} != {sorted(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not key:
        key = []
        got = got.assign(_k=0)
        want = want.assign(_k=0)
        key = ["_k"]
    g = got.copy()
    w = want.copy()
    for df in (g, w):
        for c in df.columns:
            if df[c].dtype == object:
                df[c] = df[c].map(_norm)
    m = g.merge(w, on=key, how="outer", suffixes=("", "__want"), indicator=True)
    missing = m[m["_merge"] != "both"]
    if len(missing):
        problems.append(f"{len(missing)} keys only on one side, e.g. {missing.head(3).to_dict('records')}")
    both = m[m["_merge"] == "both"]
    for c in got.columns:
        if c in key:
            continue
        a, b = both[c], both[c + "__want"]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            bad = ~np.isclose(a, b, rtol=rtol, atol=1e-9, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            bad = pd.to_datetime(a, utc=True) != pd.to_datetime(b, utc=True)
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        if bad.any():
            problems.append(f"{c}: {int(bad.sum())} differ, e.g. "
                            f"{both.loc[bad, key + [c, c + '__want']].head(3).to_dict('records')}")
    return problems
