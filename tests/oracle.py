"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tessera.sources import RAW_TABLES


def duckdb_result(raw_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, "channel_daily_metrics", "landed_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = pd.Timestamp(v).isoformat()
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both hold the same multiset of rows (floats compared with tolerance)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a, b = _rows(got, cols), _rows(expected, cols)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{c}: {x!r} vs {y!r} in {ra}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{c}: {x!r} vs {y!r} in {ra}"
            elif x != y and not (isinstance(x, bool) or isinstance(y, bool)) or (x != y):
                return False, f"{c}: {x!r} vs {y!r} in {ra}"
    return True, ""
