"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["tunings", "viewers", "telecast_lines", "household_wide"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _coarse(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "NaN")
        return (1, float(f"{v:.5g}") if v != 0 else 0.0)
    if isinstance(v, (list, tuple)):
        return (2, tuple(_coarse(x) for x in v))
    if v is None:
        return (0, "")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    return (4, str(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            fa, fb = float(a), float(b)
            if math.isnan(fa) or math.isnan(fb):
                return math.isnan(fa) and math.isnan(fb)
            return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
        return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-9, limit: int = 5):
    """Pairs of rows that differ after sorting both sides on coarsely rounded values; doubles
    compare with relative tolerance ``rel``."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_coarse(v) for v in r))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: tuple(_coarse(v) for v in r))
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            out.append((x, y))
            if len(out) >= limit:
                break
    if len(a) != len(b):
        out.append(("row counts", len(a), len(b)))
    return out
