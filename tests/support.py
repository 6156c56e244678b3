"""Helpers for comparing Spark results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["source_files", "account_lines", "post_lines", "profiles", "post_log", "feature_rows", "profile_history", "tagged_posts"]


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def canonical(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples of normalised values (order-free comparison)."""
    out = [tuple(normalise(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def duckdb_rows(sql: str, tables_dir: str | Path):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def diff_rows(got, want, limit: int = 5, tol: float = 1e-9) -> str:
    """Empty string when equal (doubles within ``tol``); otherwise a short description."""
    g, w = canonical(got, 12), canonical(want, 12)
    if g == w:
        return ""
    if len(g) == len(w):
        gs, ws = canonical(got, 5), canonical(want, 5)
        order_g = sorted(range(len(g)), key=lambda i: str(gs[i]))
        order_w = sorted(range(len(w)), key=lambda i: str(ws[i]))
        pairs = zip((g[i] for i in order_g), (w[i] for i in order_w))
        if all(len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)) for a, b in pairs):
            return ""
    g, w = canonical(got), canonical(want)
    from collections import Counter

    cg, cw = Counter(g), Counter(w)
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return f"{len(g)} rows vs {len(w)} expected; extra {extra}; missing {missing}"
