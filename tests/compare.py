"""Comparison of a Spark result with a DuckDB reference result, as multisets.

Floats are compared after rounding to nine significant digits, and then,
if needed, with a relative tolerance; infinities and NULLs must match
exactly. Row order never matters.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "click_train", "click_test", "emails", "ngrams", "wine_red", "wine_white", "link_lists", "page_titles",
    "conversations",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, (float, np.floating)) and math.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isinf(v):
            return v
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rtol=1e-7, atol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    if len(spark_pdf) != len(ref_pdf):
        return f"row count {len(spark_pdf)} != {len(ref_pdf)}"
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(ref_pdf, cols), key=_key)
    if a == b:
        return None
    # Fall back to tolerance, pairing rows by their non-float fields.
    float_cols = [i for i, c in enumerate(cols) if spark_pdf[c].dtype.kind == "f"]
    def k(r):
        return _key(tuple(v for i, v in enumerate(r) if i not in float_cols))
    a2 = sorted(a, key=lambda r: (k(r), _key(r)))
    b2 = sorted(b, key=lambda r: (k(r), _key(r)))
    for ra, rb in zip(a2, b2):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first difference: {ra} vs {rb}"
    return None
