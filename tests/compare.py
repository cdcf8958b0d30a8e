"""Helpers to compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["customer_rows", "batch_files", "batch_lines", "customer_aggregates", "top_professions", "summary_pieces", "pages"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return cols, rows_of(pdf, cols)


def assert_same(df, root: str, sql: str) -> None:
    cols, got = spark_rows(df)
    expected_pdf = duckdb_result(root, sql)
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    expected_pdf = expected_pdf.astype(object).where(expected_pdf.notna(), None)
    expected = rows_of(expected_pdf, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
