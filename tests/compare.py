"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("bank_transactions", "bank_customers", "check_rules", "quality_history")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        stamp = pd.Timestamp(value)
        if stamp == stamp.normalize():
            return stamp.date().isoformat()
        return stamp.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if value is pd.NaT:
        return None
    return value


def _rows(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, reference: pd.DataFrame, tol: float = 1e-9, columns=None):
    """Spark rows equal reference rows as multisets (floats within ``tol``)."""
    columns = list(columns or spark_df.columns)
    got = sorted(_rows(spark_df.toPandas(), columns), key=_key)
    want = sorted(_rows(reference, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for col, a, b in zip(columns, g, w):
            assert _equal(a, b, tol), f"column {col}: {a!r} != {b!r}\n got row {g}\nwant row {w}"
