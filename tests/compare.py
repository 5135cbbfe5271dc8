"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("plays", "teams", "leagues", "odds_feed")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (float, int)) and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x)))
                 for x in row)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same column names, same row count, and equal rows in any order
    (floats to a relative tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        _same(ra, rb, rel, (ra, rb))


def _same(x, y, rel: float, context) -> None:
    if isinstance(x, tuple) or isinstance(y, tuple):
        assert isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y), context
        for xi, yi in zip(x, y):
            _same(xi, yi, rel, context)
    elif isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, context
        else:
            assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), context
    else:
        assert x == y, context
