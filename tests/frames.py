"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
from importlib import resources

import duckdb
import pandas as pd

TABLES = ["trip", "drive", "accel", "weather", "trip_station", "score_requests"]


def oracle(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def library_sql(name: str) -> str:
    return resources.files("tripscore.operators").joinpath("sql", f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int, bool, str)):
        return v
    try:
        f = float(v)
        return None if math.isnan(f) else f + 0.0
    except (TypeError, ValueError):
        return str(v)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=_sort_key)


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.3f}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _sort_key(r):
    return tuple((x is None, str(_coarse(x))) for x in r)


def close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y), f"{x} != {y}"
