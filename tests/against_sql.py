"""Comparisons of query results with DuckDB over the same test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "train_transaction",
    "test_transaction",
    "train_identity",
    "test_identity",
    "model_predictions",
    "sample_submission",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9):
    """Same columns, same rows (matched on ``key``), values equal within tolerance."""
    keys = [key] if isinstance(key, str) else list(key)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.astype(object).where(actual.notna(), None).sort_values(keys).reset_index(drop=True)
    e = expected.astype(object).where(expected.notna(), None).sort_values(keys).reset_index(drop=True)
    bad = []
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col], e[col])):
            if not _same(x, y, rel, abs_tol):
                bad.append((col, [a.loc[i, k] for k in keys], x, y))
                if len(bad) > 20:
                    break
    assert not bad, bad[:20]


def run_against_sql(spark, base_dir, query, sql, key, rel=1e-9, abs_tol=1e-9):
    actual = query(spark, base_dir).toPandas()
    expected = duck(base_dir, sql)
    assert_frames_match(actual, expected, key, rel, abs_tol)
    return actual
