"""Comparing a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert that ``df`` and the SQL give the same multiset of rows (doubles
    rounded to ``digits`` places) under the same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = sorted((_norm(r, digits) for r in s_rows), key=repr)
    right = sorted((_norm(r, digits) for r in d_rows), key=repr)
    if left != right:
        only_s = [r for r in left if r not in right][:5]
        only_d = [r for r in right if r not in left][:5]
        raise AssertionError(f"{len(left)} spark rows vs {len(right)} sql rows; "
                             f"only spark: {only_s}; only sql: {only_d}")
    return len(left)
