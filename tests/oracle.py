"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return (2, "nan" if math.isnan(v) else f"{v:.6g}")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def rows_key(rows) -> list:
    """Rows as sortable keys; floats are left out of the key and compared with a tolerance."""
    return sorted(
        (tuple(_norm(v) for v in r if not isinstance(v, float)), tuple(v for v in r if isinstance(v, float)))
        for r in rows
    )


def _floats_close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6))
        for x, y in zip(a, b)
    )


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a, b = rows_key(spark_rows), rows_key(duck_rows)
    same = len(a) == len(b) and all(ka == kb and _floats_close(fa, fb) for (ka, fa), (kb, fb) in zip(a, b))
    if not same:
        sb = set(k for k, _ in b)
        sa = set(k for k, _ in a)
        only_spark = [r for r in a if r[0] not in sb][:5]
        only_duck = [r for r in b if r[0] not in sa][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows; columns {columns}\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
        )


def compare_with_sql(df, sql: str, source_dir: str):
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(source_dir)
    duck_rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(spark_rows, duck_rows, df.columns)
    return spark_rows
