"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
