"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

RAW_TABLES = ("socrbase", "release_log", "addrobj", "house", "search_requests", "guid_lookups")


def canonical(value):
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple((k, canonical(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(canonical(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(canonical(rec[c]) for c in columns)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"
