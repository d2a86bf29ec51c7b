"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

INPUT_TABLES = ["page_captures", "crawl_runs", "raw_extracts", "catalog_history", "known_labels"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows) -> None:
    got, want = multiset(spark_rows), multiset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
