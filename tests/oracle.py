"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("green_trips", "yellow_trips", "taxi_zones", "trip_csv_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(tables_dir).sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)
