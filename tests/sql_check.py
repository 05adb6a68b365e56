"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sales_feed", "store_feed", "user_profiles", "store_access",
    "model_registry", "model_evaluations", "forecast_results",
]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(rows, places: int) -> list[tuple]:
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> int:
    """Assert equal columns and equal row multisets; returns the row count."""
    cols, expected = duckdb_result(sql, data_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    g, e = rows_of(spark_df.collect(), places), rows_of(expected, places)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only spark: {only_g}; only reference: {only_e}")
    return len(g)
