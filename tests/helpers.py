"""Comparison helpers: run reference SQL on DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("medal_lines", "precleaned_lines", "medal_records", "medal_corrections")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in rows]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, norm_rows(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, norm_rows(df.collect())


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_result, duck_result, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols
    if ordered:
        assert s_rows == d_rows
    else:
        assert sorted(s_rows, key=sort_key) == sorted(d_rows, key=sort_key)
