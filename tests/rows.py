"""Comparing result rows as multisets, Spark against DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

from tidemark.plans.reference_sql import OPEN_COLUMNS


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame, drop: tuple[str, ...] = OPEN_COLUMNS) -> tuple[list[str], Counter]:
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, tables: str, names: tuple[str, ...] = ("change_messages", "merchants", "accounts"),
                drop: tuple[str, ...] = OPEN_COLUMNS) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], Counter(tuple(_norm(r[i]) for i in keep) for r in cur.fetchall())


def assert_same_rows(df: DataFrame, sql: str, tables: str, drop: tuple[str, ...] = ()) -> None:
    s_cols, s = spark_rows(df, OPEN_COLUMNS + drop)
    d_cols, d = duckdb_rows(sql, tables, drop=OPEN_COLUMNS + drop)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_s, only_d = s - d, d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in SQL, e.g. {list(only_d)[:3]}"
    )
