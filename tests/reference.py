"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_events", "json_events", "label_maps", "param_registry", "shard_ledger", "export_headers")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__ if x is None else ""), repr(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def compare(df, con, sql, max_report: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when equal as multisets)."""
    problems = []
    cols, expected = sql_rows(con, sql)
    if list(df.columns) != list(cols):
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        common = [c for c in cols if c in df.columns]
        df = df.select(*[f"`{c}`" for c in common])
        idx = [cols.index(c) for c in common]
        expected = [tuple(r[i] for i in idx) for r in expected]
    got = spark_rows(df)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} sql={len(expected)}")
    from collections import Counter

    cg, ce = Counter(got), Counter(expected)
    only_spark = list((cg - ce).elements())
    only_sql = list((ce - cg).elements())
    if only_spark or only_sql:
        problems.append(f"{len(only_spark)} rows only in spark, {len(only_sql)} only in sql")
        for r in sorted(only_spark, key=_key)[:max_report]:
            problems.append(f"  spark: {r}")
        for r in sorted(only_sql, key=_key)[:max_report]:
            problems.append(f"  sql:   {r}")
    return problems
