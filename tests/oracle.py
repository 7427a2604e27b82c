"""Compares a Spark result with DuckDB's answer to SQL statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

RAW_TABLES = ("posts", "votes", "votes_upload", "comments", "posthistory", "users", "badges",
              "postlinks")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon_column(col: pa.ChunkedArray) -> list:
    t = col.type
    if pa.types.is_timestamp(t):
        col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
    elif pa.types.is_date(t):
        col = pc.cast(col, pa.string())
    elif pa.types.is_decimal(t):
        col = pc.cast(col, pa.float64())
    return col.to_pylist()


def rows(table: pa.Table) -> list[tuple]:
    cols = [_canon_column(table.column(i)) for i in range(table.num_columns)]
    return list(zip(*cols)) if cols else []


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    got_t = spark_df.toArrow()
    exp_t = con.sql(sql).arrow()
    if hasattr(exp_t, "read_all"):
        exp_t = exp_t.read_all()
    assert list(got_t.column_names) == list(exp_t.column_names), (
        got_t.column_names, exp_t.column_names)
    got, exp = rows(got_t), rows(exp_t)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), (g, e)
    return len(got)
