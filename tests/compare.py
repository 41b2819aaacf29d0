"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_result(folder: str, sql: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else (str(v) if not isinstance(v, (int, float)) else v)) for v in row)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_tol=1e-9):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for ca, va, vb in zip(spark_cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None and math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (ca, ra, rb)
            else:
                assert va == vb, (ca, ra, rb)
