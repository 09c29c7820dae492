"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v))
                 for v in row)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    spark_rows = [tuple(canon(v) for v in r) for r in df.collect()]
    cols, duck_rows = duck(tables_dir, sql)
    duck_rows = [tuple(canon(v) for v in r) for r in duck_rows]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not ordered:
        spark_rows.sort(key=_key)
        duck_rows.sort(key=_key)
    for a, b in zip(spark_rows, duck_rows):
        assert _close(a, b), (a, b)
    return len(spark_rows)
