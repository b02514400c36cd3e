"""Row comparison helpers: Spark results against DuckDB results, order ignored."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from scanlake.sources.tables import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck(tables_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, name: str = "") -> None:
    scols, srows = spark_result
    dcols, drows = duck_result
    assert list(scols) == list(dcols), f"{name}: columns {scols} != {dcols}"
    a, b = normalize_rows(srows), normalize_rows(drows)
    assert len(a) == len(b), f"{name}: {len(a)} rows != {len(b)} rows"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{name}: first differences {diff[:3]}"
