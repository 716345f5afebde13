"""Run a job on Spark and its reference SQL on DuckDB over the same tables, and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from fieldbook.schemas import PROFILED_TABLES, TABLES


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in [*TABLES, *PROFILED_TABLES]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def compare(df, con, sql: str, key_order: bool = False) -> str | None:
    """None when the two results hold the same columns and the same multiset of rows, else a description."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} sql={dcols}"
    srows.sort(key=repr)
    drows.sort(key=repr)
    if srows == drows:
        return None
    sset, dset = {}, {}
    for r in srows:
        sset[r] = sset.get(r, 0) + 1
    for r in drows:
        dset[r] = dset.get(r, 0) + 1
    only_s = [r for r in sset if sset[r] != dset.get(r, 0)][:5]
    only_d = [r for r in dset if dset[r] != sset.get(r, 0)][:5]
    return (f"rows differ: spark={len(srows)} sql={len(drows)}\n"
            f"spark-only (sample): {only_s}\nsql-only (sample): {only_d}")
