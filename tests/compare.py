"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from waybill.sources.tables import SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return ("n", format(d.normalize(), "f") if d != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return repr(v)


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(sql: str, folder: str, tables=None):
    con = duckdb.connect()
    for name in tables or SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, sql: str, folder: str):
    got_cols = spark_df.columns
    got = rows_of(spark_df.collect())
    cols, rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    want = rows_of(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
