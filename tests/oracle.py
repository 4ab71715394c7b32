"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "sites vendor_master purchase_orders grn_entries bills bill_lines bill_updates stock_items "
    "stock_moves sync_events indent_log material_trackers pages users quotations office_log office_records"
).split()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", format(v.normalize() if v != 0 else Decimal(0), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("n", format(Decimal(repr(round(v, 9))).normalize() if v != 0 else Decimal(0), "f"))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _rows(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> list:
    return _rows(duck(folder).execute(sql).fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    missing = list((Counter(want) - Counter(got)).elements())
    extra = list((Counter(got) - Counter(want)).elements())
    assert not missing and not extra, f"differ: missing {missing[:3]} extra {extra[:3]}"
