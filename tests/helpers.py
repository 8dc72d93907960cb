"""Comparison helpers: Spark results against DuckDB SQL or a Python model, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "products",
    "sale_records",
    "deliveries",
    "legacy_deliveries",
    "sale_requests",
    "delivery_requests",
    "confirmations",
    "cart_lines",
    "restock_requests",
]


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value.quantize(Decimal("0.01")) else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(folder: str, sql: str, columns):
    con = duck(folder)
    result = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return Counter(tuple(norm(v) for v in row) for row in result)


def assert_same(left: Counter, right: Counter):
    missing = left - right
    extra = right - left
    assert not missing and not extra, f"only in first: {list(missing.items())[:5]} only in second: {list(extra.items())[:5]}"
