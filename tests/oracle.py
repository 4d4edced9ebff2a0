"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "products",
    "vendor_profiles",
    "inventory",
    "purchase_orders",
    "customer_orders",
    "vendor_pack_sizes",
    "warehouse_stock",
    "goods_receipts",
)


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df, folder: str, sql: str, ordered: bool = False) -> None:
    spark_cols = df.columns
    spark_rows = normalise(tuple(r) for r in df.collect())
    duck_cols, duck_rows = duck(folder, sql)
    duck_rows = normalise(duck_rows)
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    if not ordered:
        spark_rows = sorted(spark_rows, key=sort_key)
        duck_rows = sorted(duck_rows, key=sort_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert a == b, f"row {i}: spark={a} duckdb={b}"
