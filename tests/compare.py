"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ("shop_orders", "tax_transactions", "fulfillment_costs", "refunds", "order_terms",
               "country_tax_rates", "channel_fee_rates", "lineitem", "orders")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    cols = columns or rel.columns
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()]


def assert_same(df, con, sql: str, columns=None, label: str = ""):
    cols = columns or df.columns
    duck_cols = con.sql(sql).columns
    if columns is None:
        assert list(duck_cols) == list(cols), f"{label}: columns {duck_cols} != {cols}"
    got = normalize(spark_rows(df, cols))
    want = normalize(duck_rows(con, sql, cols))
    assert len(got) == len(want), f"{label}: {len(got)} rows from Spark, {len(want)} from SQL"
    if got != want:
        diffs = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"{label}: rows differ, first differences: {diffs}")
