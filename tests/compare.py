"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "shop_orders",
    "order_products_prior",
    "order_products_train",
    "products",
    "aisles",
    "departments",
    "aisle_categories",
    "order_type_descriptions",
    "scenarios",
    "shopper_uploads",
)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    """The Spark rows equal the DuckDB rows, as multisets, column by column."""
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v, digits) for v in r) for r in got]
        exp_n = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        got_n, exp_n = normalize(got, digits), normalize(expected, digits)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        assert _close(g, e, digits), (g, e)


def _close(g, e, digits):
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=10 ** -(digits - 1), abs_tol=10 ** -digits):
                return False
        elif a != b:
            return False
    return True
