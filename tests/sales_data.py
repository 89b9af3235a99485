"""Helpers of the sales tests: test-data folders, DuckDB views and row comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

SOURCE_TABLES = (
    "order_details",
    "order_headers",
    "customers",
    "employees",
    "shippers",
    "products",
    "categories",
    "suppliers",
)


def data_dir(name: str) -> str:
    """A folder of the test data (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the eight source tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(value):
    """Comparable form of a cell: numbers as floats rounded to 6 places, NaN as None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (int, decimal.Decimal)):
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, con, ordered: bool = False) -> None:
    """The DataFrame equals the SQL result: same columns, same rows (as a multiset)."""
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = [tuple(norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == cols
    actual = rows_of(df)
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected)
    assert actual == expected
