"""Comparison helpers shared by the tests."""

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_rows(folder, sql, tables):
    """Rows of ``sql`` run in DuckDB over Parquet tables registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value, digits):
    if isinstance(value, Decimal):
        return ("d", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        if math.isinf(value):
            return ("f", str(value))
        return ("f", float(f"{value:.{digits}g}"))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, int) and not isinstance(value, bool):
        return ("i", value)
    return ("o", value)


def as_multiset(rows, digits=10):
    """Rows as a sorted list of normalised tuples, order-insensitive."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, expected_rows, digits=10):
    got = as_multiset([tuple(r) for r in spark_rows], digits)
    want = as_multiset(expected_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
