"""Run a reference SQL statement in DuckDB and compare it with a Spark result.

The nine store tables are registered as DuckDB views under their names, so
the reference SQL reads exactly what the Spark report reads.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from encore.sources.tables import STORE_TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.0001")).normalize()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_places) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, float_places: int = 6):
    return sorted((tuple(_norm(v, float_places) for v in r) for r in rows), key=_key)


def sql_rows(root: str, sql: str):
    con = duck(root)
    try:
        res = con.execute(sql)
        cols = [d[0] for d in res.description]
        return cols, res.fetchall()
    finally:
        con.close()


def assert_same(spark_df, root: str, sql: str, float_places: int = 6):
    """The Spark result equals the SQL result as a multiset, with equal column names."""
    cols, expected = sql_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = normalise(got, float_places), normalise(expected, float_places)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
