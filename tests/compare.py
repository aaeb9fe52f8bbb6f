"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb

from tripwise.sources.trips import TRIP_TABLES, ZONES_TABLE, table_path


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in (*TRIP_TABLES, ZONES_TABLE):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6):
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == columns
    got = sorted((tuple(_norm(x, digits) for x in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    assert len(got) == len(want)
    # Sums of other orders may fall on either side of a half before they are rounded.
    step = 1.5 * 10.0**-digits
    for g, w in zip(got, want):
        assert all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= step) for x, y in zip(g, w)), (g, w)
