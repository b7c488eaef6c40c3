"""Compare a Spark result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

SOURCE_TABLES = ("incident_feed", "feed_files", "case_updates", "offence_codes")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(want)}; "
            f"only spark: {sorted(gs - ws, key=_key)[:5]}; only duckdb: {sorted(ws - gs, key=_key)[:5]}")
