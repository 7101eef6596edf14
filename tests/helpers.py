"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from pyspark.sql import DataFrame

from bazaar.sources.registry import RAW_TABLES


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


_DUCK_TYPES = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE": "double", "DATE": "date",
               "TIMESTAMP": "timestamp", "BOOLEAN": "boolean", "INTEGER": "int"}


def _spark_type(duck_type) -> str:
    text = str(duck_type)
    return _DUCK_TYPES.get(text, text.lower().replace(" ", ""))


def duck_rows(con, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    types = [_spark_type(t) for t in rel.types]
    return rel.columns, types, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    """The DataFrame holds exactly the rows of the DuckDB query (as a multiset), same columns and types."""
    columns, types, expected = duck_rows(con, sql)
    assert df.columns == columns
    assert [f.dataType.simpleString() for f in df.schema.fields] == types
    actual = rows_of(df)
    if actual != expected:
        only_spark = [r for r in actual if r not in expected][:5]
        only_duck = [r for r in expected if r not in actual][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; only in Spark: {only_spark}; only expected: {only_duck}"
        )


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
