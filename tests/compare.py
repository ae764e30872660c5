"""Compare Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from riskloom.schemas import TABLES

RAW = list(TABLES)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "asDict"):
        return {k: normalize(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((0, repr(v)))
    return out


def same(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def duck_type(data_type) -> str:
    """DuckDB's name for a Spark type."""
    from pyspark.sql import types as T

    simple = {
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.DoubleType: "DOUBLE",
        T.StringType: "VARCHAR",
        T.BooleanType: "BOOLEAN",
        T.DateType: "DATE",
        T.TimestampType: "TIMESTAMP WITH TIME ZONE",
    }
    for spark_type, name in simple.items():
        if isinstance(data_type, spark_type):
            return name
    if isinstance(data_type, T.ArrayType):
        return duck_type(data_type.elementType) + "[]"
    if isinstance(data_type, T.StructType):
        return "STRUCT(" + ", ".join(f"{f.name} {duck_type(f.dataType)}" for f in data_type.fields) + ")"
    return data_type.simpleString()


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    expected_rel = con.sql(sql)
    expected_cols = expected_rel.columns
    got_types = [duck_type(f.dataType) for f in spark_df.schema.fields]
    assert got_types == [str(t) for t in expected_rel.types], (got_types, [str(t) for t in expected_rel.types])
    expected = [tuple(normalize(v) for v in r) for r in expected_rel.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(normalize(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert same(list(g), list(e), rel), (g, e)
