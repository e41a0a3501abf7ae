"""Comparison helpers: run reference SQL on DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from switchyard.sources.tables import CDR_COLUMNS, CDR_SCHEMA, TABLE_NAMES


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, 6)
        return int(r) if r == int(r) else r
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    return v


def norm_rows(rows):
    return [tuple(norm_value(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql, ordered: bool = False):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    cols = spark_df.columns
    duck_cols = [d[0] for d in con.execute(sql).description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"


def made_up_calls(spark, rows):
    """Stored calls from a few given columns; the others are null."""
    full = [tuple(row.get(name) for name in CDR_COLUMNS) for row in rows]
    return spark.createDataFrame(full, CDR_SCHEMA)
