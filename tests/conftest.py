"""Shared fixtures: one local Spark session, DuckDB views over the test tables, and comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from panelspark.session import build_session
from panelspark.sources.feeds import SCHEMAS

RUN_TIME_COLUMNS = {"transformed_at"}


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("local[8]", app_name="panelspark-tests", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="panelspark-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in df.collect()], key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted([tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()], key=_key)


def assert_same(spark_df, con, sql, ignore=RUN_TIME_COLUMNS, rel_tol=1e-9):
    """Same column names in order, and the same multiset of rows, floats within ``rel_tol``."""
    duck_cols = con.sql(sql).columns
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    columns = [c for c in spark_df.columns if c not in ignore]
    left, right = rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (c, a, b)
            else:
                assert x == y, (c, a, b)
