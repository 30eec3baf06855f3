"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from provena.sources.schemas import RAW_SCHEMAS


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(norm, v))
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in frame.itertuples(index=False, name=None)), key=repr)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}")
