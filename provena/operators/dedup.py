"""Deduplication: the first row per key under a total order, and whole-row distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def within_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    """The rows of each key under ``order``, with the remaining columns as final tie-breakers.

    So the order is total and never depends on input order or partitioning.
    """
    used = set(keys)
    return Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_last() for c in df.columns if c not in used])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in the total order of :func:`within_key`.

    Spark plans this as a shuffle on the keys with a partial per-key limit before the exchange.
    """
    return df.withColumn("_rn", F.row_number().over(within_key(df, keys, order))).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT`` over all or some columns; NULLs compare equal.

    Planned as a hash aggregate on every column with map-side partial aggregation, so exact
    repeats collapse before the shuffle.
    """
    return (df.select(*cols) if cols else df).distinct()
