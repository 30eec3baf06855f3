"""Comparing two results as sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def result_diff(a: DataFrame, b: DataFrame, left: str = "left_only", right: str = "right_only", side: str = "side") -> DataFrame:
    """Rows of ``a`` absent from ``b`` and rows of ``b`` absent from ``a``, tagged by side.

    Rows are compared positionally over all columns as sets: order, repeats and column names do
    not matter and NULLs compare equal. Equal results give no rows.
    """
    b_aligned = b.toDF(*a.columns)
    only_a = a.subtract(b_aligned)
    only_b = b_aligned.subtract(a)
    return only_a.select(F.lit(left).alias(side), *a.columns).unionByName(
        only_b.select(F.lit(right).alias(side), *a.columns)
    )
