"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector with a direction: no null, infinite or undefined component and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_id(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """One usable vector per non-null id (``id``, ``vector``, others); of different vectors under one id, the greatest."""
    found = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(vector_col).cast("array<double>").alias("vector"), *others).alias("row")
    )
    return found.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64, copy=False)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps huge and tiny values exact enough."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
