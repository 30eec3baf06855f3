"""Change-data capture: type-2 history, current state and attribute changes.

A change log has a full row image per record plus an operation (I, U, D), a commit time and a
capture sequence. History orders records by (time, sequence); current state by sequence alone,
because deletes may carry the insert's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scd2_history(
    cdc: DataFrame,
    keys: Sequence[str],
    ts: str,
    seq: str,
    op: str,
    attributes: Sequence[str],
    delete_value: str = "D",
) -> DataFrame:
    """One row per non-delete record, valid on ``[valid_from, valid_to)``.

    Per key, every record (deletes included) is ordered by ``(ts, seq)``; a record's
    ``valid_to`` is the next record's time, NULL for the last. Deletes are dropped only after
    that, so a delete closes the version before it and a later update opens a new one. Records
    with equal times leave a zero-length version for the lower sequence. ``ts`` must already be
    a timestamp. The output keeps ``seq`` so callers can order versions totally.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_last(), F.col(seq).asc_nulls_last())
    ordered = cdc.select(*keys, ts, seq, op, *attributes).withColumn("valid_to", F.lead(ts).over(w))
    return (
        ordered.where(F.col(op).isNull() | (F.col(op) != F.lit(delete_value)))
        .withColumn("valid_from", F.col(ts))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*keys, *attributes, "valid_from", "valid_to", "is_current", seq)
    )


def latest_record(cdc: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The record with the highest sequence per key, deletes included (exact copies count once)."""
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc_nulls_last())
    return cdc.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_state(cdc: DataFrame, keys: Sequence[str], seq: str, op: str, delete_value: str = "D") -> DataFrame:
    """Live rows: the highest-sequence record per key, unless that record is a delete."""
    latest = latest_record(cdc, keys, seq)
    return latest.where(F.col(op).isNull() | (F.col(op) != F.lit(delete_value)))


def attribute_changes(
    history: DataFrame,
    keys: Sequence[str],
    attr: str,
    order: Sequence[Column],
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Versions whose ``attr`` differs from the previous version's (both non-NULL).

    First versions never qualify. Filter the result on dates only afterwards, so a change whose
    previous version lies outside the range is still found.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(attr).over(w)
    return (
        history.withColumn(before, prev)
        .withColumn(after, F.col(attr))
        .where(F.col(before).isNotNull() & F.col(after).isNotNull() & (F.col(before) != F.col(after)))
    )
