"""Change logs kept day by day: each extract day has its own folder, and readers choose among the records.

A day is written by replacing its whole folder in one move, so a folder that exists is a finished day. A restart goes on
with the days that have none, and storing a day again changes nothing. No day touches the files of another:
a day costs what it brings, however much is stored. Delete markers and late records stay in the log, so the order in
which days arrive never decides the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.plans.clean import orders_current, outlet_history


def stored_records(changes: DataFrame, path: str) -> DataFrame:
    """The records at ``path``, with the columns of ``changes``; none if nothing is stored there yet."""
    try:
        return changes.sparkSession.read.schema(changes.schema).parquet(path).select(*changes.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return changes.limit(0)


def pending_days(changes: DataFrame, path: str) -> list[dt.date | None]:
    """Extract days present in ``changes`` and not yet stored at ``path``, ascending; None for rows without one."""
    new = changes.select("extract_date").distinct().subtract(stored_records(changes, path).select("extract_date"))
    return [day for (day,) in new.orderBy("extract_date").collect()]


def store_extract_days(changes: DataFrame, path: str) -> DataFrame:
    """Store each pending extract day in turn; returns all records stored so far."""
    for day in pending_days(changes, path):
        (
            changes.where(F.col("extract_date").eqNullSafe(F.lit(day)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(path)
        )
    return stored_records(changes, path)


def merge_order_changes(changes: DataFrame, path: str) -> DataFrame:
    """Add each pending extract day's order changes to the log at ``path``; returns the live orders.

    The highest sequence of an order wins wherever it lies, so a lower one that lands later never revives a deleted order.
    """
    return orders_current(store_extract_days(changes, path))


def merge_outlet_changes(changes: DataFrame, path: str) -> DataFrame:
    """Add each pending extract day's outlet changes to the log at ``path``; returns the history.

    A record that lands late falls between the versions around it and splits them.
    """
    return outlet_history(store_extract_days(changes, path))
