"""Days on which a feed or one of its sources fell silent or ran far below its usual volume."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USUAL_DAYS = 28


def feed_outage_alerts(feeds: Mapping[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Days with less than half the rows that are usual for a source.

    ``feeds`` maps a table name to its raw rows, the column with the landing day and the one that names the source (None:
    the table is one source). Usual is the median of the 28 calendar days before, days without rows included. A source
    is judged from its 29th day to the last day on which its table has any row, so a source that never returns is
    reported as well. Rows are counted once; everything after that works on days.
    """

    def daily(feed: str, rows: DataFrame, day: str, source: str | None) -> DataFrame:
        name = F.col(source) if source else F.lit(None)
        counts = rows.where(F.col(day).isNotNull()).groupBy(name.cast("string").alias("source"), F.col(day).alias("day")).agg(F.count("*").alias("n"))
        counts = counts.crossJoin(F.broadcast(rows.agg(F.max(day).alias("last")))).select(F.lit(feed).alias("feed"), "source", "day", "n", "last")
        return counts.where(F.col("source").isNotNull()) if source else counts

    counts = reduce(DataFrame.unionByName, (daily(feed, *given) for feed, given in feeds.items()))
    order = Window.partitionBy("feed", "source").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.col("last"))
    # Every row also stands for the silent days after it.
    days = counts.withColumn("until", until).select("feed", "source", F.col("day").alias("_seen"), "n", F.explode(F.sequence("day", "until")).alias("day")).select(
        "feed", "source", "day", F.when(F.col("day") == F.col("_seen"), F.col("n")).otherwise(0).alias("actual_rows")
    )
    before = F.array_sort(F.collect_list("actual_rows").over(order.rowsBetween(-USUAL_DAYS, -1)))
    judged = days.withColumn("_before", before).where(F.size("_before") == USUAL_DAYS)
    middle = (F.element_at("_before", USUAL_DAYS // 2) + F.element_at("_before", USUAL_DAYS // 2 + 1)) / 2
    return judged.select(
        "feed", "source", "day", middle.cast("double").alias("expected_rows"), "actual_rows", F.when(F.col("actual_rows") == 0, "SILENT").otherwise("LOW").alias("status")
    ).where(F.col("actual_rows") < F.col("expected_rows") / 2)
