"""Pallet journeys: the scans of a pallet at a warehouse as one row, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.functions.timebase import epoch_micros

HANDLING_ORDER = ["RECEIVE", "PUTAWAY", "PICK", "PACK", "STAGE", "DISPATCH"]


def _minutes(start, end):
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000) / F.lit(60)


def pallet_journeys(fact_scans: DataFrame) -> DataFrame:
    """One row per warehouse and pallet: when it came and left, stages without a scan, and after which stage it waited longest.

    A stage's time is its earliest scan, so repeated scans change nothing. Waits run from each scanned stage to the next
    scanned one in handling order; the first of equal waits counts. Scans without pallet or readable time are left out.
    """
    scans = fact_scans.where(F.col("pallet_id").isNotNull() & F.col("event_ts_local").isNotNull() & F.col("event_type").isin(HANDLING_ORDER))
    times = [F.min(F.when(F.col("event_type") == stage, F.col("event_ts_local"))).alias(stage) for stage in HANDLING_ORDER]
    pallets = scans.groupBy("warehouse_code", "pallet_id").agg(
        F.max("warehouse_name").alias("warehouse_name"), F.count_distinct("scan_id").alias("scans"), *times
    )
    missing = F.array_compact(F.array(*[F.when(F.col(stage).isNull(), F.lit(stage)) for stage in HANDLING_ORDER]))
    seen = F.array_compact(F.array(*[F.when(F.col(stage).isNotNull(), F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("at"))) for stage in HANDLING_ORDER]))
    waits = F.zip_with(
        F.slice("seen", 1, F.size("seen") - 1), F.slice("seen", 2, F.size("seen")),
        lambda a, b: F.struct(_minutes(a["at"], b["at"]).alias("minutes"), a["stage"].alias("after")),
    )
    longest = F.array_max(F.transform("waits", lambda wait: wait["minutes"]))
    return pallets.withColumns({"missing_stages": missing, "seen": seen}).withColumn(
        "waits", F.when(F.size("seen") > 1, waits)
    ).withColumn("longest_wait_minutes", longest).select(
        "warehouse_code", "pallet_id", "warehouse_name", "scans", F.col("RECEIVE").alias("received_at"), F.col("DISPATCH").alias("dispatched_at"),
        _minutes(F.col("RECEIVE"), F.col("DISPATCH")).alias("dock_to_dispatch_minutes"), "missing_stages", "longest_wait_minutes",
        F.get(F.filter("waits", lambda wait: wait["minutes"] == F.col("longest_wait_minutes")), F.lit(0))["after"].alias("waited_after"),
    )
