"""How sales figures changed as data landed: two time axes, when a sale happened and when it was known.

Nothing is recomputed per day. Each line is counted under some channel over one or more intervals of days on which that
was known, and a figure changes only where such an interval begins or ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provena.functions import timebase
from provena.functions.exact import amount_times_qty
from provena.operators.joins import point_in_time_join
from provena.plans.staging import POS_KEY, pos_line_copies


def counted_copies(conformed: DataFrame) -> DataFrame:
    """The copy of each line that counts from ``known_from`` until just before ``known_to``, the day on which a copy with
    precedence lands (NULL: never)."""
    ahead = pos_line_copies(conformed).rowsBetween(Window.unboundedPreceding, -1)
    return conformed.select(
        *POS_KEY, "outlet_code", "event_ts_utc", "business_date", amount_times_qty("unit_price", "qty").alias("amount"),
        F.col("ingest_date").alias("known_from"), F.min("ingest_date").over(ahead).alias("known_to"),
    ).where(F.col("known_to").isNull() | (F.col("known_from") < F.col("known_to")))


def outlet_records(outlet_cdc: DataFrame) -> DataFrame:
    """Every record of the outlet log with the channel it leaves valid (NULL for a delete) and when it does so."""
    deleted = F.coalesce(F.col("__op") == "D", F.lit(False))
    order = Window.partitionBy("outlet_code").orderBy(F.col("valid_from").asc_nulls_last(), F.col("__seq").asc_nulls_last())
    return outlet_cdc.select(
        "outlet_code", F.when(~deleted, F.col("channel")).alias("channel"), timebase.zoneless("__op_ts").alias("valid_from"), "__seq", "extract_date"
    ).withColumn("valid_to", F.lead("valid_from").over(order))


def channels_as_known(copies: DataFrame, records: DataFrame) -> DataFrame:
    """Each counted copy with its outlet's channel at sale time, split where a late record changed what was known of it."""
    final = point_in_time_join(copies, records, ["outlet_code"], "event_ts_utc", {"channel": "channel", "extract_date": "since"})
    in_time = F.col("since").isNull() | (F.col("since") <= F.col("known_from"))
    columns = [*copies.columns, "channel"]
    # Only where the deciding record landed after the line do earlier records matter.
    late = final.where(~in_time).drop("channel", "since")
    r = records.select(F.col("outlet_code").alias("_outlet"), F.col("valid_from").alias("_from"), F.col("__seq").alias("_seq"), F.col("extract_date").alias("_landed"), "channel")
    known = late.join(r, (late["outlet_code"] == r["_outlet"]) & (r["_from"] <= late["event_ts_utc"])).drop("_outlet")
    unknown = late.select("*", F.lit(None).cast("timestamp_ntz").alias("_from"), F.lit(None).cast("bigint").alias("_seq"), F.col("known_from").alias("_landed"), F.lit(None).cast("string").alias("channel"))
    newer = Window.partitionBy(*POS_KEY, "known_from").orderBy(F.col("_from").desc_nulls_last(), F.col("_seq").desc_nulls_last())
    split = known.unionByName(unknown).withColumn("_replaced", F.min("_landed").over(newer.rowsBetween(Window.unboundedPreceding, -1)))
    split = split.withColumns({"known_from": F.greatest("known_from", "_landed"), "known_to": F.least("known_to", "_replaced")})
    return final.where(in_time).select(columns).unionByName(split.where(F.col("known_to").isNull() | (F.col("known_from") < F.col("known_to"))).select(columns))


def sales_restatement_log(conformed_pos: DataFrame, outlet_cdc: DataFrame) -> DataFrame:
    """Every change of a daily channel sales figure, with the day it became known and the values before and after.

    A figure that does not exist has NULL gross sales and no lines, so its first appearance is a change too.
    """
    lines = channels_as_known(counted_copies(conformed_pos), outlet_records(outlet_cdc))
    priced = F.col("amount").isNotNull().cast("int")
    step = lambda day, sign: F.struct(F.col(day).alias("known_on"), (F.col("amount") * sign).alias("amount"), F.lit(sign).alias("lines"), (priced * sign).alias("priced"))
    steps = lines.select("channel", "business_date", F.explode(F.array(step("known_from", 1), step("known_to", -1))).alias("step")).where("step.known_on is not null")
    change = steps.groupBy("channel", "business_date", "step.known_on").agg(*[F.sum(f"step.{c}").alias(c) for c in ("amount", "lines", "priced")])
    order = Window.partitionBy("channel", "business_date").orderBy("known_on")
    until = {"after": order.rowsBetween(Window.unboundedPreceding, Window.currentRow), "before": order.rowsBetween(Window.unboundedPreceding, -1)}
    values = {}
    for name, rows in until.items():
        values[f"gross_{name}_inr"] = F.when(F.sum("priced").over(rows) > 0, F.round(F.sum("amount").over(rows), 2)).cast("double")
        values[f"lines_{name}"] = F.coalesce(F.sum("lines").over(rows), F.lit(0)).cast("bigint")
    changed = (F.col("lines_before") != F.col("lines_after")) | ~F.col("gross_before_inr").eqNullSafe(F.col("gross_after_inr"))
    return change.withColumns(values).where(changed).select(
        "known_on", "channel", "business_date", "gross_before_inr", "gross_after_inr", "lines_before", "lines_after"
    )


def sales_figure_trace(conformed_pos: DataFrame, outlets: DataFrame) -> DataFrame:
    """Every daily channel sales figure by the landing files behind it, with the rows of each file that were dropped as repeats.

    All copies of a line belong to the figure that counts it, whatever they say themselves.
    """
    copies = pos_line_copies(conformed_pos)
    rows = conformed_pos.select(
        "source_file", (F.row_number().over(copies) == 1).alias("counts"), amount_times_qty("unit_price", "qty").alias("amount"),
        *[F.first(c).over(copies).alias(c) for c in ("outlet_code", "event_ts_utc", "business_date")],
    )
    traced = point_in_time_join(rows, outlets, ["outlet_code"], "event_ts_utc", {"channel": "channel"})
    counted = F.count_if("counts")
    return traced.groupBy("channel", "business_date", "source_file").agg(
        F.count("*").alias("landed_rows"), counted.alias("counted_lines"), (F.count("*") - counted).alias("dropped_rows"),
        F.coalesce(F.round(F.sum(F.when(F.col("counts"), F.col("amount"))), 2).cast("double"), F.lit(0.0)).alias("gross_sales_inr"),
    )
