"""Reconciliation of the published weekly sales report with the feeds.

The published report is believed to count raw rows (repeats kept), to bucket weeks by landing
day rather than sale day, and to use the till's channel. Rebuilding it with those faults and
comparing shows whether they explain the published figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.functions import timebase
from provena.functions.exact import COUNT, amount_times_qty, money, pct_change
from provena.operators.aggregates import safe_corr
from provena.operators.setops import result_diff

# Weeks of the published report are seven-day buckets counted from this day (a Wednesday);
# ``week_ending`` names a bucket by its first day.
WEEK_ANCHOR = dt.date(2025, 1, 1)


def _weekly(df: DataFrame, date_col: str, anchor=WEEK_ANCHOR) -> DataFrame:
    return df.groupBy(
        timebase.anchored_bucket(date_col, anchor, 7).alias("week_ending"), "channel"
    ).agg(
        F.round(F.sum(amount_times_qty("unit_price", "qty")), 2).cast("double").alias("gross_sales_inr"),
        F.sum(F.col("qty").cast("bigint")).alias("units_sold"),
        F.count_distinct("basket_id").alias("basket_count"),
    )


def legacy_report_rebuild(raw_pos: DataFrame, anchor=WEEK_ANCHOR) -> DataFrame:
    """The weekly report rebuilt the faulty way: raw rows, landing-day weeks, till channel."""
    rows = raw_pos.select(
        "ingest_date", "channel", "unit_price", "basket_id",
        F.coalesce(F.col("qty"), F.col("quantity_units")).alias("qty"),
    )
    return _weekly(rows, "ingest_date", anchor).select(
        "week_ending", "channel",
        F.col("gross_sales_inr").alias("reconstructed_gross_sales_inr"),
        F.col("units_sold").alias("reconstructed_units_sold"),
        F.col("basket_count").alias("reconstructed_basket_count"),
    )


def legacy_report_comparison(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Published and rebuilt figures side by side per matching week and channel."""
    p = published.select(
        "week_ending", "channel",
        F.col("gross_sales_inr").alias("legacy_gross_sales_inr"),
        F.col("units_sold").alias("legacy_units_sold"),
    )
    joined = p.join(rebuilt, on=["week_ending", "channel"], how="inner")
    return joined.select(
        "week_ending", "channel", "legacy_gross_sales_inr", "reconstructed_gross_sales_inr",
        pct_change("legacy_gross_sales_inr", "reconstructed_gross_sales_inr", 1).alias("pct_diff"),
        "legacy_units_sold", "reconstructed_units_sold",
    )


def legacy_reconciliation_summary(comparison: DataFrame) -> DataFrame:
    """One row: pairs compared, mean absolute, least and greatest difference, correlation."""
    abs_pct = F.abs(F.col("pct_diff")).cast("decimal(20,1)")
    return comparison.agg(
        F.count(F.lit(1)).alias("weeks_compared"),
        F.round(F.try_divide(F.sum(abs_pct), F.count(abs_pct).cast(COUNT)), 1).cast("double").alias("avg_abs_pct_diff"),
        F.min("pct_diff").alias("min_pct_diff"),
        F.max("pct_diff").alias("max_pct_diff"),
        F.round(safe_corr("legacy_gross_sales_inr", "reconstructed_gross_sales_inr"), 3).alias("correlation"),
    )


def weekly_sales_result_diff(raw_pos: DataFrame, staged_pos: DataFrame, anchor=WEEK_ANCHOR) -> DataFrame:
    """Weekly channel figures that change when the raw method is replaced by staged lines
    bucketed on business date."""
    a = legacy_report_rebuild(raw_pos, anchor).select(
        "week_ending", "channel",
        F.col("reconstructed_gross_sales_inr").alias("gross_sales_inr"),
        F.col("reconstructed_units_sold").alias("units_sold"),
    )
    b = _weekly(staged_pos, "business_date", anchor).select("week_ending", "channel", "gross_sales_inr", "units_sold")
    return result_diff(a, b, "raw_only", "staged_only")


def weekly_sales_gap_causes(raw_pos: DataFrame, sales: DataFrame, published: DataFrame, anchor=WEEK_ANCHOR) -> DataFrame:
    """The gap between published and true weekly sales, split into its causes one correction at a time.

    ``sales`` are staged lines with both channels. Starting from the rebuilt report, repeats are dropped, then lines move to
    the week of their business day, then to the outlet master's channel; each step's difference is that cause's share, so the
    published figure and all causes add up to true sales exactly. Staged lines are read once for the last three figures.
    """
    week = lambda day: timebase.anchored_bucket(day, anchor, 7)
    gross = F.sum("amount")
    raw = raw_pos.groupBy(week("ingest_date").alias("week_start"), "channel").agg(
        F.sum(amount_times_qty("unit_price", F.coalesce(F.col("qty"), F.col("quantity_units")))).alias("amount")
    ).select("week_start", "channel", F.lit("rebuilt").alias("figure"), "amount")
    lines = sales.groupBy(week("ingest_date").alias("landed"), week("business_date").alias("sold"), "channel_pos", "channel_master").agg(
        F.sum(amount_times_qty("unit_price", "qty")).alias("amount")
    )
    figure = lambda name, week_start, channel: F.struct(F.col(week_start).alias("week_start"), F.col(channel).alias("channel"), F.lit(name).alias("figure"))
    corrected = lines.select(F.explode(F.array(
        figure("without_repeats", "landed", "channel_pos"), figure("by_business_day", "sold", "channel_pos"), figure("true", "sold", "channel_master")
    )).alias("f"), "amount").select("f.*", "amount")
    report = published.select(F.col("week_ending").alias("week_start"), "channel", F.lit("published").alias("figure"), money("gross_sales_inr").alias("amount"))
    totals = raw.unionByName(corrected).unionByName(report).groupBy("week_start", "channel").pivot(
        "figure", ["published", "rebuilt", "without_repeats", "by_business_day", "true"]
    ).agg(gross)
    paisa = lambda name: F.coalesce(F.round(F.col(name), 2), F.lit(0))
    cause = lambda after, before: (paisa(after) - paisa(before)).cast("double")
    return totals.select(
        "week_start", "channel", F.col("published").cast("double").alias("published_inr"), (paisa("rebuilt") - F.col("published")).cast("double").alias("unexplained_inr"),
        cause("without_repeats", "rebuilt").alias("repeats_inr"), cause("by_business_day", "without_repeats").alias("booking_day_inr"),
        cause("true", "by_business_day").alias("channel_inr"), paisa("true").cast("double").alias("gross_sales_inr"),
    )
