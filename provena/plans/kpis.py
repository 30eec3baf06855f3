"""The catalogued metrics: each a function of its mart table and an inclusive date range.

Money is summed exactly as decimals and rounded half away from zero; percentages divide
exactly and are NULL when the denominator is zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.functions import timebase
from provena.functions.exact import COUNT, amount_times_qty, exact_mean_rounded, money, pct
from provena.operators.aggregates import count_where, group_median
from provena.operators.cdc import attribute_changes

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 6, 30)
# Orders count as matured when due at least this many days before the latest order date.
MATURITY_GRACE_DAYS = 2


def gross_sales_inr(places: int = 2):
    return F.round(F.sum(amount_times_qty("unit_price", "qty")), places).cast("double")


def gross_sales_by_channel(fact_sales: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily gross sales, native units and lines by the outlet master's channel.

    Native ``qty`` is used, never eaches; lines with no outlet version form the NULL channel.
    """
    return (
        fact_sales.where(timebase.date_range_filter("business_date", start_date, end_date))
        .groupBy(F.col("channel_master").alias("channel"), "business_date")
        .agg(
            gross_sales_inr().alias("gross_sales_inr"),
            F.sum(F.col("qty").cast("bigint")).alias("units_sold_native"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def units_sold_eaches(fact_sales: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily units in eaches; a case line with no pack size adds nothing."""
    return (
        fact_sales.where(timebase.date_range_filter("business_date", start_date, end_date))
        .groupBy("business_date")
        .agg(F.sum("qty_eaches").cast("bigint").alias("units_sold_eaches"))
    )


def basket_count(fact_sales: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Distinct baskets per master channel and business day; not additive across groups."""
    return (
        fact_sales.where(timebase.date_range_filter("business_date", start_date, end_date))
        .groupBy(F.col("channel_master").alias("channel"), "business_date")
        .agg(F.count_distinct("basket_id").alias("basket_count"))
    )


def cold_chain_excursion_rate(fact_cold_chain: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Monthly share of readings above and below the band by warehouse and vendor.

    The range compares times to the bound dates at midnight, so the end day after midnight is
    left out. With both bounds None every reading counts, including those with no time.
    """
    rows = fact_cold_chain
    if start_date is not None and end_date is not None:
        rows = rows.where(timebase.day_bounds_filter("reading_ts_utc", start_date, end_date))
    return (
        rows
        .groupBy("warehouse_name", "telemetry_vendor", timebase.month_start("reading_ts_utc").alias("month"))
        .agg(
            F.count("temp_c").alias("readings"),
            count_where(F.col("above_band")).alias("excursion_readings"),
            count_where(F.col("below_band")).alias("_below"),
        )
        .select(
            "warehouse_name", "telemetry_vendor", "month", "readings", "excursion_readings",
            pct("excursion_readings", "readings", 2).alias("excursion_pct"),
            pct("_below", "readings", 2).alias("below_band_pct"),
        )
    )


def warehouse_day_medians(fact_scans: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Per warehouse and day having both stages, exact median RECEIVE and DISPATCH times in
    epoch microseconds."""
    scans = (
        fact_scans.where(timebase.date_range_filter("event_date", start_date, end_date))
        .where(F.col("event_type").isin("RECEIVE", "DISPATCH"))
        .select("warehouse_name", "event_date", "event_type", timebase.epoch_micros("event_ts_local").alias("_us"))
    )
    medians = group_median(scans, ["warehouse_name", "event_date", "event_type"], "_us", "_med")

    def stage(name: str) -> F.Column:
        return F.max(F.when(F.col("event_type") == name, F.col("_med")))

    return (
        medians.groupBy("warehouse_name", "event_date")
        .agg(stage("RECEIVE").alias("med_receive_us"), stage("DISPATCH").alias("med_dispatch_us"))
        .where(F.col("med_receive_us").isNotNull() & F.col("med_dispatch_us").isNotNull())
    )


def warehouse_cycle_time_proxy(fact_scans: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Minute boundaries from median RECEIVE to median DISPATCH per warehouse-day, averaged.

    The gap counts minute boundaries crossed (floored minutes subtracted), so it may be
    negative when dispatch medians precede receive medians.
    """
    minute = F.lit(60_000_000).cast("decimal(20,0)")
    days = warehouse_day_medians(fact_scans, start_date, end_date).withColumn(
        "gap",
        (F.floor(F.col("med_dispatch_us").cast("decimal(22,1)") / minute)
         - F.floor(F.col("med_receive_us").cast("decimal(22,1)") / minute)).cast("bigint"),
    )
    return days.groupBy("warehouse_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.try_divide(F.sum(F.col("gap").cast(COUNT)), F.count("gap").cast(COUNT)), 1)
        .cast("double")
        .alias("avg_gap_minutes"),
    )


def channel_reclassification_history(
    outlet_versions: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Versions whose channel differs from the previous version's, filtered after the lag.

    Versions are ordered by start, then end (open last), then capture sequence.
    """
    order = [F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(), F.col("__seq").asc_nulls_last()]
    changes = attribute_changes(outlet_versions, ["outlet_code"], "channel", order, "channel_before", "channel_after")
    return changes.where(timebase.day_bounds_filter("valid_from", start_date, end_date)).select(
        "outlet_code", "channel_before", "channel_after", F.col("valid_from").alias("changed_at"), "is_current"
    )


def order_value_by_source_system(orders_current: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Live orders, mean and total gross value by source system, as reported (not corrected)."""
    return (
        orders_current.where(timebase.date_range_filter("order_date", start_date, end_date))
        .groupBy("source_system")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_mean_rounded("order_value_gross", 0).alias("avg_order_value_gross"),
            F.round(F.sum(money("order_value_gross")), 0).cast("double").alias("total_order_value_gross"),
        )
    )


def service_level(orders_current: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """On-time delivery rate over matured orders in the range; exactly one row.

    Maturity is measured from the latest order date over the whole table, a scalar subquery
    evaluated once, not from the filtered range.
    """
    latest = orders_current.select(F.max("order_date")).scalar()
    due_by = F.date_sub(latest, MATURITY_GRACE_DAYS)
    evaluable = orders_current.where(
        timebase.date_range_filter("order_date", start_date, end_date) & (F.col("requested_delivery_date") <= due_by)
    )
    delivered = F.col("order_status") == F.lit("DELIVERED")
    on_time = delivered & (F.to_date("last_updated_ts") <= F.col("requested_delivery_date"))
    late = delivered & (F.to_date("last_updated_ts") > F.col("requested_delivery_date"))
    return evaluable.agg(
        F.count(F.lit(1)).alias("evaluable_orders"),
        count_where(on_time).alias("delivered_on_time"),
        count_where(late).alias("delivered_late"),
        count_where(F.col("order_status") != F.lit("DELIVERED")).alias("not_delivered"),
    ).select(
        "evaluable_orders", "delivered_on_time", "delivered_late", "not_delivered",
        pct("delivered_on_time", "evaluable_orders", 2).alias("service_level_pct"),
    )


@dataclass(frozen=True)
class Kpi:
    name: str
    source: str
    definition: str
    compute: Callable[..., DataFrame]


CATALOGUE: dict[str, Kpi] = {
    k.name: k
    for k in [
        Kpi("gross_sales_by_channel", "sales_with_outlets",
            "Sum of unit_price * qty (native units) by master channel and business date, 2 places.",
            gross_sales_by_channel),
        Kpi("units_sold_eaches", "sales_with_products",
            "Sum of qty converted to eaches by business date; case lines without pack size add nothing.",
            units_sold_eaches),
        Kpi("basket_count", "sales_with_outlets",
            "Distinct basket_id by master channel and business date; not additive.",
            basket_count),
        Kpi("cold_chain_excursion_rate", "fact_cold_chain_readings",
            "Share of Celsius readings above 8 and below 2 by warehouse, vendor and UTC month, 2 places.",
            cold_chain_excursion_rate),
        Kpi("warehouse_cycle_time_proxy", "fact_warehouse_scans",
            "Mean minute gap from median RECEIVE to median DISPATCH over warehouse-days with both.",
            warehouse_cycle_time_proxy),
        Kpi("channel_reclassification_history", "outlet_history_versions",
            "Outlet versions whose channel differs from the previous version's, by change time.",
            channel_reclassification_history),
        Kpi("order_value_by_source_system", "orders_current",
            "Live orders with mean and total gross value by source system, 0 places; not corrected.",
            order_value_by_source_system),
        Kpi("service_level", "orders_current",
            "Delivered on or before the requested date over orders matured 2 days before the latest order date.",
            service_level),
    ]
}


def run_kpi(warehouse, name: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Run a catalogued metric by name over a date range on a :class:`Warehouse`."""
    if name not in CATALOGUE:
        raise KeyError(f"unknown metric {name!r}; known: {sorted(CATALOGUE)}")
    kpi = CATALOGUE[name]
    return kpi.compute(getattr(warehouse, kpi.source), start_date, end_date)
