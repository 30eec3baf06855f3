"""Marts: dimensions and the three facts, each joined as of its event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provena.functions import units
from provena.operators.joins import lookup_join, point_in_time_join


def warehouse_dimension(master: DataFrame) -> DataFrame:
    return master.select(
        "warehouse_code", "warehouse_name", "city", "region_name", "timezone",
        F.col("chilled_capacity_pallets").cast("int"),
    )


def carrier_dimension(master: DataFrame) -> DataFrame:
    return master.select(
        "carrier_id", "carrier_name", "mode", F.col("sla_hours").cast("int"), F.col("rate_per_km").cast("double")
    )


def date_dimension(calendar: DataFrame) -> DataFrame:
    """The published fiscal calendar, typed. Its periods are taken as published, never recomputed."""
    return calendar.select(
        "calendar_date", "fiscal_year", "fiscal_quarter", "fiscal_month_no", "iso_week", "day_of_week",
        (F.col("is_weekend") != 0).alias("is_weekend"),
    )


def fiscal_year_start(day: Column) -> Column:
    """The 1 April on or before a date."""
    return F.add_months(F.trunc(F.add_months(day, -3), "year"), 3)


def fiscal_calendar(span: DataFrame) -> DataFrame:
    """The fiscal calendar of every day from ``start_date`` to ``end_date`` of the one row in ``span``.

    Fiscal years run from 1 April to 31 March and are named by the year in which they end. A day's row depends on the day alone.
    """
    days = span.where("start_date <= end_date").select(F.explode(F.sequence("start_date", "end_date")).alias("calendar_date"))
    shifted = F.add_months(F.trunc("calendar_date", "month"), -3)  # April becomes January
    return days.select(
        "calendar_date", F.concat(F.lit("FY"), F.lpad(((F.year(shifted) + 1) % 100).cast("string"), 2, "0")).alias("fiscal_year"),
        F.concat(F.lit("Q"), F.quarter(shifted)).alias("fiscal_quarter"), F.month(shifted).alias("fiscal_month_no"), F.weekofyear("calendar_date").alias("iso_week"),
        F.date_format("calendar_date", "EEEE").alias("day_of_week"), (F.weekday("calendar_date") >= 5).alias("is_weekend"),
    )


FACT_SALES_COLUMNS = [
    "txn_id", "txn_line_no", "basket_id", "outlet_code", "sku_code", "business_date", "event_ts_utc",
    "event_ts_local", "channel_pos", "channel_master", "outlet_format", "outlet_city", "route_code",
    "warehouse_code", "category", "brand", "is_chilled", "gst_rate_pct", "case_pack", "qty", "uom",
    "qty_eaches", "unit_price", "discount_amount", "tax_amount", "payment_mode", "promo_code",
    "source_file",
]


def sales_with_outlets(staged_pos: DataFrame, outlets: DataFrame) -> DataFrame:
    """Each staged line with the outlet version valid at its UTC sale time.

    Both the till's channel and the master's are kept. Joining local time to UTC validity would
    misattribute sales near a change, so the UTC time is used on both sides.
    """
    return point_in_time_join(
        staged_pos.withColumnRenamed("channel", "channel_pos"), outlets, ["outlet_code"], "event_ts_utc",
        {"channel": "channel_master", "outlet_format": "outlet_format", "city": "outlet_city",
         "route_code": "route_code", "warehouse_code": "warehouse_code"},
    )


def sales_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with the product version valid at its UTC sale time, and its quantity in eaches by
    that version's case pack."""
    with_product = point_in_time_join(
        lines, products, ["sku_code"], "event_ts_utc",
        {"category": "category", "brand": "brand", "is_chilled": "is_chilled",
         "gst_rate_pct": "gst_rate_pct", "case_pack": "case_pack"},
    )
    return with_product.withColumn("qty_eaches", units.to_eaches("qty", "uom", "case_pack"))


def fact_sales(staged_pos: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    """Each staged line with the outlet and product versions valid at its UTC sale time."""
    return sales_with_products(sales_with_outlets(staged_pos, outlets), products).select(*FACT_SALES_COLUMNS)


FACT_COLD_CHAIN_COLUMNS = [
    "device_id", "telemetry_vendor", "firmware_version", "warehouse_code", "warehouse_name",
    "region_name", "gateway_id", "route_code", "reading_ts_utc", "temp_value", "temp_unit_resolved",
    "temp_c", "above_band", "below_band", "door_open_flag", "source_dt",
]


def fact_cold_chain_readings(staged: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each staged reading with warehouse name and region and strict 2-8 Celsius band flags."""
    joined = lookup_join(staged, warehouses, ["warehouse_code"], ["warehouse_name", "region_name"])
    return joined.select(
        *[c for c in FACT_COLD_CHAIN_COLUMNS[:12]],
        units.above_band("temp_c").alias("above_band"),
        units.below_band("temp_c").alias("below_band"),
        "door_open_flag", "source_dt",
    )


FACT_SCAN_COLUMNS = [
    "scan_id", "warehouse_code", "warehouse_name", "region_name", "event_type", "order_number",
    "sku_code", "pallet_id", "qty_cases", "event_ts_local", "event_date", "source_dt",
]


def fact_warehouse_scans(staged: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each staged scan (repeats kept) with warehouse name and region; no journey stitching."""
    return lookup_join(staged, warehouses, ["warehouse_code"], ["warehouse_name", "region_name"]).select(
        *FACT_SCAN_COLUMNS
    )
