"""Staging models: the three event feeds made typed, time-corrected and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from provena.functions import timebase, units
from provena.operators.dedup import distinct_rows, first_per_key, within_key

# Local business day offset of POS sale times from UTC, in minutes.
POS_LOCAL_OFFSET_MINUTES = 330

POS_KEY = ["txn_id", "txn_line_no"]

STAGED_POS_COLUMNS = [
    "txn_id", "txn_line_no", "basket_id", "outlet_code", "channel", "sku_code", "qty", "uom",
    "loyalty_id", "unit_price", "discount_amount", "tax_amount", "payment_mode", "till_id",
    "cashier_id", "promo_code", "source_file", "event_ts_utc", "event_ts_local", "business_date",
    "ingest_date",
]


def conform_pos_lines(raw: DataFrame, offset_minutes: int = POS_LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Typed POS lines before deduplication.

    The layout changed on 2025-10-01: ``qty`` was renamed ``quantity_units``, so the quantity is
    whichever is set. Sale times are UTC; the local time and business date add the offset.
    """
    utc = timebase.zoneless("event_ts")
    return raw.select(
        "txn_id", "txn_line_no", "basket_id", "outlet_code", "channel", "sku_code",
        F.coalesce(F.col("qty"), F.col("quantity_units")).cast("int").alias("qty"),
        "uom", "loyalty_id", "unit_price", "discount_amount", "tax_amount", "payment_mode",
        "till_id", "cashier_id", "promo_code", "source_file",
        utc.alias("event_ts_utc"),
        timebase.plus_minutes(utc, offset_minutes).alias("event_ts_local"),
        timebase.business_date(utc, offset_minutes).alias("business_date"),
        "ingest_date",
    )


# Of a line's copies the one with the earliest sale time counts (unreadable last), then the earliest landing day,
# then the smallest landing file; remaining ties are exact repeats.
POS_ORDER = ["event_ts_utc", "ingest_date", "source_file"]


def pos_line_copies(conformed: DataFrame) -> WindowSpec:
    """The copies of each line, the one that counts first."""
    return within_key(conformed, POS_KEY, [F.col(c).asc_nulls_last() for c in POS_ORDER])


def dedup_pos_lines(conformed: DataFrame) -> DataFrame:
    """One row per line key: the copy that counts."""
    return first_per_key(conformed, POS_KEY, [F.col(c).asc_nulls_last() for c in POS_ORDER]).select(*STAGED_POS_COLUMNS)


def stage_pos_lines(raw: DataFrame, offset_minutes: int = POS_LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Stage raw POS lines: merged quantity, UTC and local times, business date, one row per key."""
    return dedup_pos_lines(conform_pos_lines(raw, offset_minutes))


STAGED_REEFER_COLUMNS = [
    "device_id", "telemetry_vendor", "firmware_version", "vehicle_registration", "route_code",
    "warehouse_code", "gateway_id", "reading_ts_utc", "temp_unit_resolved", "temp_value", "temp_c",
    "humidity_pct", "door_open_flag", "battery_pct", "gps_lat", "gps_lon", "source_dt",
]


def conform_reefer_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: fast firmware clocks corrected, units resolved, Celsius derived."""
    unit = units.resolve_unit("temp_unit", "telemetry_vendor")
    return raw.select(
        "device_id", "telemetry_vendor", "firmware_version", "vehicle_registration", "route_code",
        "warehouse_code", "gateway_id",
        units.correct_clock(timebase.zoneless("reading_ts"), "firmware_version").alias("reading_ts_utc"),
        unit.alias("temp_unit_resolved"),
        "temp_value",
        units.to_celsius("temp_value", unit).alias("temp_c"),
        "humidity_pct", "door_open_flag", "battery_pct", "gps_lat", "gps_lon",
        F.col("dt").alias("source_dt"),
    )


def stage_reefer_readings(raw: DataFrame) -> DataFrame:
    """Stage telemetry: corrected time, resolved unit, Celsius, exact repeats merged.

    The landing day is part of the row, so a copy that landed on another day survives.
    Readings with no value are kept.
    """
    return distinct_rows(conform_reefer_readings(raw)).select(*STAGED_REEFER_COLUMNS)


STAGED_SCAN_COLUMNS = [
    "scan_id", "warehouse_code", "event_type", "order_number", "sku_code", "batch_id", "qty_cases",
    "pallet_id", "dock_door", "operator_id", "handheld_device", "event_ts_local", "event_date",
    "source_dt",
]


def stage_wms_scans(raw: DataFrame) -> DataFrame:
    """Stage scans: site-local time typed (never shifted), scan date; repeats kept."""
    local = timebase.zoneless("event_ts")
    return raw.select(
        "scan_id", "warehouse_code", "event_type", "order_number", "sku_code", "batch_id",
        "qty_cases", "pallet_id", "dock_door", "operator_id", "handheld_device",
        local.alias("event_ts_local"),
        F.to_date(local).alias("event_date"),
        F.col("dt").alias("source_dt"),
    )
