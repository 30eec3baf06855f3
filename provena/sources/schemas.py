"""Superset schemas of the raw feeds.

A feed whose layout drifted is read with one schema holding every column it ever had, so files
of either layout align by name and a column absent from a file reads as NULL.
"""

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "tinyint": T.ByteType(), "smallint": T.ShortType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``name type, name type, ...`` (all columns nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


POS_LINES = _schema(
    "txn_id string, txn_line_no smallint, basket_id string, outlet_code string, channel string, "
    "sku_code string, event_ts string, qty int, quantity_units int, uom string, unit_price double, "
    "discount_amount double, tax_amount double, payment_mode string, till_id smallint, "
    "cashier_id string, promo_code string, loyalty_id string, source_file string, ingest_date date"
)
REEFER_READINGS = _schema(
    "device_id string, telemetry_vendor string, firmware_version string, vehicle_registration string, "
    "route_code string, warehouse_code string, gateway_id string, reading_ts string, temp_value double, "
    "temp_unit string, humidity_pct double, door_open_flag tinyint, gps_lat double, gps_lon double, "
    "battery_pct double, dt date"
)
WMS_SCANS = _schema(
    "scan_id string, warehouse_code string, event_type string, order_number string, sku_code string, "
    "batch_id string, qty_cases smallint, pallet_id string, dock_door tinyint, operator_id string, "
    "handheld_device string, event_ts string, dt date"
)
ORDER_CDC = _schema(
    "order_number string, __op string, __op_ts string, __seq bigint, outlet_code string, "
    "warehouse_code string, route_code string, order_date string, requested_delivery_date string, "
    "order_status string, line_count smallint, order_value_gross double, discount_amount double, "
    "tax_amount double, source_system string, extract_date date"
)
OUTLET_CDC = _schema(
    "outlet_code string, __op string, __op_ts string, __seq bigint, outlet_name string, channel string, "
    "outlet_format string, city string, route_code string, warehouse_code string, credit_limit double, "
    "credit_terms_days bigint, gst_number string, status string, extract_date date"
)
PRODUCT_CDC = _schema(
    "sku_code string, __op string, __op_ts string, __seq bigint, product_name string, category string, "
    "brand string, case_pack bigint, mrp double, list_price double, gst_rate_pct double, "
    "shelf_life_days bigint, is_chilled bigint, status string, extract_date date"
)
UOM_CONVERSION = _schema("sku_code string, eaches_per_case int, base_uom string, case_uom string")
WAREHOUSE_MASTER = _schema(
    "warehouse_code string, warehouse_name string, city string, region_name string, timezone string, "
    "chilled_capacity_pallets int"
)
CARRIER_MASTER = _schema("carrier_id string, carrier_name string, mode string, sla_hours int, rate_per_km double")
LEGACY_WEEKLY_REPORT = _schema(
    "week_ending date, channel string, gross_sales_inr double, units_sold bigint, basket_count bigint, "
    "prepared_by string, note string"
)
FEED_MANIFEST = _schema(
    "feed string, partition string, batch_file string, file_count int, row_count bigint, bytes bigint"
)

FISCAL_CALENDAR = _schema(
    "calendar_date date, fiscal_year string, fiscal_quarter string, fiscal_month_no int, iso_week int, "
    "day_of_week string, is_weekend int"
)

RAW_SCHEMAS = {
    "pos_lines": POS_LINES,
    "reefer_readings": REEFER_READINGS,
    "wms_scans": WMS_SCANS,
    "order_cdc": ORDER_CDC,
    "outlet_cdc": OUTLET_CDC,
    "product_cdc": PRODUCT_CDC,
    "uom_conversion": UOM_CONVERSION,
    "warehouse_master": WAREHOUSE_MASTER,
    "carrier_master": CARRIER_MASTER,
    "legacy_weekly_report": LEGACY_WEEKLY_REPORT,
    "feed_manifest": FEED_MANIFEST,
    "fiscal_calendar": FISCAL_CALENDAR,
}

# Landing layout of each feed: the column that names its date directories.
PARTITION_COLUMNS = {
    "pos_lines": "ingest_date",
    "reefer_readings": "dt",
    "wms_scans": "dt",
    "order_cdc": "extract_date",
    "outlet_cdc": "extract_date",
    "product_cdc": "extract_date",
}

# Names the manifest and the checks use for the three event feeds, and their tables.
EVENT_FEEDS = {
    "pos_transactions": "pos_lines",
    "reefer_telemetry": "reefer_readings",
    "wms_scan_events": "wms_scans",
}

# Names of the change-log feeds, and their tables.
CDC_FEEDS = {
    "outlet_master": "outlet_cdc",
    "product_master": "product_cdc",
    "sales_order_header": "order_cdc",
}
