"""Clean models: master histories and current orders replayed from the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.functions import timebase
from provena.operators.cdc import current_state, scd2_history

OUTLET_ATTRIBUTES = [
    "outlet_name", "channel", "outlet_format", "city", "route_code", "warehouse_code",
    "credit_limit", "credit_terms_days", "gst_number", "status",
]
PRODUCT_ATTRIBUTES = [
    "product_name", "category", "brand", "case_pack", "mrp", "list_price", "gst_rate_pct",
    "shelf_life_days", "is_chilled", "status",
]
HISTORY_TAIL = ["valid_from", "valid_to", "is_current"]

# Source system whose order values are known to be high; flagged, never adjusted.
SUSPECT_SOURCE_SYSTEM = "PARTNER_API"


def _history(cdc: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    records = cdc.withColumn("_op_ts", timebase.zoneless("__op_ts"))
    return scd2_history(records, [key], "_op_ts", "__seq", "__op", attributes)


def outlet_history_versions(outlet_cdc: DataFrame) -> DataFrame:
    """Outlet history with each version's capture sequence, for total ordering."""
    return _history(outlet_cdc, "outlet_code", OUTLET_ATTRIBUTES)


def outlet_history(outlet_cdc: DataFrame) -> DataFrame:
    """Type-2 outlet history: one row per surviving version with its validity interval.

    The extract date plays no part: records land in unrelated extracts, so only (commit time,
    sequence) orders them.
    """
    return outlet_history_versions(outlet_cdc).select("outlet_code", *OUTLET_ATTRIBUTES, *HISTORY_TAIL)


def product_history_versions(product_cdc: DataFrame) -> DataFrame:
    return _history(product_cdc, "sku_code", PRODUCT_ATTRIBUTES)


def product_history(product_cdc: DataFrame) -> DataFrame:
    """Type-2 product history, by the same rule as the outlet history."""
    return product_history_versions(product_cdc).select("sku_code", *PRODUCT_ATTRIBUTES, *HISTORY_TAIL)


ORDER_COLUMNS = [
    "order_number", "outlet_code", "warehouse_code", "route_code", "order_date",
    "requested_delivery_date", "order_status", "line_count", "order_value_gross", "discount_amount",
    "tax_amount", "source_system", "partner_api_freight_flag", "last_updated_ts",
]


def conform_order_rows(latest: DataFrame) -> DataFrame:
    """Typed current-order columns from winning change records."""
    return latest.select(
        "order_number", "outlet_code", "warehouse_code", "route_code",
        timebase.as_date("order_date").alias("order_date"),
        timebase.as_date("requested_delivery_date").alias("requested_delivery_date"),
        "order_status", "line_count", "order_value_gross", "discount_amount", "tax_amount",
        "source_system",
        (F.col("source_system") == F.lit(SUSPECT_SOURCE_SYSTEM)).alias("partner_api_freight_flag"),
        timebase.zoneless("__op_ts").alias("last_updated_ts"),
    )


def orders_current(order_cdc: DataFrame) -> DataFrame:
    """Live orders: the highest-sequence record per order wins whatever its time; a winning
    delete removes the order. Values are flagged by source, never adjusted."""
    return conform_order_rows(current_state(order_cdc, ["order_number"], "__seq", "__op"))


def outlet_current_state(history: DataFrame) -> DataFrame:
    """Current attributes of outlets still live: their open history version."""
    return history.where(F.col("is_current")).select(
        "outlet_code", "outlet_name", "channel", "outlet_format", "city", "route_code",
        "warehouse_code", "credit_limit", "credit_terms_days", "status",
        F.col("valid_from").alias("since"),
    )
