"""The warehouse over one folder of raw tables: every model as a lazy DataFrame.

``Warehouse(spark, root)`` reads the raw tables under ``root`` and exposes the staging, clean
and marts models. Nothing is computed until an action runs; each metric's plan reaches back to
the raw scans, so Catalyst prunes columns and pushes filters all the way down.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from provena.plans import clean, marts, staging
from provena.sources.feeds import read_table, scan_excluding


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, unreadable_files: Iterable[str] = ()):
        """``unreadable_files`` names landing files that every scan leaves out."""
        self.spark = spark
        self.root = root
        self.unreadable_files = list(unreadable_files)

    def raw(self, name: str) -> DataFrame:
        return scan_excluding(read_table(self.spark, self.root, name), self.unreadable_files)

    # staging
    @cached_property
    def stage_pos_lines(self) -> DataFrame:
        return staging.stage_pos_lines(self.raw("pos_lines"))

    @cached_property
    def stage_reefer_readings(self) -> DataFrame:
        return staging.stage_reefer_readings(self.raw("reefer_readings"))

    @cached_property
    def stage_wms_scans(self) -> DataFrame:
        return staging.stage_wms_scans(self.raw("wms_scans"))

    # clean
    @cached_property
    def outlet_history(self) -> DataFrame:
        return clean.outlet_history(self.raw("outlet_cdc"))

    @cached_property
    def outlet_history_versions(self) -> DataFrame:
        return clean.outlet_history_versions(self.raw("outlet_cdc"))

    @cached_property
    def product_history(self) -> DataFrame:
        return clean.product_history(self.raw("product_cdc"))

    @cached_property
    def product_history_versions(self) -> DataFrame:
        return clean.product_history_versions(self.raw("product_cdc"))

    @cached_property
    def orders_current(self) -> DataFrame:
        return clean.orders_current(self.raw("order_cdc"))

    @cached_property
    def outlet_current_state(self) -> DataFrame:
        return clean.outlet_current_state(self.outlet_history)

    # marts
    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return marts.warehouse_dimension(self.raw("warehouse_master"))

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return marts.carrier_dimension(self.raw("carrier_master"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.date_dimension(self.raw("fiscal_calendar"))

    # Sales lines for metrics that need one side's attributes only, so that the other is never joined.
    @cached_property
    def sales_with_outlets(self) -> DataFrame:
        return marts.sales_with_outlets(self.stage_pos_lines, self.outlet_history)

    @cached_property
    def sales_with_products(self) -> DataFrame:
        return marts.sales_with_products(self.stage_pos_lines, self.product_history)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.stage_pos_lines, self.outlet_history, self.product_history)

    @cached_property
    def fact_cold_chain_readings(self) -> DataFrame:
        return marts.fact_cold_chain_readings(self.stage_reefer_readings, self.dim_warehouse)

    @cached_property
    def fact_warehouse_scans(self) -> DataFrame:
        return marts.fact_warehouse_scans(self.stage_wms_scans, self.dim_warehouse)


class BuiltWarehouse:
    """The models as written by :func:`provena.plans.build.build_warehouse`.

    Metrics run here read the materialised layers, so a date-range metric prunes the fact's
    date partitions and reads only the columns it uses, instead of re-staging raw feeds.
    """

    TABLES = {
        "stage_pos_lines": "staging.pos_transactions",
        "stage_reefer_readings": "staging.reefer_telemetry",
        "stage_wms_scans": "staging.wms_scan_events",
        "outlet_history": "clean.dim_outlet",
        "product_history": "clean.dim_product",
        "orders_current": "clean.orders_current",
        "dim_date": "marts.dim_date",
        "dim_warehouse": "marts.dim_warehouse",
        "dim_carrier": "marts.dim_carrier",
        "fact_sales": "marts.fact_sales",
        "sales_with_outlets": "marts.fact_sales",
        "sales_with_products": "marts.fact_sales",
        "fact_cold_chain_readings": "marts.fact_cold_chain_reading",
        "fact_warehouse_scans": "marts.fact_wms_scan_event",
    }

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, name: str) -> DataFrame:
        tables = type(self).TABLES
        if name in tables:
            return self.spark.table(tables[name])
        if name == "outlet_history_versions":
            # Stored versions carry no capture sequence; (valid_from, valid_to) orders them.
            from pyspark.sql import functions as F
            return self.spark.table(tables["outlet_history"]).withColumn("__seq", F.lit(0).cast("bigint"))
        if name == "outlet_current_state":
            return clean.outlet_current_state(self.spark.table(tables["outlet_history"]))
        raise AttributeError(name)
