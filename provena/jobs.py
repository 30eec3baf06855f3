"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds its models lazily from
the raw tables through :class:`~provena.plans.warehouse.Warehouse`, so one action runs the
whole plan and Catalyst optimises it end to end.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions.exact import amount_times_qty, money
from provena.operators.aggregates import ordered_report, top_values
from provena.plans import adhoc, analytics, build, forecast, journeys, kpis, marts, outages, quality, reconcile, restatements, staging
from provena.plans.warehouse import Warehouse
from provena.session import new_run_dir
from provena.streaming import incremental, pos_ingest, reefer_excursions
from provena.sources.feeds import read_table, table_path
from provena.sources.schemas import CDC_FEEDS, EVENT_FEEDS, PARTITION_COLUMNS


# ---- staging, clean and marts models -------------------------------------------------------

def stage_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_pos_lines


def stage_reefer_readings(spark: SparkSession, root: str, unreadable_files: Iterable[str] = ()) -> DataFrame:
    """Staged telemetry without the rows of named landing files that cannot be read."""
    return Warehouse(spark, root, unreadable_files).stage_reefer_readings


def stage_wms_scans(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_wms_scans


def outlet_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).outlet_history


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).product_history


def orders_current(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).orders_current


def outlet_current_state(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).outlet_current_state


def warehouse_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_warehouse


def carrier_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_carrier


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_date


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_sales


def fact_cold_chain_readings(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_cold_chain_readings


def fact_warehouse_scans(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fact_warehouse_scans


# ---- catalogued metrics, default date range -----------------------------------------------

def gross_sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.gross_sales_by_channel(Warehouse(spark, root).sales_with_outlets)


def units_sold_eaches(spark: SparkSession, root: str) -> DataFrame:
    return kpis.units_sold_eaches(Warehouse(spark, root).sales_with_products)


def basket_count(spark: SparkSession, root: str) -> DataFrame:
    return kpis.basket_count(Warehouse(spark, root).sales_with_outlets)


def cold_chain_excursion_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.cold_chain_excursion_rate(Warehouse(spark, root).fact_cold_chain_readings)


def warehouse_cycle_time_proxy(spark: SparkSession, root: str) -> DataFrame:
    return kpis.warehouse_cycle_time_proxy(Warehouse(spark, root).fact_warehouse_scans)


def channel_reclassification_history(spark: SparkSession, root: str) -> DataFrame:
    return kpis.channel_reclassification_history(Warehouse(spark, root).outlet_history_versions)


def order_value_by_source_system(spark: SparkSession, root: str) -> DataFrame:
    return kpis.order_value_by_source_system(Warehouse(spark, root).orders_current)


def service_level(spark: SparkSession, root: str) -> DataFrame:
    return kpis.service_level(Warehouse(spark, root).orders_current)


# ---- reconciliation -----------------------------------------------------------------------

def legacy_report_rebuild(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write the rebuilt weekly report as a reconciliation table under ``base`` (default: a fresh
    folder) and return its rows."""
    rebuilt = reconcile.legacy_report_rebuild(Warehouse(spark, root).raw("pos_lines"))
    return build.write_table(spark, rebuilt, base or new_run_dir(spark, "reconciliation"), "reconciliation", "legacy_report_rebuild")


def legacy_report_comparison(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write the rebuilt report and its comparison with the published one; return the comparison."""
    base = base or new_run_dir(spark, "reconciliation")
    published = Warehouse(spark, root).raw("legacy_weekly_report")
    compared = reconcile.legacy_report_comparison(published, legacy_report_rebuild(spark, root, base))
    return build.write_table(spark, compared, base, "reconciliation", "legacy_report_comparison")


def legacy_reconciliation_summary(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write all three reconciliation tables, each from the one before; return the summary."""
    base = base or new_run_dir(spark, "reconciliation")
    summary = reconcile.legacy_reconciliation_summary(legacy_report_comparison(spark, root, base))
    return build.write_table(spark, summary, base, "reconciliation", "legacy_reconciliation_summary")


def weekly_sales_result_diff(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reconcile.weekly_sales_result_diff(wh.raw("pos_lines"), wh.stage_pos_lines)


# ---- completeness and quality checks --------------------------------------------------------

def _readable(spark: SparkSession, root: str, name: str, skip_damaged: bool = False) -> DataFrame | None:
    """The raw table, or None when it cannot even be opened (missing, or unreadable footers)."""
    try:
        return read_table(spark, root, name, skip_damaged)
    except (AnalysisException, Py4JJavaError):
        return None


def feed_totals_check(spark: SparkSession, root: str) -> DataFrame:
    feeds = {feed: _readable(spark, root, table) for feed, table in EVENT_FEEDS.items()}
    return quality.feed_totals_check(spark, feeds, read_table(spark, root, "feed_manifest"))


def partition_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile every landed partition with the manifest. Damaged files are named as such and never stop the check."""
    feeds, damaged = {}, []
    for feed, table in EVENT_FEEDS.items():
        rows, column = _readable(spark, root, table, skip_damaged=True), PARTITION_COLUMNS[table]
        feeds[feed] = (rows, column)
        if rows is None:
            damaged.append(spark.createDataFrame([(feed, None)], "feed string, partition string"))
        else:
            damaged.append(quality.unreadable_partitions(spark, feed, table_path(root, table), rows, column))
    landed = quality.landed_partition_counts(feeds)
    if landed is None:
        landed = spark.createDataFrame([], "feed string, partition string, actual_rows bigint")
    return quality.partition_check(landed, read_table(spark, root, "feed_manifest"), reduce(DataFrame.unionByName, damaged))


def gateway_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.entity_day_gaps(Warehouse(spark, root).raw("reefer_readings"), "gateway_id", "dt")


def cdc_partition_presence(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.partition_presence({feed: wh.raw(table) for feed, table in CDC_FEEDS.items()})


def pos_drift_split(spark: SparkSession, root: str) -> DataFrame:
    return quality.pos_drift_split(Warehouse(spark, root).raw("pos_lines"))


def pos_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_profile(Warehouse(spark, root).raw("pos_lines"), ["txn_id", "txn_line_no"])


def gateway_daily_volume(spark: SparkSession, root: str, gateway: str = "GWY-017",
                         start_date: str = "2026-02-09", end_date: str = "2026-02-14") -> DataFrame:
    raw = Warehouse(spark, root).raw("reefer_readings")
    return quality.entity_daily_volume(raw, "gateway_id", gateway, "dt", start_date, end_date)


def temp_unit_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_rate(Warehouse(spark, root).raw("reefer_readings"), "temp_unit", "telemetry_vendor", 1)


def uom_reference_coverage(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.reference_coverage(spark, wh.raw("product_cdc"), wh.raw("uom_conversion"), "sku_code")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    pairs = {
        "pos_transactions": (wh.raw("pos_lines"), wh.stage_pos_lines),
        "reefer_telemetry": (wh.raw("reefer_readings"), wh.stage_reefer_readings),
        "wms_scan_events": (wh.raw("wms_scans"), wh.stage_wms_scans),
    }
    out = None
    for feed, (raw, staged) in pairs.items():
        row = spark.range(1).select(
            F.lit(feed).alias("feed"),
            raw.select(F.count(F.lit(1))).scalar().alias("raw_rows"),
            staged.select(F.count(F.lit(1))).scalar().alias("staged_rows"),
        ).withColumn("dropped_rows", F.col("raw_rows") - F.col("staged_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def scd2_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.scd2_summary(wh.outlet_history, wh.raw("outlet_cdc"), "outlet_code", "outlet").unionByName(
        quality.scd2_summary(wh.product_history, wh.raw("product_cdc"), "sku_code", "product")
    )


def join_miss_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return (
        quality.join_miss_counts(wh.fact_sales, "fact_sales", {"outlet": "channel_master", "product": "category"})
        .unionByName(quality.join_miss_counts(wh.fact_cold_chain_readings, "fact_cold_chain_reading", {"warehouse": "warehouse_name"}))
        .unionByName(quality.join_miss_counts(wh.fact_warehouse_scans, "fact_wms_scan_event", {"warehouse": "warehouse_name"}))
    )


def pack_size_disagreement(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.pack_size_disagreement(wh.raw("uom_conversion"), wh.product_history)


def temporal_miss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    staged = wh.stage_pos_lines
    return quality.miss_breakdown(staged, wh.outlet_history, "outlet_code", "event_ts_utc", "outlet").unionByName(
        quality.miss_breakdown(staged, wh.product_history, "sku_code", "event_ts_utc", "product")
    )


def naive_vs_normalized_excursion(spark: SparkSession, root: str) -> DataFrame:
    return quality.naive_vs_normalized(Warehouse(spark, root).fact_cold_chain_readings)


def pallet_linkage_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.linkage_check(Warehouse(spark, root).fact_warehouse_scans)


def implied_discount_rates(spark: SparkSession, root: str) -> DataFrame:
    lines = Warehouse(spark, root).stage_pos_lines.where(F.col("discount_amount") > 0)
    rate = F.round(
        F.try_divide(money("discount_amount"), F.nullif(amount_times_qty("unit_price", "qty"), F.lit(0))), 3
    ).cast("double")
    return top_values(lines.select(rate.alias("rate")), "rate", 10, "lines")


def reading_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows_profile(Warehouse(spark, root).raw("reefer_readings"))


def cdc_late_extracts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    out = None
    for feed, table in CDC_FEEDS.items():
        part = quality.late_extracts(wh.raw(table), feed)
        out = part if out is None else out.unionByName(part)
    return out


def cdc_same_time_ties(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.same_time_ties(wh.raw("outlet_cdc"), "outlet", "outlet_code").unionByName(
        quality.same_time_ties(wh.raw("product_cdc"), "product", "sku_code")
    )


def unknown_reference_codes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    probes = [
        ("pos_lines", "outlet_code", "outlet_cdc", "outlet_code"),
        ("order_cdc", "outlet_code", "outlet_cdc", "outlet_code"),
        ("pos_lines", "sku_code", "product_cdc", "sku_code"),
        ("wms_scans", "sku_code", "product_cdc", "sku_code"),
        ("reefer_readings", "warehouse_code", "warehouse_master", "warehouse_code"),
        ("wms_scans", "warehouse_code", "warehouse_master", "warehouse_code"),
        ("order_cdc", "warehouse_code", "warehouse_master", "warehouse_code"),
    ]
    out = None
    for table, col, master, master_col in probes:
        part = quality.unknown_codes(wh.raw(table), col, wh.raw(master), master_col, f"{table}.{col}")
        out = part if out is None else out.unionByName(part)
    return out


def deleted_orders_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.deleted_orders(Warehouse(spark, root).raw("order_cdc"))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    out = None
    for table, col in PARTITION_COLUMNS.items():
        part = quality.null_profile(wh.raw(table), table, col)
        out = part if out is None else out.unionByName(part)
    return out


# ---- analytics ----------------------------------------------------------------------------

def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_arrival_profile(Warehouse(spark, root).stage_pos_lines)


def channel_mismatch_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_mismatch_rate(Warehouse(spark, root).sales_with_outlets)


def sales_by_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return analytics.sales_by_fiscal_period(wh.fact_sales, wh.dim_date)


def sales_by_region_category(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return analytics.sales_by_region_category(wh.fact_sales, wh.dim_warehouse)


def top_outlets_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_outlets_by_month(Warehouse(spark, root).sales_with_outlets)


def sku_weekly_velocity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sku_weekly_velocity(Warehouse(spark, root).sales_with_products)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_status_funnel(Warehouse(spark, root).orders_current)


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return analytics.order_lifecycle_durations(wh.raw("order_cdc"), wh.orders_current)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_price_changes(Warehouse(spark, root).product_history_versions)


def device_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    return analytics.device_daily_temperature(Warehouse(spark, root).stage_reefer_readings)


def scan_stage_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return analytics.scan_stage_daily_throughput(wh.stage_wms_scans, wh.dim_warehouse)


def approx_basket_count(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_basket_count(Warehouse(spark, root).sales_with_outlets)


def approx_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_temperature_percentiles(Warehouse(spark, root).fact_cold_chain_readings)


def current_vs_asof_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return analytics.current_vs_asof_channel_sales(wh.sales_with_outlets, wh.outlet_current_state)


# ---- building and landing -----------------------------------------------------------------

def warehouse_build(spark: SparkSession, root: str, unreadable_files: Iterable[str] = ()) -> DataFrame:
    """Build all three layers into a fresh folder under the shared scratch location, without named unreadable files."""
    return build.build_warehouse(spark, root, new_run_dir(spark, "warehouse"), unreadable_files)


def land_partitioned_feeds(spark: SparkSession, root: str) -> DataFrame:
    landed = build.land_feeds(spark, root, new_run_dir(spark, "landing"))
    return build.landed_partition_counts(spark, landed)


def feed_manifest_build(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "manifest")
    landed = build.land_feeds(spark, root, f"{base}/landing", EVENT_FEEDS.values())
    manifest = build.build_manifest(spark, landed)
    manifest.write.mode("overwrite").parquet(f"{base}/feed_manifest")
    return spark.read.parquet(f"{base}/feed_manifest")


# ---- continuous and incremental maintenance ------------------------------------------------

def pos_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land POS lines by landing day, then stage them as a stream, merging per micro-batch."""
    base = new_run_dir(spark, "pos-stream")
    landing = build.land_feeds(spark, root, f"{base}/landing", ["pos_lines"])["pos_lines"]
    return pos_ingest.ingest_pos_stream(spark, landing, f"{base}/table", f"{base}/checkpoint")


def reefer_stream_excursions(spark: SparkSession, root: str) -> DataFrame:
    """Land telemetry by landing day, then count excursions per month as it streams in."""
    base = new_run_dir(spark, "reefer-stream")
    landing = build.land_feeds(spark, root, f"{base}/landing", ["reefer_readings"])["reefer_readings"]
    counts = reefer_excursions.run_excursion_stream(spark, landing, f"{base}/readings", f"{base}/checkpoint")
    return reefer_excursions.monthly_excursion_rates(counts, read_table(spark, root, "warehouse_master"))


def orders_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Replay the order log, one extract day at a time, into the current orders."""
    return incremental.merge_order_changes(read_table(spark, root, "order_cdc"), new_run_dir(spark, "orders-upsert"))


def outlet_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Replay the outlet log, one extract day at a time, into a type-2 history."""
    return incremental.merge_outlet_changes(read_table(spark, root, "outlet_cdc"), new_run_dir(spark, "outlet-merge"))


# ---- query surface -------------------------------------------------------------------------

def run_named_kpi(spark: SparkSession, root: str, name: str = "gross_sales_by_channel",
                  start_date=kpis.DEFAULT_START, end_date=kpis.DEFAULT_END) -> DataFrame:
    """Run one catalogued metric by name as a sorted report; each row carries the metric's name
    and definition."""
    result = ordered_report(kpis.run_kpi(Warehouse(spark, root), name, start_date, end_date))
    entry = kpis.CATALOGUE[name]
    return result.select(F.lit(entry.name).alias("kpi"), F.lit(entry.definition).alias("definition"), *result.columns)


def adhoc_mart_query(spark: SparkSession, root: str, sql: str = adhoc.EXAMPLE_SQL, args: dict | None = None) -> DataFrame:
    """Run read-only SQL over the clean and marts models of the tables under ``root``."""
    adhoc.register_mart_views(Warehouse(spark, root))
    bound = args if args is not None else {"start_date": kpis.DEFAULT_START, "end_date": kpis.DEFAULT_END}
    return adhoc.query_marts(spark, sql, bound)


def reefer_door_open_excursions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reefer_door_open_excursions(Warehouse(spark, root).fact_cold_chain_readings)


def payment_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_mode_mix(Warehouse(spark, root).sales_with_outlets)


def sales_by_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's sales landed within N days, to size early-report undercounts."""
    wh = Warehouse(spark, root)
    return analytics.sales_by_landing_lag(wh.stage_pos_lines, wh.product_history)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.basket_size_distribution(Warehouse(spark, root).fact_sales)


def excursion_minutes_by_device_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.excursion_minutes_by_device_day(Warehouse(spark, root).stage_reefer_readings)


def sales_restatement_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a daily channel sales figure as late lines and late outlet records landed."""
    wh = Warehouse(spark, root)
    return restatements.sales_restatement_log(staging.conform_pos_lines(wh.raw("pos_lines")), wh.raw("outlet_cdc"))


def sales_figure_trace(spark: SparkSession, root: str) -> DataFrame:
    """The landing files behind every daily channel sales figure, with all rows accounted for."""
    wh = Warehouse(spark, root)
    return restatements.sales_figure_trace(staging.conform_pos_lines(wh.raw("pos_lines")), wh.outlet_history)


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.weekly_demand_forecast(Warehouse(spark, root).sales_with_products)


def feed_outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a feed, gateway or warehouse fell silent or ran far below its usual volume."""
    sources = {"reefer_readings": "gateway_id", "wms_scans": "warehouse_code"}
    wh = Warehouse(spark, root)
    return outages.feed_outage_alerts({table: (wh.raw(table), day, sources.get(table)) for table, day in PARTITION_COLUMNS.items()})


def pallet_journeys(spark: SparkSession, root: str) -> DataFrame:
    return journeys.pallet_journeys(Warehouse(spark, root).fact_warehouse_scans)


def weekly_sales_gap_causes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reconcile.weekly_sales_gap_causes(wh.raw("pos_lines"), wh.sales_with_outlets, wh.raw("legacy_weekly_report"))


def generated_fiscal_calendar(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """The fiscal calendar of any range; by default of the whole fiscal years that the published one touches."""
    span = read_table(spark, root, "fiscal_calendar").agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")).select(
        marts.fiscal_year_start(F.col("first")).alias("start_date"), F.date_sub(F.add_months(marts.fiscal_year_start(F.col("last")), 12), 1).alias("end_date")
    )
    given = {name: F.lit(str(day)).cast("date") for name, day in (("start_date", start_date), ("end_date", end_date)) if day is not None}
    return marts.fiscal_calendar(span.withColumns(given) if given else span)
