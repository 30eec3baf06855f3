"""Sales, cold-chain, warehouse and order analytics on the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provena.functions import timebase, units
from provena.functions.exact import amount_times_qty, pct, pct_change
from provena.operators.aggregates import count_where, group_median
from provena.operators.cdc import attribute_changes
from provena.operators.joins import point_in_time_join
from provena.plans.kpis import gross_sales_inr

# HyperLogLog sketch size (log2 of buckets) for approximate distinct counts: about 0.8%
# relative standard error, and exact counting below a few hundred distinct values.
DISTINCT_SKETCH_LG_K = 14
# Rank accuracy of approximate percentiles: rank error at most 1/accuracy of the group.
PERCENTILE_ACCURACY = 50_000


def late_arrival_profile(staged_pos: DataFrame) -> DataFrame:
    """Deduplicated lines by business month and days from business date to landing."""
    counted = staged_pos.groupBy(
        timebase.month_start("business_date").alias("month"),
        F.datediff("ingest_date", "business_date").alias("lag_days"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    month_total = F.sum("lines").over(Window.partitionBy("month"))
    return counted.select("month", "lag_days", "lines", pct("lines", month_total, 2).alias("share_pct"))


def channel_mismatch_rate(fact_sales: DataFrame) -> DataFrame:
    """Daily share of lines whose till channel differs from the master's at sale time."""
    both = F.col("channel_pos").isNotNull() & F.col("channel_master").isNotNull()
    return fact_sales.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(both).alias("compared"),
        count_where(both & (F.col("channel_pos") != F.col("channel_master"))).alias("mismatched"),
    ).select("business_date", "lines", "compared", "mismatched", pct("mismatched", "compared", 2).alias("mismatch_pct"))


def sales_by_fiscal_period(fact_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gross sales, eaches, lines and baskets by fiscal year, quarter, month and master channel.

    The calendar holds one row per day of a bounded span, so it is broadcast.
    """
    cal = F.broadcast(calendar.select("calendar_date", "fiscal_year", "fiscal_quarter", "fiscal_month_no"))
    joined = fact_sales.join(cal, fact_sales["business_date"] == cal["calendar_date"], "inner")
    return joined.groupBy("fiscal_year", "fiscal_quarter", "fiscal_month_no", F.col("channel_master").alias("channel")).agg(
        gross_sales_inr().alias("gross_sales_inr"),
        F.sum("qty_eaches").cast("bigint").alias("units_sold_eaches"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("basket_id").alias("basket_count"),
    )


def sales_by_region_category(fact_sales: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Monthly gross sales by the selling outlet's warehouse region and product category."""
    joined = fact_sales.join(warehouses.select("warehouse_code", "region_name"), "warehouse_code", "left")
    return joined.groupBy(timebase.month_start("business_date").alias("month"), "region_name", "category").agg(
        gross_sales_inr().alias("gross_sales_inr"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("outlet_code").alias("outlets"),
    )


def top_outlets_by_month(fact_sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` outlets with the highest gross sales per month and master channel.

    Sales are summed per outlet first; the ranking window then sees one row per outlet.
    """
    per_outlet = (
        fact_sales.where(F.col("channel_master").isNotNull())
        .groupBy(timebase.month_start("business_date").alias("month"), F.col("channel_master").alias("channel"), "outlet_code")
        .agg(gross_sales_inr().alias("gross_sales_inr"))
    )
    w = Window.partitionBy("month", "channel").orderBy(F.col("gross_sales_inr").desc_nulls_last(), F.col("outlet_code").asc())
    ranked = per_outlet.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "channel", "rank", "outlet_code", "gross_sales_inr")


def sku_weekly_velocity(fact_sales: DataFrame) -> DataFrame:
    """Weekly eaches and selling outlets per SKU, weeks starting Monday on business date."""
    agg = fact_sales.groupBy("sku_code", timebase.week_start_monday("business_date").alias("week_start")).agg(
        F.sum("qty_eaches").cast("bigint").alias("units_eaches"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("outlet_code").alias("selling_outlets"),
    )
    per_outlet = F.try_divide(
        F.nullif(F.col("units_eaches"), F.lit(0)).cast("double"), F.nullif(F.col("selling_outlets"), F.lit(0)).cast("double")
    )
    return agg.withColumn("eaches_per_outlet", per_outlet)


def order_status_funnel(orders_current: DataFrame) -> DataFrame:
    """Live orders by order month, source system and current status, with value."""
    return orders_current.groupBy(
        timebase.month_start("order_date").alias("month"), "source_system", "order_status"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum(F.col("order_value_gross").cast("decimal(28,12)")), 2).cast("double").alias("order_value_gross"),
        count_where(F.col("partner_api_freight_flag")).alias("flagged_orders"),
    )


def order_lifecycle_durations(order_cdc: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Per warehouse, median hours from creation to first dispatch and first delivery record.

    Times come from the change log (non-delete records); only live orders count, grouped by
    the warehouse of their current row.
    """
    t = timebase.zoneless("__op_ts")
    live = order_cdc.where(F.col("__op").isNull() | (F.col("__op") != "D"))
    per_order = live.groupBy("order_number").agg(
        F.min(F.when(F.col("order_status") == "CREATED", t)).alias("_created"),
        F.min(F.when(F.col("order_status") == "DISPATCHED", t)).alias("_dispatched"),
        F.min(F.when(F.col("order_status") == "DELIVERED", t)).alias("_delivered"),
    )
    current = orders_current.select("order_number", "warehouse_code")
    joined = current.join(per_order, "order_number", "left")

    def micros(later: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.col("_created"), F.col(later))

    counts = joined.groupBy("warehouse_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(micros("_dispatched")).alias("dispatched_orders"),
        F.count(micros("_delivered")).alias("delivered_orders"),
    )
    spans = joined.select(
        "warehouse_code",
        F.explode(F.array(
            F.struct(F.lit("dispatch").alias("_to"), micros("_dispatched").alias("_us")),
            F.struct(F.lit("delivery").alias("_to"), micros("_delivered").alias("_us")),
        )).alias("_s"),
    ).select("warehouse_code", "_s._to", "_s._us")
    medians = group_median(spans, ["warehouse_code", "_to"], "_us", "_med").groupBy("warehouse_code").agg(
        *[(F.max(F.when(F.col("_to") == to, F.col("_med"))) / F.lit(3_600_000_000.0)).alias(f"median_hours_to_{to}")
          for to in ("dispatch", "delivery")]
    )
    same = counts["warehouse_code"].eqNullSafe(medians["warehouse_code"])
    return counts.join(medians, same, "left").select(
        counts["warehouse_code"], "orders", "dispatched_orders", "median_hours_to_dispatch",
        "delivered_orders", "median_hours_to_delivery",
    )


def product_price_changes(product_versions: DataFrame) -> DataFrame:
    """Every MRP change between consecutive product versions, with the percentage move."""
    order = [F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(), F.col("__seq").asc_nulls_last()]
    changes = attribute_changes(product_versions, ["sku_code"], "mrp", order, "mrp_before", "mrp_after")
    return changes.select(
        "sku_code", F.col("valid_from").alias("changed_at"), "mrp_before", "mrp_after",
        pct_change("mrp_before", "mrp_after", 2).alias("pct_change"),
    )


def device_daily_temperature(staged_readings: DataFrame, high: float = 8.0) -> DataFrame:
    """Daily temperature statistics per device on corrected UTC time and Celsius values."""
    return staged_readings.groupBy("device_id", F.to_date("reading_ts_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("temp_c").alias("valued"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        F.avg("temp_c").alias("avg_temp_c"),
        count_where(F.col("temp_c") > F.lit(high)).alias("above_band_readings"),
        count_where(F.col("door_open_flag") == 1).alias("door_open_readings"),
    )


def scan_stage_daily_throughput(staged_scans: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Scans, cases, pallets and operators per warehouse, day and handling stage.

    Operators are not carried by the scan fact, so the staged scans are matched to the
    warehouse list here, exactly as the fact does (left match, repeats kept).
    """
    scans = staged_scans.join(warehouses.select("warehouse_code", "warehouse_name"), "warehouse_code", "left")
    return scans.groupBy("warehouse_code", "event_date", "event_type").agg(
        F.max("warehouse_name").alias("warehouse_name"),
        F.count(F.lit(1)).alias("scans"),
        F.count_distinct("scan_id").alias("distinct_scans"),
        F.sum(F.col("qty_cases").cast("bigint")).alias("cases"),
        F.count_distinct("pallet_id").alias("pallets"),
        F.count_distinct("operator_id").alias("operators"),
    ).select("warehouse_code", "warehouse_name", "event_date", "event_type", "scans", "distinct_scans", "cases", "pallets", "operators")


def approx_basket_count(fact_sales: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct baskets per master channel and business day.

    A mergeable HyperLogLog sketch per group: constant memory per group whatever the number of
    baskets, and exact while a group's distinct count is small.
    """
    return fact_sales.groupBy(F.col("channel_master").alias("channel"), "business_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("basket_id", lg_k)), F.lit(0)).cast("bigint").alias("approx_basket_count")
    )


def approx_temperature_percentiles(fact_cold_chain: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of Celsius temperature per warehouse and month."""
    valued = fact_cold_chain.where(F.col("temp_c").isNotNull())
    agg = valued.groupBy("warehouse_name", timebase.month_start("reading_ts_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp_c", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("warehouse_name", "month", "readings", F.col("_q")[0].alias("p50_temp_c"), F.col("_q")[1].alias("p95_temp_c"))


def current_vs_asof_channel_sales(fact_sales: DataFrame, outlet_current: DataFrame) -> DataFrame:
    """Monthly gross sales by channel attributed as of sale time and by current channel.

    Each line is emitted once per attribution (two rows), then summed per month and channel,
    so both totals come from one aggregate.
    """
    current = outlet_current.select("outlet_code", F.col("channel").alias("_current_channel"))
    lines = fact_sales.join(current, "outlet_code", "left").select(
        timebase.month_start("business_date").alias("month"),
        F.col("channel_master"), F.col("_current_channel"),
        amount_times_qty("unit_price", "qty").alias("_amount"),
    )
    both = lines.select(
        "month", "_amount",
        F.explode(F.array(
            F.struct(F.lit("asof").alias("side"), F.col("channel_master").alias("channel")),
            F.struct(F.lit("current").alias("side"), F.col("_current_channel").alias("channel")),
        )).alias("_a"),
    ).select("month", F.col("_a.channel").alias("channel"), F.col("_a.side").alias("side"), "_amount")
    zero = F.lit(0).cast("decimal(38,2)")
    agg = both.groupBy("month", "channel").agg(
        F.coalesce(F.round(F.sum(F.when(F.col("side") == "asof", F.col("_amount"))), 2), zero).alias("_asof"),
        F.coalesce(F.round(F.sum(F.when(F.col("side") == "current", F.col("_amount"))), 2), zero).alias("_current"),
    )
    return agg.select(
        "month", "channel",
        F.col("_asof").cast("double").alias("gross_asof_inr"),
        F.col("_current").cast("double").alias("gross_current_inr"),
        (F.col("_current") - F.col("_asof")).cast("double").alias("difference_inr"),
    )


def reefer_door_open_excursions(fact_cold_chain: DataFrame) -> DataFrame:
    """Excursion rate of Celsius readings taken with the reefer door open against closed, per
    warehouse and UTC month: how much of the cold-chain breakage comes from door handling."""
    valued = F.col("temp_c").isNotNull()
    door_open = F.col("door_open_flag") == 1
    door_closed = F.col("door_open_flag") == 0
    agg = fact_cold_chain.groupBy("warehouse_name", timebase.month_start("reading_ts_utc").alias("month")).agg(
        count_where(valued & door_open).alias("door_open_readings"),
        count_where(door_open & F.col("above_band")).alias("_open_hits"),
        count_where(valued & door_closed).alias("door_closed_readings"),
        count_where(door_closed & F.col("above_band")).alias("_closed_hits"),
    )
    return agg.select(
        "warehouse_name", "month",
        "door_open_readings", pct("_open_hits", "door_open_readings", 2).alias("door_open_excursion_pct"),
        "door_closed_readings", pct("_closed_hits", "door_closed_readings", 2).alias("door_closed_excursion_pct"),
    )


def payment_mode_mix(fact_sales: DataFrame) -> DataFrame:
    """Gross sales and lines by payment mode within each month and master channel, with the
    mode's share of that month and channel's gross sales (exact, 2 places)."""
    amount = amount_times_qty("unit_price", "qty")
    per_mode = fact_sales.groupBy(
        timebase.month_start("business_date").alias("month"), F.col("channel_master").alias("channel"), "payment_mode"
    ).agg(F.sum(amount).alias("_gross"), F.count(F.lit(1)).alias("line_count"))
    total = F.sum("_gross").over(Window.partitionBy("month", "channel"))
    share = F.round(F.try_divide(F.col("_gross") * F.lit(100), F.nullif(total, F.lit(0))), 2).cast("double")
    return per_mode.select(
        "month", "channel", "payment_mode",
        F.round("_gross", 2).cast("double").alias("gross_sales_inr"), "line_count", share.alias("share_pct"),
    )


def sales_by_landing_lag(staged_pos: DataFrame, products: DataFrame) -> DataFrame:
    """Gross sales, eaches and lines by business month and days from business date to landing,
    with the running share of the month's gross sales landed within that many days.

    A report run N days after a sale sees only lines landed by then, so ``landed_gross_pct`` at
    lag N is how much of the month such a report would show (exact, 2 places). Eaches use the
    product version valid at the UTC sale time. Lines with no readable sale time form the NULL
    month and lag.
    """
    lines = point_in_time_join(staged_pos, products, ["sku_code"], "event_ts_utc", {"case_pack": "case_pack"})
    per_lag = lines.groupBy(
        timebase.month_start("business_date").alias("month"),
        F.datediff("ingest_date", "business_date").alias("lag_days"),
    ).agg(
        F.sum(amount_times_qty("unit_price", "qty")).alias("_gross"),
        F.sum(units.to_eaches("qty", "uom", "case_pack")).alias("units_sold_eaches"),
        F.count(F.lit(1)).alias("line_count"),
    )
    month = Window.partitionBy("month")
    landed = F.sum("_gross").over(
        month.orderBy(F.col("lag_days").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    share = F.round(F.try_divide(landed * F.lit(100), F.nullif(F.sum("_gross").over(month), F.lit(0))), 2)
    return per_lag.select(
        "month", "lag_days", F.round("_gross", 2).cast("double").alias("gross_sales_inr"), "units_sold_eaches",
        "line_count", share.cast("double").alias("landed_gross_pct"),
    )


def basket_size_distribution(fact_sales: DataFrame) -> DataFrame:
    """Baskets by size per business month and master channel, with each size's share.

    Size is measured in lines and in eaches. A basket counts once in every month and channel in which it has
    lines, by those lines alone; one without any known eaches has the size NULL.
    """
    group = ["month", "channel"]
    baskets = fact_sales.where(F.col("basket_id").isNotNull()).groupBy(
        timebase.month_start("business_date").alias("month"), F.col("channel_master").alias("channel"), "basket_id"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("qty_eaches").cast("bigint").alias("eaches"))
    sizes = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("size")) for m in ("lines", "eaches")])
    counted = baskets.select(*group, F.inline(sizes)).groupBy(*group, "measure", "size").agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy(*group, "measure"))
    return counted.withColumn("share", F.col("baskets") / total)


def excursion_minutes_by_device_day(staged: DataFrame, high: float = 8.0) -> DataFrame:
    """Minutes each device is observed and is above ``high`` Celsius per UTC day, ranked within the day.

    A temperature holds until the device's next reading, however far off; of several at one time the
    highest counts. Readings are put in order within a day; only a day's last one looks at the
    device's next day, so no task holds all readings of a device.
    """
    day_us = 86_400_000_000
    times = staged.where(F.col("reading_ts_utc").isNotNull() & F.col("temp_c").isNotNull()).groupBy(
        "device_id", timebase.epoch_micros("reading_ts_utc").alias("_from")
    ).agg((F.max("temp_c") > high).alias("_hot")).withColumn("_day", F.expr(f"floor(_from / {day_us}D)"))
    days = times.groupBy("device_id", "_day").agg(F.min("_from").alias("_first")).select(
        "device_id", "_day", F.lead("_first").over(Window.partitionBy("device_id").orderBy("_day")).alias("_next_day")
    )
    within = Window.partitionBy("device_id", "_day").orderBy("_from")
    spans = times.withColumn("_next", F.lead("_from").over(within)).join(days, ["device_id", "_day"]).withColumn(
        "_to", F.coalesce("_next", "_next_day")
    ).where(F.col("_to").isNotNull())
    split = spans.select("device_id", "_from", "_to", "_hot", F.explode(F.expr(f"sequence(_day, floor((_to - 1) / {day_us}D))")).alias("_day"))
    covered = F.least(F.col("_to"), (F.col("_day") + 1) * day_us) - F.greatest(F.col("_from"), F.col("_day") * day_us)
    daily = split.groupBy("device_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("day")).agg(
        F.sum(covered).alias("_observed"), F.sum(F.when(F.col("_hot"), covered).otherwise(0)).alias("_above")
    )
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.col("_above").desc()))
    return daily.select(
        "device_id", "day", (F.col("_observed") / 60_000_000.0).alias("observed_minutes"),
        (F.col("_above") / 60_000_000.0).alias("excursion_minutes"), rank.cast("int").alias("risk_rank"),
    )
