"""Weekly demand per SKU: a forecast for the coming weeks and a backtest on the last known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provena.functions import timebase

WEEKS = 4
# How fast a forecast follows new demand; each SKU takes the rate that would have served it best so far.
RATES = (0.03, 0.06, 0.12, 0.25, 0.5)


def smoothed(series: Column) -> Column:
    """The level of a weekly series by exponential smoothing, at the rate with the least error one week ahead.

    The level starts as the mean of the first eight weeks.
    """
    start = F.slice(series, 1, 8)
    mean = F.aggregate(start, F.lit(0.0), lambda total, x: total + x) / F.size(start)

    def run(rate: float) -> Column:
        follow = lambda state, x: F.struct((state["miss"] + F.abs(x - state["level"])).alias("miss"), (state["level"] + rate * (x - state["level"])).alias("level"))
        return F.aggregate(series, F.struct(F.lit(0.0).alias("miss"), mean.alias("level")), follow)

    return F.greatest(F.array_min(F.array(*map(run, RATES)))["level"], F.lit(0.0))


def weekly_demand_forecast(fact_sales: DataFrame) -> DataFrame:
    """Demand in eaches per SKU and Monday-start week: four weeks after the last whole week, and that week and the three
    before it as a backtest, forecast from earlier sales only. SKUs first sold in the backtest weeks are left out.
    """
    sold = fact_sales.where(F.col("business_date").isNotNull()).groupBy("sku_code", timebase.week_start_monday("business_date").alias("week")).agg(
        F.coalesce(F.sum("qty_eaches"), F.lit(0)).cast("bigint").alias("demand"), F.max("business_date").alias("latest")
    )
    # One row; the week of the latest sale only counts when its Sunday has come.
    end = sold.agg(F.date_sub(timebase.week_start_monday(F.date_add(F.max("latest"), 1)), 7).alias("end"))
    by_sku = sold.groupBy("sku_code").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "demand"))).alias("sold"))
    known = by_sku.crossJoin(F.broadcast(end)).withColumn("tested", F.date_sub("end", 7 * (WEEKS - 1))).where("first < tested")

    demand = lambda week: F.coalesce(F.element_at("sold", week), F.lit(0))
    weeks = lambda first, last: F.sequence(first, last, F.expr("interval 7 days"))
    until = lambda last: F.transform(weeks(F.col("first"), last), lambda week: demand(week).cast("double"))
    found = known.select(
        "sku_code", "end", "tested", "sold", smoothed(until(F.date_sub("tested", 7))).alias("before"), smoothed(until(F.col("end"))).alias("after")
    )
    rows = found.withColumn("week_start", F.explode(weeks(F.col("tested"), F.date_add("end", 7 * WEEKS))))
    is_backtest = F.col("week_start") <= F.col("end")
    return rows.select(
        "sku_code", "week_start", is_backtest.alias("is_backtest"), F.when(is_backtest, F.col("before")).otherwise(F.col("after")).alias("forecast_eaches"),
        F.when(is_backtest, demand(F.col("week_start"))).alias("actual_eaches"),
    )
