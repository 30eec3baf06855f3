"""Forecasts, outages, journeys, the generated calendar and the merge of long histories, on hand-worked or large inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from provena import jobs
from provena.operators.joins import point_in_time_join, point_in_time_merge
from provena.plans import forecast, journeys, outages

D, T = dt.date, dt.datetime


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_recent_mean_or_better(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    rows = jobs.weekly_demand_forecast(spark, root).toPandas()
    tested = rows[rows["is_backtest"]]
    assert len(tested) * 2 == len(rows) and (rows["forecast_eaches"] >= 0).all() and rows["actual_eaches"].isna().sum() == len(tested)
    first = tested["week_start"].min()
    sold = jobs.fact_sales(spark, root).where(F.col("business_date").between(first - dt.timedelta(56), first - dt.timedelta(1)))
    mean = sold.groupBy("sku_code").agg((F.sum("qty_eaches") / 8).alias("mean")).toPandas().set_index("sku_code")["mean"]
    usual = tested["sku_code"].map(mean).fillna(0)
    error, allowed = (tested["forecast_eaches"] - tested["actual_eaches"]).abs().sum(), (usual - tested["actual_eaches"]).abs().sum()
    assert error <= 1.1 * allowed, (error, allowed)


def test_forecast_weeks_and_missing_sales(spark):
    # 2025-03-30 is a Sunday, so its week is known; s2 is first sold in the backtest weeks.
    rows = [("s1", D(2025, 1, 6) + dt.timedelta(7 * k), 5) for k in range(8)] + [("s1", D(2025, 3, 30), None), ("s2", D(2025, 3, 25), 3), ("s3", None, 3)]
    found = forecast.weekly_demand_forecast(spark.createDataFrame(rows, "sku_code string, business_date date, qty_eaches bigint")).orderBy("week_start").collect()
    assert [(r.sku_code, r.week_start, r.is_backtest, r.actual_eaches) for r in found] == [
        ("s1", D(2025, 3, 3) + dt.timedelta(7 * k), k < 4, 0 if k < 4 else None) for k in range(8)]
    assert found[0].forecast_eaches == 5.0 and 0 <= found[7].forecast_eaches < 5


def test_silent_and_low_days_are_found_even_if_the_whole_feed_is_silent(spark):
    start = D(2025, 1, 1)
    volumes = {k: 10 for k in range(40)} | {30: 0, 33: 4, 35: 5, 5: 0}
    rows = [("g", start + dt.timedelta(k)) for k, n in volumes.items() for _ in range(n)] + [(None, start + dt.timedelta(41))] * 3
    feed = spark.createDataFrame(rows, "gateway string, dt date")
    found = {tuple(r)[2:] for r in outages.feed_outage_alerts({"readings": (feed, "dt", "gateway")}).collect()}
    assert found == {(start + dt.timedelta(k), 10.0, n, s) for k, n, s in ((30, 0, "SILENT"), (33, 4, "LOW"), (40, 0, "SILENT"), (41, 0, "SILENT"))}
    assert {r.day for r in outages.feed_outage_alerts({"all": (feed, "dt", None)}).collect()} == {start + dt.timedelta(k) for k in (30, 33, 40, 41)}


def test_pallet_journey_with_repeats_missing_stages_and_ties(spark):
    at = lambda hour: T(2025, 1, 1, hour)
    scans = [("1", "p", "RECEIVE", at(8)), ("1", "p", "RECEIVE", at(8)), ("2", "p", "RECEIVE", at(9)), ("3", "p", "PICK", at(10)), ("4", "p", "DISPATCH", at(12)),
             ("5", "p", "COUNT", at(23)), ("6", "q", "DISPATCH", at(7)), ("7", "q", "RECEIVE", at(8)), ("8", "r", "PACK", at(1)), ("9", None, "PACK", at(1)), ("10", "r", "PACK", None)]
    fact = spark.createDataFrame([("w", "W", *s) for s in scans], "warehouse_code string, warehouse_name string, scan_id string, pallet_id string, event_type string, event_ts_local timestamp_ntz")
    found = {r.pallet_id: tuple(r)[3:] for r in journeys.pallet_journeys(fact).collect()}
    assert found == {
        "p": (4, at(8), at(12), 240.0, ["PUTAWAY", "PACK", "STAGE"], 120.0, "RECEIVE"),
        "q": (2, at(8), at(7), -60.0, ["PUTAWAY", "PICK", "PACK", "STAGE"], -60.0, "RECEIVE"),
        "r": (1, None, None, None, ["RECEIVE", "PUTAWAY", "PICK", "STAGE", "DISPATCH"], None, None),
    }


def test_calendar_days_follow_from_the_date_alone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    days = lambda a, b: [tuple(r) for r in jobs.generated_fiscal_calendar(spark, root, a, b).collect()]
    assert days("2026-03-31", "2026-04-01") == [(D(2026, 3, 31), "FY26", "Q4", 12, 14, "Tuesday", False), (D(2026, 4, 1), "FY27", "Q1", 1, 14, "Wednesday", False)]
    assert days("2027-01-01", D(2027, 1, 2)) == [(D(2027, 1, 1), "FY27", "Q4", 10, 53, "Friday", False), (D(2027, 1, 2), "FY27", "Q4", 10, 53, "Saturday", True)]
    assert days("1999-12-31", "1999-12-31")[0][1:4] == ("FY00", "Q3", 9) and days("2026-01-02", "2026-01-01") == []


def test_merging_long_histories_equals_the_interval_join(spark):
    # One key has 100,000 versions, a tenth of them deleted; others are open-ended, short or unknown.
    versions = spark.range(100_000).where("id % 10 <> 3").select(
        F.lit("hot").alias("k"), F.expr("timestamp_ntz '2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id * 7 as int))").alias("valid_from"),
        F.expr("timestamp_ntz '2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id * 7 + 7 as int))").alias("valid_to"), F.col("id").cast("string").alias("v"))
    few = spark.createDataFrame([("old", T(2020, 1, 1), None, "a"), ("two", T(2025, 2, 1), T(2025, 2, 1), "zero"), ("two", T(2025, 2, 1), T(2025, 9, 1), "b"), (None, T(2020, 1, 1), None, "n")],
                                "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, v string")
    facts = spark.range(3000).select(
        F.col("id"), F.element_at(F.array(*map(F.lit, ("hot", "old", "two", "new"))), (F.col("id") % 4 + 1).cast("int")).alias("k"),
        F.expr("timestamp_ntz '2024-12-01 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id * 5 as int), id % 3)").alias("at"))
    facts = facts.unionByName(spark.createDataFrame([(-1, None, T(2025, 1, 1)), (-2, "old", None), (-3, "two", T(2025, 9, 1)), (-4, "two", T(2025, 8, 31))], "id long, k string, at timestamp_ntz"))
    results = [sorted((r.id, r.version or "") for r in join(facts, versions.unionByName(few), ["k"], "at", {"v": "version"}).collect()) for join in (point_in_time_join, point_in_time_merge)]
    assert results[0] == results[1] and any(v for _, v in results[0])
