"""Hand-computed boundary cases for the operators and metrics, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from provena.functions import timebase, units
from provena.operators.cdc import current_state, scd2_history
from provena.operators.joins import has_prior_event, point_in_time_join
from provena.operators.setops import result_diff
from provena.plans import adhoc, analytics, build, clean, kpis, marts, quality, staging
from provena.sources.schemas import OUTLET_CDC, POS_LINES, REEFER_READINGS

D = dt.date
T = dt.datetime


def test_business_date_boundary(spark):
    df = spark.createDataFrame([("2025-03-31T18:29:59Z",), ("2025-03-31T18:30:00Z",), ("not a time",)], "s string")
    got = [r[0] for r in df.select(timebase.business_date(timebase.zoneless("s"))).collect()]
    assert got == [D(2025, 3, 31), D(2025, 4, 1), None]


def test_fast_firmware_clock_moves_reading_into_january(spark):
    df = spark.createDataFrame([("2025-02-01T03:00:00Z", "2.1.4"), ("2025-02-01T03:00:00Z", "2.1.40"), ("2025-02-01T03:00:00Z", None)], "ts string, fw string")
    got = [r[0] for r in df.select(units.correct_clock(timebase.zoneless("ts"), "fw")).collect()]
    assert got == [T(2025, 1, 31, 20, 0), T(2025, 2, 1, 3, 0), T(2025, 2, 1, 3, 0)]


def test_unit_resolution_and_celsius(spark):
    df = spark.createDataFrame(
        [("COLDEYE", None, 50.0), ("COLDEYE", "C", 5.0), ("THERMLOG", None, 4.0), ("COLDEYE", None, float("nan")), ("COLDEYE", None, None)],
        "vendor string, unit string, v double",
    )
    unit = units.resolve_unit("unit", "vendor")
    got = [tuple(r) for r in df.select(unit, units.to_celsius("v", unit)).collect()]
    assert got == [("F", 10.0), ("C", 5.0), ("C", 4.0), ("F", None), ("F", None)]


def test_band_flags_are_strict_and_null_for_null(spark):
    df = spark.createDataFrame([(2.0,), (8.0,), (8.01,), (1.99,), (None,)], "t double")
    got = [tuple(r) for r in df.select(units.above_band("t"), units.below_band("t")).collect()]
    assert got == [(False, False), (False, False), (True, False), (False, True), (None, None)]


def test_eaches(spark):
    df = spark.createDataFrame([(2, "CS", 12), (2, None, 12), (2, "CS", None), (2, "EA", 12)], "q int, u string, p bigint")
    assert [r[0] for r in df.select(units.to_eaches("q", "u", "p")).collect()] == [24, 2, None, 2]


def test_anchored_week_bucket(spark):
    df = spark.createDataFrame([(D(2025, 1, 7),), (D(2025, 1, 8),), (D(2024, 12, 31),)], "d date")
    got = [r[0] for r in df.select(timebase.anchored_bucket("d", D(2025, 1, 1), 7)).collect()]
    assert got == [D(2025, 1, 1), D(2025, 1, 8), D(2024, 12, 25)]


def test_date_dimension_keeps_published_periods(spark):
    # Made up for the test: periods that the date itself would not give.
    cal = spark.createDataFrame([(D(2025, 4, 1), "FY99", "Q3", 7, 2, "Sunday", 2), (D(2025, 4, 2), "FY26", "Q1", 1, 14, "Wednesday", 0)],
                                "calendar_date date, fiscal_year string, fiscal_quarter string, fiscal_month_no int, iso_week int, day_of_week string, is_weekend int")
    assert [tuple(r)[1:] for r in marts.date_dimension(cal).orderBy("calendar_date").collect()] == [
        ("FY99", "Q3", 7, 2, "Sunday", True), ("FY26", "Q1", 1, 14, "Wednesday", False)]


def test_temperature_holds_until_next_reading_and_splits_at_midnight(spark):
    rows = [("A", T(2025, 1, 1, 23), 9.0), ("A", T(2025, 1, 1, 23), 3.0), ("A", T(2025, 1, 2, 1), 5.0), ("A", T(2025, 1, 2, 2), 4.0),
            ("B", T(2025, 1, 1, 12), 8.0), ("B", T(2025, 1, 3), 20.0), ("C", T(2025, 1, 1), 20.0), ("C", None, 20.0)]
    staged = spark.createDataFrame(rows, "device_id string, reading_ts_utc timestamp_ntz, temp_c double")
    got = sorted(tuple(r) for r in analytics.excursion_minutes_by_device_day(staged).collect())
    assert got == [("A", D(2025, 1, 1), 60.0, 60.0, 1), ("A", D(2025, 1, 2), 120.0, 60.0, 1),
                   ("B", D(2025, 1, 1), 720.0, 0.0, 2), ("B", D(2025, 1, 2), 1440.0, 0.0, 2)]


def test_basket_sizes_count_a_basket_once_per_channel(spark):
    sales = spark.createDataFrame(
        [("b1", D(2025, 1, 2), "GT", 2), ("b1", D(2025, 1, 2), "GT", 3), ("b1", D(2025, 1, 2), "MT", None), ("b2", D(2025, 1, 9), "GT", 5), (None, D(2025, 1, 9), "GT", 5)],
        "basket_id string, business_date date, channel_master string, qty_eaches bigint")
    got = {tuple(r)[1:] for r in analytics.basket_size_distribution(sales).collect()}
    assert got == {("GT", "lines", 2, 1, 0.5), ("GT", "lines", 1, 1, 0.5), ("GT", "eaches", 5, 2, 1.0), ("MT", "lines", 1, 1, 1.0), ("MT", "eaches", None, 1, 1.0)}


def test_adhoc_sql_returns_errors_of_the_running_query(spark):
    assert adhoc.query_marts(spark, "SELECT id + :n AS x FROM range(2)", {"n": 1}).collect() == [(1,), (2,)]
    for bad in ("SELECT 10 / (id - 1) AS x FROM range(3)", "SELECT nothing FROM nowhere", "DROP TABLE x"):
        row = adhoc.query_marts(spark, bad).first()
        assert row.sql == bad and row.error


def _outlet_log(spark, records):
    rows = [
        dict({f.name: None for f in OUTLET_CDC.fields}, outlet_code=code, __op=op, __op_ts=ts, __seq=seq, channel=ch, extract_date=D(2025, 1, 1))
        for code, op, ts, seq, ch in records
    ]
    return spark.createDataFrame(rows, OUTLET_CDC)


def test_scd2_delete_closes_and_update_revives(spark):
    log = _outlet_log(spark, [
        ("O1", "I", "2025-01-01T00:00:00Z", 1, "GT"), ("O1", "U", "2025-01-03T00:00:00Z", 2, "MT"),
        ("O1", "D", "2025-01-05T00:00:00Z", 3, "MT"), ("O1", "U", "2025-01-08T00:00:00Z", 4, "GT"),
    ])
    hist = clean.outlet_history(log).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in hist] == [(1, 3, False), (3, 5, False), (8, None, True)]


def test_scd2_ties_give_zero_length_version_that_never_matches(spark):
    log = _outlet_log(spark, [("O1", "I", "2025-01-01T00:00:00Z", 1, "GT"), ("O1", "U", "2025-01-01T00:00:00Z", 2, "MT")])
    hist = clean.outlet_history(log)
    rows = hist.orderBy("channel").collect()
    assert rows[0].channel == "GT" and rows[0].valid_from == rows[0].valid_to
    fact = spark.createDataFrame([("O1", T(2025, 1, 1, 0, 0))], "outlet_code string, ts timestamp_ntz")
    joined = point_in_time_join(fact, hist, ["outlet_code"], "ts", {"channel": "ch"}).collect()
    assert [r.ch for r in joined] == ["MT"]


def test_point_in_time_join_and_miss_breakdown(spark):
    log = _outlet_log(spark, [
        ("O1", "I", "2025-01-01T00:00:00Z", 1, "GT"), ("O1", "U", "2025-01-03T00:00:00Z", 2, "MT"),
        ("O1", "D", "2025-01-05T00:00:00Z", 3, "MT"), ("O1", "U", "2025-01-08T00:00:00Z", 4, "HORECA"),
    ])
    hist = clean.outlet_history(log)
    fact = spark.createDataFrame(
        [("O1", T(2024, 12, 31)), ("O1", T(2025, 1, 3)), ("O1", T(2025, 1, 5)), ("O1", T(2025, 1, 8)), ("O9", T(2025, 1, 2))],
        "outlet_code string, ts timestamp_ntz",
    )
    joined = point_in_time_join(fact, hist, ["outlet_code"], "ts", {"channel": "ch"})
    assert joined.count() == 5
    assert sorted((r.ts, r.ch) for r in joined.collect() if r.outlet_code == "O1") == [
        (T(2024, 12, 31), None), (T(2025, 1, 3), "MT"), (T(2025, 1, 5), None), (T(2025, 1, 8), "HORECA")]
    b = quality.miss_breakdown(fact, hist, "outlet_code", "ts", "outlet").collect()[0]
    assert (b.total_misses, b.never_in_dim, b.after_last_version, b.before_first_version, b.in_gap) == (3, 1, 0, 1, 1)


def test_version_change_in_utc_not_local_time(spark):
    log = _outlet_log(spark, [("O1", "I", "2025-01-01T00:00:00Z", 1, "GT"), ("O1", "U", "2025-03-01T12:00:00Z", 2, "MT")])
    raw = spark.createDataFrame(
        [dict({f.name: None for f in POS_LINES.fields}, txn_id="T1", txn_line_no=1, outlet_code="O1", sku_code="S1",
              event_ts="2025-03-01T10:00:00Z", qty=1, unit_price=1.0, ingest_date=D(2025, 3, 1))],
        POS_LINES,
    )
    staged = staging.stage_pos_lines(raw)
    assert staged.collect()[0].event_ts_local == T(2025, 3, 1, 15, 30)
    empty_products = spark.createDataFrame([], "sku_code string, category string, brand string, is_chilled bigint, gst_rate_pct double, case_pack bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    fact = marts.fact_sales(staged, clean.outlet_history(log), empty_products).collect()
    assert fact[0].channel_master == "GT"


def test_current_state_ignores_time_and_honours_delete(spark):
    df = spark.createDataFrame(
        [("A", "I", 1, "00:00"), ("A", "U", 2, "06:00"), ("A", "D", 9, "00:00"), ("B", "I", 1, "00:00"), ("B", "U", 2, "01:00"), ("B", "U", 2, "01:00")],
        "k string, op string, seq bigint, t string",
    )
    got = current_state(df, ["k"], "seq", "op").collect()
    assert [(r.k, r.seq) for r in got] == [("B", 2)]


def test_prior_event_needs_strictly_earlier_time(spark):
    later = spark.createDataFrame([("W", "P", T(2025, 1, 1, 10)), ("W", "Q", T(2025, 1, 1, 10)), ("W", None, T(2025, 1, 1, 10))], "w string, p string, ts timestamp_ntz")
    earlier = spark.createDataFrame([("W", "P", T(2025, 1, 1, 10)), ("W", "Q", T(2025, 1, 1, 9)), ("W", "Q", T(2025, 1, 1, 8)), ("W", None, T(2025, 1, 1, 1))], "w string, p string, ts timestamp_ntz")
    got = sorted((r.p or "", r.has_prior) for r in has_prior_event(later, earlier, ["w", "p"], "ts").collect())
    assert got == [("", False), ("P", False), ("Q", True)]


def test_cycle_time_median_and_minute_boundaries(spark):
    scans = spark.createDataFrame(
        [("WH", "RECEIVE", T(2025, 1, 2, 10, 0, 58)), ("WH", "RECEIVE", T(2025, 1, 2, 10, 1, 0)), ("WH", "DISPATCH", T(2025, 1, 2, 10, 1, 0)),
         ("WH", "RECEIVE", T(2025, 1, 3, 10, 0, 0))],
        "warehouse_name string, event_type string, event_ts_local timestamp_ntz",
    ).withColumn("event_date", F.to_date("event_ts_local"))
    got = kpis.warehouse_cycle_time_proxy(scans).collect()
    assert [(r.warehouse_name, r.days, r.avg_gap_minutes) for r in got] == [("WH", 1, 1.0)]


def test_reclassification_filter_applies_after_the_lag(spark):
    versions = spark.createDataFrame(
        [("O1", "GT", T(2024, 12, 1), T(2025, 2, 1), False, 1), ("O1", "MT", T(2025, 2, 1), None, True, 2)],
        "outlet_code string, channel string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, __seq bigint",
    )
    got = kpis.channel_reclassification_history(versions, D(2025, 1, 1), D(2025, 12, 31)).collect()
    assert [(r.channel_before, r.channel_after) for r in got] == [("GT", "MT")]


def test_service_level_example(spark):
    orders = spark.createDataFrame(
        [("A", D(2025, 1, 1), D(2025, 1, 5), "DELIVERED", T(2025, 1, 5, 23)), ("B", D(2025, 1, 1), D(2025, 1, 5), "DELIVERED", T(2025, 1, 6, 1)),
         ("C", D(2025, 1, 1), D(2025, 1, 5), "DISPATCHED", T(2025, 1, 4)), ("D", D(2025, 1, 10), D(2025, 1, 12), "CREATED", T(2025, 1, 10))],
        "order_number string, order_date date, requested_delivery_date date, order_status string, last_updated_ts timestamp_ntz",
    )
    r = kpis.service_level(orders).collect()[0]
    assert (r.evaluable_orders, r.delivered_on_time, r.delivered_late, r.not_delivered, r.service_level_pct) == (3, 1, 1, 1, 33.33)
    none = kpis.service_level(orders.where("false")).collect()[0]
    assert none.evaluable_orders == 0 and none.service_level_pct is None


def test_gateway_gap_only_on_observed_days(spark):
    df = spark.createDataFrame([("G", D(2025, 1, 1)), ("G", D(2025, 1, 4)), ("H", D(2025, 1, 2)), ("H", D(2025, 1, 1)), ("H", D(2025, 1, 4))], "gateway_id string, dt date")
    got = [tuple(r) for r in quality.entity_day_gaps(df, "gateway_id", "dt").collect()]
    assert got == [("G", D(2025, 1, 2))]


def test_result_diff_is_a_set_comparison(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "n int, s string")
    b = spark.createDataFrame([(2, None), (3, "y")], "m int, t string")
    got = sorted(tuple(r) for r in result_diff(a, b, "a", "b").collect())
    assert got == [("a", 1, "x"), ("b", 3, "y")]
    assert result_diff(a, a.union(a), "a", "b").count() == 0


def test_rounding_is_half_away_from_zero_on_exact_values(spark):
    from provena.functions.exact import pct, pct_change, round_half_away
    df = spark.createDataFrame([(1.005, 200.0, 180.17, 1, 8)], "x double, b double, a double, n bigint, d bigint")
    r = df.select(round_half_away("x", 2), pct_change("b", "a", 2), pct("n", "d", 1), pct("n", F.lit(0), 1)).collect()[0]
    assert tuple(r) == (1.01, -9.92, 12.5, None)


def test_pos_staging_keeps_earliest_and_reads_drift(spark):
    base = {f.name: None for f in POS_LINES.fields}
    rows = [
        dict(base, txn_id="T", txn_line_no=1, outlet_code="O", sku_code="S", event_ts="2025-01-02T00:00:00Z", qty=3, unit_price=1.0, source_file="b", ingest_date=D(2025, 1, 3)),
        dict(base, txn_id="T", txn_line_no=1, outlet_code="O", sku_code="S", event_ts="2025-01-02T00:00:00Z", qty=3, unit_price=1.0, source_file="a", ingest_date=D(2025, 1, 2)),
        dict(base, txn_id="T", txn_line_no=1, outlet_code="O", sku_code="S", event_ts="garbage", qty=3, unit_price=1.0, source_file="a", ingest_date=D(2025, 1, 1)),
        dict(base, txn_id="T", txn_line_no=2, outlet_code="O", sku_code="S", event_ts="2025-11-02T00:00:00Z", quantity_units=5, uom="CS", unit_price=1.0, source_file="c", ingest_date=D(2025, 11, 2)),
    ]
    staged = staging.stage_pos_lines(spark.createDataFrame(rows, POS_LINES)).orderBy("txn_line_no").collect()
    assert [(r.txn_line_no, r.qty, r.ingest_date, r.source_file) for r in staged] == [(1, 3, D(2025, 1, 2), "a"), (2, 5, D(2025, 11, 2), "c")]


def test_reefer_staging_merges_repeats_and_keeps_null_readings(spark):
    base = {f.name: None for f in REEFER_READINGS.fields}
    row = dict(base, device_id="D", telemetry_vendor="COLDEYE", firmware_version="3.2.0", reading_ts="2025-01-01T00:00:00Z", temp_value=41.0, dt=D(2025, 1, 1))
    rows = [row, row, dict(row, temp_unit="F"), dict(row, temp_value=None), dict(row, dt=D(2025, 1, 2))]
    staged = staging.stage_reefer_readings(spark.createDataFrame(rows, REEFER_READINGS))
    assert staged.count() == 3
    assert staging.stage_reefer_readings(spark.createDataFrame(rows + rows, REEFER_READINGS)).count() == 3


def test_change_is_rounded_once_and_correlation_skips_half_pairs(spark):
    from provena.functions.exact import pct_change
    from provena.operators.aggregates import safe_corr

    rows = spark.createDataFrame([(3000000.0, 3370499.99)], "a double, b double")
    assert rows.select(pct_change("a", "b", 1)).first()[0] == 12.3
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (900.0, None)], "x double, y double")
    assert abs(pairs.agg(safe_corr("x", "y")).first()[0] - 1) < 1e-9


def test_parts_of_different_layouts_read_whole(spark, tmp_path):
    from provena.sources.feeds import read_table

    path = f"{tmp_path}/pos_lines.parquet"
    spark.createDataFrame([("A", 5)], "txn_id string, qty int").coalesce(1).write.parquet(path)
    spark.createDataFrame([("B", 7, "CS", "n")], "txn_id string, quantity_units int, uom string, brand_new string").coalesce(1).write.mode("append").parquet(path)
    got = {r.txn_id: (r.qty, r.quantity_units, r.uom, r.brand_new) for r in read_table(spark, str(tmp_path), "pos_lines").collect()}
    assert got == {"A": (5, None, None, None), "B": (None, 7, "CS", "n")}


def test_null_profile_counts_each_column_per_partition(spark):
    df = spark.createDataFrame([(D(2025, 1, 1), None, float("nan")), (D(2025, 1, 1), "x", None), (None, None, 1.0)], "dt date, a string, b double")
    got = {tuple(r)[1:] for r in quality.null_profile(df, "t", "dt").collect()}
    assert got == {("dt", D(2025, 1, 1), 2, 0), ("a", D(2025, 1, 1), 2, 1), ("b", D(2025, 1, 1), 2, 1), ("dt", None, 1, 1), ("a", None, 1, 1), ("b", None, 1, 0)}


def test_landing_keeps_repeats_and_new_columns_and_feeds_the_manifest(spark, tmp_path):
    rows = [("s1", D(2025, 1, 1), "n"), ("s1", D(2025, 1, 1), "n"), ("s2", D(2025, 1, 2), None)]
    spark.createDataFrame(rows, "scan_id string, dt date, brand_new string").write.parquet(f"{tmp_path}/wms_scans.parquet")
    landed = build.land_feeds(spark, str(tmp_path), f"{tmp_path}/landing", ["wms_scans"])
    assert {tuple(r) for r in build.landed_partition_counts(spark, landed).collect()} == {("wms_scans", D(2025, 1, 1), 2), ("wms_scans", D(2025, 1, 2), 1)}
    assert "brand_new" in spark.read.parquet(landed["wms_scans"]).columns
    manifest = {(r.feed, r.partition, r.row_count) for r in build.build_manifest(spark, landed).collect()}
    assert manifest == {("wms_scan_events", "dt=2025-01-01", 2), ("wms_scan_events", "dt=2025-01-02", 1)}
