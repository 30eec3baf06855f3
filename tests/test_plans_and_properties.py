"""Plan shape checks and properties over generated change logs and sales lines."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from provena.operators.joins import point_in_time_join
from provena.plans import analytics, clean, kpis, staging
from provena.plans.warehouse import Warehouse
from provena.sources.schemas import OUTLET_CDC, POS_LINES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_is_never_a_nested_loop(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (previous, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            plan = _plan(Warehouse(spark, root).fact_sales)
            assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(Warehouse(spark, f"{data_dir}/sf0.01").stage_wms_scans.select("scan_id", "event_date"))
    assert "ReadSchema: struct<scan_id:string,event_ts:string>" in plan


def test_filters_reach_the_scan(spark, data_dir):
    raw = Warehouse(spark, f"{data_dir}/sf0.01").raw("reefer_readings")
    plan = _plan(raw.where(F.col("gateway_id") == "GWY-017"))
    assert "PushedFilters: [IsNotNull(gateway_id), EqualTo(gateway_id,GWY-017)]" in plan


def test_medians_never_buffer_a_whole_group(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, root)
    for df in (kpis.warehouse_cycle_time_proxy(wh.fact_warehouse_scans),
               analytics.order_lifecycle_durations(wh.raw("order_cdc"), wh.orders_current)):
        plan = _plan(df)
        assert "percentile" not in plan.lower() and "ObjectHashAggregate" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


OPS = st.sampled_from(["I", "U", "U", "D"])
CHANNELS = st.sampled_from(["GT", "MT", None])
RECORDS = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), OPS, st.integers(0, 6), CHANNELS), min_size=1, max_size=12,
)


def _log(spark, records):
    base = {f.name: None for f in OUTLET_CDC.fields}
    rows = [
        dict(base, outlet_code=k, __op=op, __op_ts=f"2025-01-0{day + 1}T00:00:00Z", __seq=i, channel=ch,
             extract_date=dt.date(2025, 1, 1))
        for i, (k, op, day, ch) in enumerate(records)
    ]
    return spark.createDataFrame(rows, OUTLET_CDC)


@settings(max_examples=15, deadline=None)
@given(RECORDS)
def test_history_versions_never_overlap(spark, records):
    hist = clean.outlet_history(_log(spark, records)).collect()
    for key in {r.outlet_code for r in hist}:
        versions = sorted((r for r in hist if r.outlet_code == key), key=lambda r: (r.valid_from, r.valid_to or dt.datetime.max))
        assert sum(1 for v in versions if v.is_current) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from


@settings(max_examples=15, deadline=None)
@given(RECORDS, st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 8)), min_size=1, max_size=10))
def test_as_of_join_keeps_every_fact_once(spark, records, facts):
    hist = clean.outlet_history(_log(spark, records))
    fact = spark.createDataFrame(
        [(i, k, dt.datetime(2024, 12, 31) + dt.timedelta(days=d)) for i, (k, d) in enumerate(facts)],
        "id int, outlet_code string, ts timestamp_ntz",
    )
    joined = point_in_time_join(fact, hist, ["outlet_code"], "ts", {"channel": "ch"})
    assert sorted(r.id for r in joined.collect()) == list(range(len(facts)))


LINES = st.lists(
    st.tuples(st.sampled_from(["T1", "T2"]), st.integers(1, 2), st.integers(0, 3), st.integers(1, 3), st.sampled_from(["f1", "f2"])),
    min_size=1, max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(LINES, st.integers(1, 4))
def test_pos_dedup_is_idempotent_and_order_free(spark, lines, parts):
    base = {f.name: None for f in POS_LINES.fields}
    rows = [
        dict(base, txn_id=t, txn_line_no=n, outlet_code="O", sku_code="S", event_ts=f"2025-01-0{h + 1}T10:00:00Z",
             qty=q, unit_price=1.0, source_file=f, ingest_date=dt.date(2025, 1, 5))
        for t, n, h, q, f in lines
    ]
    raw = spark.createDataFrame(rows, POS_LINES)
    once = staging.stage_pos_lines(raw)
    shuffled = staging.stage_pos_lines(raw.repartition(parts).orderBy(F.rand(7)))
    twice = staging.dedup_pos_lines(once.unionByName(once))
    a, b, c = (sorted(map(tuple, df.collect())) for df in (once, shuffled, twice))
    assert a == b == c
    assert len(a) == len({(t, n) for t, n, *_ in lines})
