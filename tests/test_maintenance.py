"""Streaming and day-by-day maintenance end where a single batch build ends, across restarts
and replays. Small change logs and feeds are built here; whole-table runs use sf0.001."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from provena import jobs
from provena.plans import clean, kpis, staging
from provena.plans.warehouse import Warehouse
from provena.sources.schemas import OUTLET_CDC, ORDER_CDC, POS_LINES
from provena.sources.sinks import write_partitioned
from provena.streaming import incremental, pos_ingest

D = dt.date


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def scratch():
    return tempfile.mkdtemp(prefix="provena-test-")


@pytest.fixture(scope="module")
def small_root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name,expected", [
    ("pos_stream_ingest", lambda wh: wh.stage_pos_lines),
    ("orders_current_upsert", lambda wh: wh.orders_current),
    ("outlet_history_incremental", lambda wh: wh.outlet_history),
    ("reefer_stream_excursions", lambda wh: kpis.cold_chain_excursion_rate(wh.fact_cold_chain_readings, None, None)),
])
def test_whole_table_runs_equal_batch(spark, small_root, name, expected):
    assert same_rows(getattr(jobs, name)(spark, small_root), expected(Warehouse(spark, small_root)))


def _pos_rows(spark, rows):
    base = {f.name: None for f in POS_LINES.fields}
    return spark.createDataFrame([dict(base, **r) for r in rows], POS_LINES)


def test_pos_stream_restart_and_moved_line(spark):
    common = dict(outlet_code="O", sku_code="S", unit_price=2.0, qty=1)
    first = _pos_rows(spark, [
        dict(common, txn_id="A", txn_line_no=1, event_ts="2025-01-05T10:00:00Z", source_file="f1", ingest_date=D(2025, 1, 5)),
        dict(common, txn_id="B", txn_line_no=1, event_ts="2025-01-05T11:00:00Z", source_file="f1", ingest_date=D(2025, 1, 5)),
        dict(common, txn_id="C", txn_line_no=1, event_ts="2025-01-06T10:00:00Z", source_file="f2", ingest_date=D(2025, 1, 6)),
    ])
    # A later landing re-sends C with an earlier sale time, emptying its old business date.
    second = _pos_rows(spark, [
        dict(common, txn_id="C", txn_line_no=1, event_ts="2025-01-04T10:00:00Z", source_file="f3", ingest_date=D(2025, 1, 7)),
        dict(common, txn_id="A", txn_line_no=1, event_ts="2025-01-05T10:00:00Z", source_file="f3", ingest_date=D(2025, 1, 7)),
        dict(common, txn_id="D", txn_line_no=2, event_ts="2025-01-07T09:00:00Z", quantity_units=3, uom="CS", source_file="f3", ingest_date=D(2025, 1, 7)),
    ])
    run = scratch()
    landing, table_path, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    write_partitioned(first, landing, "ingest_date")
    pos_ingest.ingest_pos_stream(spark, landing, table_path, ckpt, files_per_trigger=1)
    write_partitioned(second, landing, "ingest_date", mode="append")
    got = pos_ingest.ingest_pos_stream(spark, landing, table_path, ckpt, files_per_trigger=1)
    expected = staging.stage_pos_lines(first.unionByName(second))
    assert same_rows(got, expected)
    assert got.where(F.col("business_date") == D(2025, 1, 6)).count() == 0


def test_pos_stream_clears_superseded_unreadable_time(spark):
    common = dict(outlet_code="O", sku_code="S", unit_price=2.0, qty=1)
    # Made-up garbled sale time: the line first lands with no business date, alone there.
    first = _pos_rows(spark, [
        dict(common, txn_id="E", txn_line_no=1, event_ts="garbled", source_file="f1", ingest_date=D(2025, 1, 5)),
        dict(common, txn_id="F", txn_line_no=1, event_ts="2025-01-05T11:00:00Z", source_file="f1", ingest_date=D(2025, 1, 5)),
    ])
    second = _pos_rows(spark, [
        dict(common, txn_id="E", txn_line_no=1, event_ts="2025-01-05T09:00:00Z", source_file="f2", ingest_date=D(2025, 1, 6)),
    ])
    run = scratch()
    landing, table_path, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    write_partitioned(first, landing, "ingest_date")
    pos_ingest.ingest_pos_stream(spark, landing, table_path, ckpt, files_per_trigger=1)
    write_partitioned(second, landing, "ingest_date", mode="append")
    got = pos_ingest.ingest_pos_stream(spark, landing, table_path, ckpt, files_per_trigger=1)
    assert same_rows(got, staging.stage_pos_lines(first.unionByName(second)))
    assert got.where(F.col("business_date").isNull()).count() == 0
    assert got.count() == 2


def _orders(spark, rows):
    base = {f.name: None for f in ORDER_CDC.fields}
    return spark.createDataFrame([dict(base, **r) for r in rows], ORDER_CDC)


def test_order_merge_resumes_and_replays_without_change(spark):
    log = _orders(spark, [
        dict(order_number="X", __op="I", __op_ts="2025-01-01T00:00:00Z", __seq=1, order_date="2025-01-01", order_status="CREATED", extract_date=D(2025, 1, 1)),
        dict(order_number="X", __op="D", __op_ts="2025-01-01T00:00:00Z", __seq=9, order_date="2025-01-01", extract_date=D(2025, 1, 2)),
        dict(order_number="X", __op="U", __op_ts="2025-01-02T00:00:00Z", __seq=5, order_date="2025-01-01", order_status="PICKED", extract_date=D(2025, 1, 3)),
        dict(order_number="Y", __op="I", __op_ts="2025-01-02T00:00:00Z", __seq=2, order_date="2025-01-02", order_status="CREATED", extract_date=D(2025, 1, 2)),
        dict(order_number="Y", __op="U", __op_ts="2025-01-03T00:00:00Z", __seq=3, order_date="2025-02-02", order_status="PICKED", extract_date=D(2025, 1, 3)),
    ])
    path = f"{scratch()}/orders"
    incremental.merge_order_changes(log.where(F.col("extract_date") <= D(2025, 1, 2)), path)
    assert incremental.pending_days(log, path) == [D(2025, 1, 3)]
    got = incremental.merge_order_changes(log, path)
    assert same_rows(got, clean.orders_current(log))
    assert [r.order_number for r in got.collect()] == ["Y"]
    files = sorted(got.inputFiles())
    assert sorted(incremental.merge_order_changes(log, path).inputFiles()) == files


def test_interrupted_day_is_stored_again(spark):
    one, two = D(2025, 1, 1), D(2025, 1, 2)
    log = _orders(spark, [
        dict(order_number="X", __op="I", __seq=1, extract_date=one), dict(order_number="Y", __op="I", __seq=2, extract_date=two),
        dict(order_number="Z", __op="I", __seq=3, extract_date=None),
    ])
    path = f"{scratch()}/orders"
    incremental.store_extract_days(log.where(F.col("extract_date") == one), path)
    # What a write leaves that stopped before its day was moved into place: made by hand here.
    log.where(F.col("extract_date") == two).write.parquet(f"{path}/.spark-staging-stopped/extract_date={two}")
    assert incremental.pending_days(log, path) == [None, two]
    assert same_rows(incremental.store_extract_days(log, path), log)
    assert incremental.pending_days(log, path) == []


def test_empty_inputs_give_empty_tables(spark):
    run = scratch()
    assert incremental.merge_order_changes(_orders(spark, []), f"{run}/orders").count() == 0
    write_partitioned(_pos_rows(spark, []), f"{run}/landing", "ingest_date")
    assert pos_ingest.ingest_pos_stream(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint").count() == 0


def test_outlet_merge_splits_versions_for_late_records(spark):
    base = {f.name: None for f in OUTLET_CDC.fields}
    rows = [
        dict(base, outlet_code="O", __op="I", __op_ts="2025-01-01T00:00:00Z", __seq=1, channel="GT", extract_date=D(2025, 1, 1)),
        dict(base, outlet_code="O", __op="U", __op_ts="2025-03-01T00:00:00Z", __seq=3, channel="ECOM", extract_date=D(2025, 3, 1)),
        dict(base, outlet_code="O", __op="U", __op_ts="2025-02-01T00:00:00Z", __seq=2, channel="MT", extract_date=D(2025, 3, 5)),
        dict(base, outlet_code="P", __op="I", __op_ts="2025-01-01T00:00:00Z", __seq=4, channel="GT", extract_date=D(2025, 1, 1)),
        dict(base, outlet_code="P", __op="D", __op_ts="2025-02-01T00:00:00Z", __seq=5, channel="GT", extract_date=D(2025, 3, 5)),
    ]
    log = spark.createDataFrame(rows, OUTLET_CDC)
    run = scratch()
    for _ in range(2):  # the second run finds every day finished
        assert same_rows(incremental.merge_outlet_changes(log, f"{run}/records"), clean.outlet_history(log))


def test_metrics_on_built_layers_equal_metrics_on_raw(spark, small_root):
    from provena.plans.build import build_warehouse
    from provena.plans.warehouse import BuiltWarehouse

    counts = {(r.layer, r.table_name): r.row_count for r in build_warehouse(spark, small_root, scratch()).collect()}
    raw = Warehouse(spark, small_root)
    assert counts[("marts", "fact_sales")] == raw.fact_sales.count()
    assert counts[("staging", "reefer_telemetry")] == raw.stage_reefer_readings.count()
    assert len(counts) == 12
    built = BuiltWarehouse(spark)
    for name in kpis.CATALOGUE:
        assert same_rows(kpis.run_kpi(built, name), kpis.run_kpi(raw, name)), name
    plan = kpis.gross_sales_by_channel(built.fact_sales, D(2025, 3, 1), D(2025, 3, 31))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan
