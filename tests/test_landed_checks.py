"""Partition reconciliation over a landed folder with a truncated part, a deleted directory
and an unlisted one. The files are written here; the truncation is made on purpose."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from provena import jobs
from provena.plans import quality
from provena.sources import feeds

D = dt.date


def test_truncated_missing_and_unlisted_partitions(spark):
    folder = tempfile.mkdtemp(prefix="provena-landed-")
    rows = [(i, D(2025, 1, 1 + i % 3)) for i in range(30)]
    spark.createDataFrame(rows, "x int, dt date").coalesce(1).write.mode("overwrite").partitionBy("dt").parquet(folder)
    # Made-up damage for the test: cut one part to 72% of its bytes.
    part_dir = os.path.join(folder, "dt=2025-01-02")
    part = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
    path = os.path.join(part_dir, part)
    data = open(path, "rb").read()
    with open(path, "wb") as f:
        f.write(data[: int(len(data) * 0.72)])
    manifest = spark.createDataFrame(
        [("feed", "dt=2025-01-01", "p", 1, 10, 0), ("feed", "dt=2025-01-02", "p", 1, 10, 0), ("feed", "dt=2025-01-09", "p", 1, 5, 0)],
        "feed string, partition string, batch_file string, file_count int, row_count bigint, bytes bigint",
    )
    got = {(r.partition, r.status) for r in quality.landed_partition_check(spark, "feed", folder, "dt", manifest).collect()}
    assert got == {("dt=2025-01-02", "UNREADABLE"), ("dt=2025-01-09", "MISSING"), ("dt=2025-01-03", "UNLISTED")}
    audit = quality.landed_file_audit(spark, folder, "dt").collect()
    assert sorted((str(r.dt), r.rows, r.readable) for r in audit) == [
        ("2025-01-01", 10, True), ("2025-01-02", 0, False), ("2025-01-03", 10, True)]


def test_unreadable_feed_fails_alone(spark):
    folder = tempfile.mkdtemp(prefix="provena-feed-")
    spark.createDataFrame([(1,), (2,)], "x int").coalesce(1).write.mode("overwrite").parquet(folder)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    # Made-up damage for the test: a part cut short after it landed.
    with open(os.path.join(folder, part), "r+b") as f:
        f.truncate(20)
    good = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    manifest = spark.createDataFrame([("a", "p", "f", 1, 3, 0), ("b", "p", "f", 1, 2, 0)],
                                     "feed string, partition string, batch_file string, file_count int, row_count bigint, bytes bigint")
    got = {r.feed: (r.actual_rows, r.status) for r in quality.feed_totals_check(spark, {"a": good, "b": spark.read.schema("x int").parquet(folder), "c": None}, manifest).collect()}
    assert got == {"a": (3, "OK"), "b": (None, "FAIL"), "c": (None, "FAIL")}


@pytest.fixture(params=[(0, True), (0, False), (2, False)], ids=["first part with checksum", "first part", "last part"])
def damaged(request, spark, data_dir, tmp_path):
    """The raw tables with telemetry in three parts, one of them cut short on purpose; its path and the days only it holds."""
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "reefer_readings.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", tmp_path / name)
    folder = str(tmp_path / "reefer_readings.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/reefer_readings.parquet").repartitionByRange(3, "dt").write.parquet(folder)
    part = f"{folder}/{sorted(f for f in os.listdir(folder) if f.endswith('.parquet'))[request.param[0]]}"
    days = {str(r.dt) for r in spark.read.parquet(part).select("dt").distinct().collect()}
    os.truncate(part, os.path.getsize(part) // 2)
    if not request.param[1]:
        os.remove(os.path.join(folder, f".{os.path.basename(part)}.crc"))
    return str(tmp_path), part, days


def test_partitions_in_a_damaged_part_are_unreadable(spark, data_dir, damaged):
    root, _, days = damaged
    found = {(r.feed, r.partition): r.status for r in jobs.partition_check(spark, root).collect()}
    sound = {(r.feed, r.partition): r.status for r in jobs.partition_check(spark, f"{data_dir}/sf0.001").collect()}
    assert {p.removeprefix("dt=") for (feed, p), status in found.items() if status == "UNREADABLE"} == days
    other = {k: s for k, s in found.items() if s != "UNREADABLE"}
    assert other.items() <= sound.items() and {k for k in sound if k[0] != "reefer_telemetry"} <= other.keys()
    assert "UNREADABLE" not in sound.values()


def test_staging_skips_and_reports_a_named_file(spark, data_dir, damaged, caplog):
    root, part, days = damaged
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE|Checksum"):
        jobs.stage_reefer_readings(spark, root).collect()
    staged = jobs.stage_reefer_readings(spark, root, [part])
    whole = jobs.stage_reefer_readings(spark, f"{data_dir}/sf0.001")
    assert staged.count() == whole.where(~whole["source_dt"].cast("string").isin(days)).count() > 0
    assert part in caplog.text


def test_landed_feeds_and_csv_masters_are_read_by_schema(spark, tmp_path):
    # Made-up parts of two layouts: the second one gained a column.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{tmp_path}/feed/dt=2025-01-01")
    spark.createDataFrame([(2, "b")], "x int, y string").write.parquet(f"{tmp_path}/feed/dt=2025-01-02")
    schema = StructType.fromDDL("x int, y string, dt date")
    for feed in (feeds.scan_partitioned(spark, f"{tmp_path}/feed", schema), feeds.scan_partitioned(spark, f"{tmp_path}/feed", schema, merge_schema=True)):
        rows = feeds.with_lineage(feed).orderBy("x").collect()
        assert [(r.x, r.y, str(r.dt)) for r in rows] == [(1, None, "2025-01-01"), (2, "b", "2025-01-02")]
        assert all(f"dt={r.dt}/part-" in r.source_path for r in rows)
    (tmp_path / "master.csv").write_text("code,size\n007,3\n")
    assert tuple(feeds.scan_csv(spark, f"{tmp_path}/master.csv", StructType.fromDDL("code string, size int")).first()) == ("007", 3)
    assert tuple(feeds.scan_csv(spark, f"{tmp_path}/master.csv").first()) == (7, 3)
