"""Completeness and data-quality checks over raw feeds and built models.

Each check returns a DataFrame of findings. Aggregations are partial (map-side) wherever
possible, and hot keys are reduced before they are joined.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provena.functions import timebase
from provena.functions.exact import pct
from provena.operators.aggregates import count_where
from provena.operators.joins import has_prior_event, missing_keys, point_in_time_misses

log = logging.getLogger(__name__)

# What Spark's errors say when a file cannot be read.
UNREADABLE_SIGNS = ("FAILED_READ_FILE", "CANNOT_READ_FILE", "PATH_NOT_FOUND", "is not a Parquet file", "ChecksumException")

# The POS layout changed on this landing day (qty renamed, uom and loyalty_id added).
POS_LAYOUT_CHANGE = dt.date(2025, 10, 1)


# ---- feed completeness against the manifest -------------------------------------------------

def partition_label(feed_table: str, col: str) -> F.Column:
    """``<col>=YYYY-MM-DD`` for a landed row, as the manifest names partitions."""
    return F.concat(F.lit(f"{col}="), F.date_format(F.col(col), "yyyy-MM-dd"))


def landed_partition_counts(feeds: Mapping[str, tuple[DataFrame | None, str]]) -> DataFrame | None:
    """Rows per feed and partition. ``feeds`` maps a feed name to (rows or None, partition column)."""
    parts = []
    for feed, (df, col) in feeds.items():
        if df is None:
            continue
        parts.append(df.groupBy(partition_label(feed, col).alias("partition")).agg(F.count(F.lit(1)).alias("actual_rows"))
                     .select(F.lit(feed).alias("feed"), "partition", "actual_rows"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def safe_count(df: DataFrame | None) -> int | None:
    """Row count, or None when the rows cannot be read (missing or corrupt files)."""
    if df is None:
        return None
    try:
        return df.count()
    except (PySparkException, Py4JJavaError) as err:
        if not any(sign in str(err) for sign in UNREADABLE_SIGNS):
            raise  # a fault of the cluster says nothing about the data
        log.warning("feed could not be read: %s", str(err).splitlines()[0])
        return None


def feed_totals_check(spark: SparkSession, feeds: Mapping[str, DataFrame | None], manifest: DataFrame) -> DataFrame:
    """Per event feed: expected rows from the manifest, landed rows, difference, OK or FAIL.

    Each feed is counted on its own, so one that cannot be read (given as None, or failing
    while counted) gets NULL landed rows and FAIL while the others are still checked.
    """
    schema = T.StructType([T.StructField("feed", T.StringType()), T.StructField("actual_rows", T.LongType())])
    actual = spark.createDataFrame([(feed, safe_count(df)) for feed, df in feeds.items()], schema)
    expected = manifest.groupBy("feed").agg(F.sum("row_count").cast("bigint").alias("expected_rows"))
    joined = actual.join(expected, "feed", "left")
    diff = F.col("actual_rows") - F.col("expected_rows")
    return joined.select(
        "feed", "expected_rows", "actual_rows", diff.alias("difference"),
        F.when(F.coalesce(diff == 0, F.lit(False)), "OK").otherwise("FAIL").alias("status"),
    )


def partition_check(landed: DataFrame, manifest: DataFrame, unreadable: DataFrame | None = None) -> DataFrame:
    """Per feed partition in the manifest or the data: non-OK reconciliation findings.

    ``landed`` has (feed, partition, actual_rows); ``unreadable`` optionally lists (feed, partition) holding a file that
    could not be read. Where its partition is NULL, the file could hold rows of any partition of the feed, so every one
    that lacks rows counts as unreadable. A full outer join finds partitions listed but never landed (MISSING) as well as
    landed but never listed (UNLISTED).
    """
    expected = manifest.groupBy("feed", "partition").agg(F.sum("row_count").cast("bigint").alias("expected_rows"))
    joined = expected.join(landed, ["feed", "partition"], "full_outer")
    if unreadable is None:
        joined = joined.withColumns({"_bad": F.lit(False), "_short": F.lit(False)})
    else:
        joined = joined.join(unreadable.select("feed", "partition", F.lit(True).alias("_bad")).distinct(), ["feed", "partition"], "left")
        joined = joined.join(unreadable.where("partition is null").select("feed", F.lit(True).alias("_short")).distinct(), "feed", "left")
    e, a = F.col("expected_rows"), F.col("actual_rows")
    status = (
        F.when(F.col("_bad") | F.col("_short") & (F.coalesce(a, F.lit(0)) < e), "UNREADABLE")
        .when(e.isNotNull() & a.isNull(), "MISSING")
        .when(e.isNull() & a.isNotNull(), "UNLISTED")
        .when(e != a, "COUNT_MISMATCH")
        .otherwise("OK")
    )
    return (
        joined.select("feed", "partition", "expected_rows", "actual_rows", status.alias("status"))
        .where(F.col("status") != "OK")
    )


def entity_day_gaps(df: DataFrame, entity: str, day: str, entity_out: str | None = None, day_out: str = "missing_dt") -> DataFrame:
    """Days inside an entity's own first-to-last range on which the feed has rows but the
    entity has none. Days on which the whole feed is silent are never reported."""
    # Observed days are numbered, so a gap is a jump between an entity's consecutive numbers.
    days = df.where(F.col(day).isNotNull()).select(F.col(day).alias("_day")).distinct()
    numbered = days.withColumn("_no", F.row_number().over(Window.orderBy("_day")))
    present = df.where(F.col(entity).isNotNull()).select(entity, F.col(day).alias("_day")).distinct().join(numbered, "_day")
    following = F.lead("_no").over(Window.partitionBy(entity).orderBy("_no"))
    jumps = present.select(entity, "_no", following.alias("_next")).where(F.col("_next") > F.col("_no") + 1)
    gaps = jumps.select(entity, F.explode(F.sequence(F.col("_no") + 1, F.col("_next") - 1)).alias("_no")).join(numbered, "_no")
    return gaps.select(F.col(entity).alias(entity_out or entity), F.col("_day").alias(day_out))


def partition_presence(feeds: Mapping[str, DataFrame], col: str = "extract_date") -> DataFrame:
    """For feeds without a manifest: partitions, first and last partition value."""
    out = None
    for feed, df in feeds.items():
        part = df.agg(
            F.count_distinct(col).alias("partitions"), F.min(col).alias("first_partition"), F.max(col).alias("last_partition")
        ).select(F.lit(feed).alias("feed"), "partitions", "first_partition", "last_partition")
        out = part if out is None else out.unionByName(part)
    return out


# ---- raw-feed profiles -------------------------------------------------------------------

def pos_drift_split(raw_pos: DataFrame, boundary: dt.date = POS_LAYOUT_CHANGE) -> DataFrame:
    """Rows before and from the layout change, with which quantity column they fill."""
    return raw_pos.groupBy((F.col("ingest_date") < F.lit(boundary)).alias("pre_drift")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("qty").alias("rows_with_qty"),
        F.count("quantity_units").alias("rows_with_quantity_units"),
    )


def duplicate_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total rows, rows beyond the first per key, and their share (2 places).

    Counting per key first is a partial aggregate, so a key with many repeats is reduced
    before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select("total_rows", "duplicate_rows", pct("duplicate_rows", "total_rows", 2).alias("duplicate_pct"))


def repeated_rows_profile(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows over all columns (NULLs equal), repeats and their share."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        pct(F.col("total_rows") - F.col("distinct_rows"), "total_rows", 2).alias("repeated_pct"),
    )


def entity_daily_volume(df: DataFrame, entity: str, value: str, day: str, start, end, count_name: str = "readings") -> DataFrame:
    """Daily row counts of one entity over a window; days without rows are absent."""
    return (
        df.where((F.col(entity) == F.lit(value)) & timebase.date_range_filter(day, start, end))
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def null_rate(df: DataFrame, col: str, by: str, places: int = 1) -> DataFrame:
    """Rows, NULLs of ``col`` and their percentage per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("readings"), count_where(F.col(col).isNull()).alias("null_unit")
    ).select(by, "readings", "null_unit", pct("null_unit", "readings", places).alias("pct_null"))


def reference_coverage(spark: SparkSession, master: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Distinct master keys, lookup rows, and master keys the lookup lacks; one row."""
    keys = master.select(key).where(F.col(key).isNotNull()).distinct()
    return spark.range(1).select(
        keys.select(F.count(F.lit(1))).scalar().alias("distinct_skus"),
        lookup.select(F.count(F.lit(1))).scalar().alias("uom_rows"),
        missing_keys(keys, lookup, [key]).select(F.count(F.lit(1))).scalar().alias("skus_missing_conversion"),
    )


def null_profile(df: DataFrame, table: str, partition_col: str) -> DataFrame:
    """NULL counts of every column per partition value, one scan and one aggregate per table.

    A NaN is not NULL. The wide per-partition counts are unpivoted into one row per column.
    """
    cols = df.columns
    wide = df.groupBy(F.col(partition_col).alias("partition_value")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "partition_value", "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(cols)])).alias("_c"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"), F.col("_c.column_name").alias("column_name"), "partition_value", "rows",
        F.col("_c.null_rows").alias("null_rows"),
    )


def late_extracts(cdc: DataFrame, feed: str, since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Records sitting in a later extract than their commit date, and the largest lag."""
    commit_date = F.to_date(timebase.zoneless("__op_ts"))
    late = (F.col("extract_date") > commit_date) & (commit_date >= F.lit(since))
    return cdc.agg(
        F.count(F.lit(1)).alias("records"),
        count_where(late).alias("late_records"),
        F.max(F.when(late, F.datediff("extract_date", commit_date))).cast("int").alias("max_lag_days"),
    ).select(F.lit(feed).alias("feed"), "records", "late_records", "max_lag_days")


def same_time_ties(cdc: DataFrame, entity: str, key: str) -> DataFrame:
    """Keys with two or more change records at the same commit time."""
    return (
        cdc.groupBy(key, "__op_ts")
        .agg(F.count(F.lit(1)).alias("records"), F.min("__seq").alias("seq_min"), F.max("__seq").alias("seq_max"))
        .where(F.col("records") >= 2)
        .select(
            F.lit(entity).alias("entity"), F.col(key).alias("code"), timebase.zoneless("__op_ts").alias("op_ts"),
            "records", "seq_min", "seq_max",
        )
    )


def unknown_codes(events: DataFrame, col: str, master: DataFrame, master_col: str, source: str) -> DataFrame:
    """Codes used in an event feed that the master does not know, with raw row counts.

    Rows are counted per code first, so the anti join sees one row per distinct code.
    """
    counted = events.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    unknown = missing_keys(counted, master.select(master_col), ["code"], [master_col])
    return unknown.select(F.lit(source).alias("source"), "code", "rows")


# ---- model-level checks ------------------------------------------------------------------

def scd2_summary(history: DataFrame, cdc: DataFrame, key: str, entity: str) -> DataFrame:
    """Versions, current versions and distinct raw keys (deleted ones included)."""
    return history.agg(
        F.count(F.lit(1)).alias("versions"), count_where(F.col("is_current")).alias("current_versions")
    ).select(
        F.lit(entity).alias("entity"), "versions", "current_versions",
        cdc.select(F.count_distinct(key)).scalar().alias("raw_keys"),
    )


def join_miss_counts(fact: DataFrame, fact_name: str, probes: Mapping[str, str]) -> DataFrame:
    """Rows with a NULL dimension attribute per probe, and total rows, from one scan."""
    aggs = [count_where(F.col(attr).isNull()).alias(f"m_{p}") for p, attr in probes.items()]
    wide = fact.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    missing = F.array(*[F.struct(F.lit(p).alias("probe"), F.col(f"m_{p}").alias("missing_rows")) for p in probes])
    return wide.select("total_rows", F.inline(missing)).select(F.lit(fact_name).alias("fact"), "probe", "missing_rows", "total_rows")


def pack_size_disagreement(uom: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs whose conversion pack size differs from the current version's case pack."""
    current = products.where(F.col("is_current")).select("sku_code", "case_pack")
    joined = uom.select("sku_code", "eaches_per_case").join(current, "sku_code", "inner")
    return joined.agg(
        F.count(F.lit(1)).alias("compared_skus"),
        count_where(F.col("eaches_per_case").cast("bigint") != F.col("case_pack")).alias("disagreeing_skus"),
    )


def miss_breakdown(fact: DataFrame, history: DataFrame, key: str, ts: str, entity: str) -> DataFrame:
    """Split facts no version covers into: key never seen, after the last version, before the
    first, and in a gap between versions. The four classes sum to the misses."""
    misses = point_in_time_misses(fact.select(key, ts), history, [key], ts)
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    bounds = history.groupBy(key).agg(
        F.min("valid_from").alias("_first"), F.max(F.coalesce(F.col("valid_to"), open_end)).alias("_last")
    )
    m = misses.join(bounds, key, "left")
    never = F.col("_first").isNull()
    after = ~never & (F.col(ts) >= F.col("_last"))
    before = ~never & (F.col(ts) < F.col("_first"))
    return m.agg(
        F.count(F.lit(1)).alias("total_misses"),
        count_where(never).alias("never_in_dim"),
        count_where(after).alias("after_last_version"),
        count_where(before).alias("before_first_version"),
    ).select(
        F.lit(entity).alias("entity"), "total_misses", "never_in_dim", "after_last_version", "before_first_version",
        (F.col("total_misses") - F.col("never_in_dim") - F.col("after_last_version") - F.col("before_first_version")).alias("in_gap"),
    )


def naive_vs_normalized(readings: DataFrame, high: float = 8.0) -> DataFrame:
    """Excursion rate on raw values and on Celsius values: overall (2 places) and per vendor
    (1 place, over readings with a Celsius value)."""
    naive_hit = F.col("temp_value") > F.lit(high)
    overall = readings.agg(
        F.count("temp_c").alias("readings"),
        count_where(naive_hit).alias("_naive"),
        F.count("temp_value").alias("_valued"),
        count_where(F.col("above_band")).alias("_above"),
    ).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("telemetry_vendor"), "readings",
        pct("_naive", "_valued", 2).alias("naive_pct"), pct("_above", "readings", 2).alias("normalized_pct"),
    )
    per_vendor = (
        readings.where(F.col("temp_c").isNotNull())
        .groupBy("telemetry_vendor")
        .agg(F.count(F.lit(1)).alias("readings"), count_where(naive_hit).alias("_naive"), count_where(F.col("above_band")).alias("_above"))
        .select(
            F.lit("vendor").alias("scope"), "telemetry_vendor", "readings",
            pct("_naive", "readings", 1).alias("naive_pct"), pct("_above", "readings", 1).alias("normalized_pct"),
        )
    )
    return overall.unionByName(per_vendor)


def linkage_check(scans: DataFrame) -> DataFrame:
    """DISPATCH scans, and how many have an earlier RECEIVE of the same pallet at the same
    warehouse. Several RECEIVE scans still count a DISPATCH once; equal times do not count."""
    keys = ["warehouse_code", "pallet_id"]
    dispatch = scans.where(F.col("event_type") == "DISPATCH").select(*keys, "event_ts_local")
    receive = scans.where(F.col("event_type") == "RECEIVE").select(*keys, "event_ts_local")
    flagged = has_prior_event(dispatch, receive, keys, "event_ts_local")
    return flagged.agg(
        F.count(F.lit(1)).alias("dispatch_events"), count_where(F.col("has_prior")).alias("dispatch_with_prior_receive")
    )


def deleted_orders(order_cdc: DataFrame) -> DataFrame:
    """Orders whose highest-sequence record is a delete, with their last live image.

    One aggregate per order: the winning record, the highest-sequence live record and the
    number of live versions, so the log is shuffled once.
    """
    live = F.col("__op").isNull() | (F.col("__op") != "D")
    image = F.struct("__op", "extract_date", "order_status", "source_system", "order_value_gross")
    per_order = order_cdc.groupBy("order_number").agg(
        F.max("__seq").alias("_top_seq"),
        F.max_by(image, F.col("__seq")).alias("_top"),
        F.max_by(F.when(live, image), F.when(live, F.col("__seq"))).alias("_live"),
        F.count_distinct(F.when(live, F.col("__seq"))).alias("versions"),
    )
    return per_order.where(F.col("_top.__op") == "D").select(
        "order_number",
        F.col("_top_seq").alias("deleted_seq"),
        F.col("_top.extract_date").alias("deleted_extract_date"),
        F.col("_live.order_status").alias("last_status"),
        F.col("_live.source_system").alias("source_system"),
        F.col("_live.order_value_gross").alias("order_value_gross"),
        "versions",
    )


# ---- landed folders: listing, per-file counts and unreadable parts ---------------------------

def _footer_readable(paths):
    """For each path, whether its Parquet footer opens (runs inside executor tasks)."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    out = []
    for p in paths:
        try:
            fs, rel = pafs.FileSystem.from_uri(p)
            with fs.open_input_file(rel) as f:
                pq.ParquetFile(f).metadata
            out.append(True)
        except Exception:
            out.append(False)
    return out


def _footers(suspects: DataFrame) -> DataFrame:
    """``path`` and ``readable`` for files whose footers are opened inside tasks."""
    import pandas as pd

    def check(batches):
        for b in batches:
            yield pd.DataFrame({"path": b["path"], "readable": _footer_readable(list(b["path"]))})

    return suspects.select("path").mapInPandas(check, "path string, readable boolean")


def unreadable_partitions(spark: SparkSession, feed: str, path: str, rows: DataFrame, partition_col: str) -> DataFrame:
    """(feed, partition) of each file of a raw table that cannot be read; the partition is NULL unless the path names it.

    ``rows`` is a scan of the table that passes over damaged files. Only files without rows in it are opened.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path).select("path")
    read = rows.select(F.col("_metadata.file_path").alias("path")).distinct()
    damaged = _footers(listing.join(read, "path", "left_anti")).where(~F.col("readable"))
    return damaged.select(F.lit(feed).alias("feed"), F.nullif(F.regexp_extract("path", f"{partition_col}=[^/]+", 0), F.lit("")).alias("partition"))


def landed_file_audit(spark: SparkSession, folder: str, partition_col: str) -> DataFrame:
    """One row per data file of a landed feed: partition, path, bytes, rows, readable.

    The listing reads only paths and lengths. Rows are counted per file from a scan that skips
    corrupt files; a listed file with no counted rows is either a valid empty file or an
    unreadable one, and only those suspects have their footers opened, inside tasks.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "false")
        .load(folder).select(F.col("path"), F.col("length").alias("bytes"), F.col(partition_col))
    )
    counted = (
        spark.read.option("ignoreCorruptFiles", "true").parquet(folder)
        .select(F.col("_metadata.file_path").alias("path"))
        .groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    )
    files = listing.join(counted, "path", "left")
    readable = _footers(files.where(F.col("rows").isNull()))
    return files.join(readable, "path", "left").select(
        partition_col, "path", "bytes", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("readable", F.lit(True)).alias("readable"),
    )


def landed_partition_check(spark: SparkSession, feed: str, folder: str, partition_col: str, manifest: DataFrame) -> DataFrame:
    """Reconcile one landed feed folder with the manifest, finding unreadable parts too."""
    audit = landed_file_audit(spark, folder, partition_col)
    label = F.concat(F.lit(f"{partition_col}="), F.date_format(F.col(partition_col), "yyyy-MM-dd"))
    per_part = audit.groupBy(label.alias("partition")).agg(
        F.sum("rows").cast("bigint").alias("actual_rows"), count_where(~F.col("readable")).alias("_bad_files")
    )
    landed = per_part.where(F.col("actual_rows") > 0).select(F.lit(feed).alias("feed"), "partition", "actual_rows")
    bad = per_part.where(F.col("_bad_files") > 0).select(F.lit(feed).alias("feed"), "partition")
    return partition_check(landed, manifest.where(F.col("feed") == feed), bad)
