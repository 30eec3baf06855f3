"""Building the warehouse: landing raw feeds, the landing manifest, and the layered tables.

Layers are catalog databases (``staging``, ``clean``, ``marts``) whose tables are Parquet
folders under one base location. Each table is replaced whole from its upstream layer as
written, so a rerun after a stop rebuilds correct tables and every layer's lineage is cut at
the write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.plans import clean, marts, staging
from provena.sources.feeds import read_table, scan_excluding
from provena.sources.schemas import EVENT_FEEDS, PARTITION_COLUMNS
from provena.sources.sinks import write_partitioned

# Physical partitioning of the larger tables: the date their metrics filter on, so date-range
# queries prune whole folders.
TABLE_PARTITIONS = {
    ("marts", "fact_sales"): "business_date",
    ("marts", "fact_wms_scan_event"): "event_date",
}


# ---- landing -------------------------------------------------------------------------------

def land_feeds(spark: SparkSession, root: str, landing_dir: str, feeds: Iterable[str] = PARTITION_COLUMNS) -> dict[str, str]:
    """Land raw tables as date-partitioned zstd Parquet, one folder per feed and one
    directory per partition value. Every row lands once, repeats included; a rerun replaces
    the folder rather than appending to it. Returns the folder of each feed."""
    out = {}
    for feed in feeds:
        path = f"{landing_dir.rstrip('/')}/{feed}"
        write_partitioned(read_table(spark, root, feed), path, PARTITION_COLUMNS[feed])
        out[feed] = path
    return out


def landed_partition_counts(spark: SparkSession, landed: Mapping[str, str]) -> DataFrame:
    """Rows per feed and partition value, read back from the landed folders."""
    out = None
    for feed, path in landed.items():
        col = PARTITION_COLUMNS[feed]
        part = spark.read.parquet(path).groupBy(F.col(col).alias("partition_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(feed).alias("feed"), "partition_value", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def build_manifest(spark: SparkSession, landed: Mapping[str, str]) -> DataFrame:
    """Expected-partitions manifest of landed event feeds: files, rows and bytes per partition.

    Rows are counted per data file from the scan's file metadata, then summed per partition
    directory, so the listing and the counts come from one distributed job per feed.
    """
    names = {table: feed for feed, table in EVENT_FEEDS.items()}
    out = None
    for table, path in landed.items():
        col = PARTITION_COLUMNS[table]
        per_file = (
            spark.read.parquet(path)
            .select(col, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
            .groupBy(col, "_file")
            .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
        )
        part = per_file.groupBy(col).agg(
            F.count(F.lit(1)).cast("int").alias("file_count"),
            F.sum("_rows").cast("bigint").alias("row_count"),
            F.sum("_size").cast("bigint").alias("bytes"),
        ).select(
            F.lit(names.get(table, table)).alias("feed"),
            F.concat(F.lit(f"{col}="), F.date_format(col, "yyyy-MM-dd")).alias("partition"),
            "file_count", "row_count", "bytes",
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---- layered build ---------------------------------------------------------------------------

def write_table(spark: SparkSession, df: DataFrame, base: str, layer: str, name: str) -> DataFrame:
    """Replace a layer's table under ``base`` with the rows of ``df`` and read it back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    path = f"{base.rstrip('/')}/{layer}/{name}"
    part = TABLE_PARTITIONS.get((layer, name))
    if part:
        df = df.hint("rebalance", part)
    writer = (
        df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
        .option("compression", "zstd").option("path", path)
    )
    if part:
        writer = writer.partitionBy(part)
    writer.saveAsTable(f"`{layer}`.`{name}`")
    return spark.read.schema(df.schema).parquet(path)


def build_warehouse(spark: SparkSession, root: str, base: str, unreadable_files: Iterable[str] = ()) -> DataFrame:
    """Build staging, then clean, then marts from the raw tables under ``root``.

    ``unreadable_files`` names landing files to skip; they are pruned at the scan and reported in the log. Returns one row
    per written table with its row count, counted from the written table.
    """
    skipped = list(unreadable_files)
    raw = lambda name: scan_excluding(read_table(spark, root, name), skipped)
    written: list[tuple[str, str]] = []

    def put(layer: str, name: str, df: DataFrame) -> DataFrame:
        write_table(spark, df, base, layer, name)
        written.append((layer, name))
        return spark.table(f"`{layer}`.`{name}`")

    pos = put("staging", "pos_transactions", staging.stage_pos_lines(raw("pos_lines")))
    reefer = put("staging", "reefer_telemetry", staging.stage_reefer_readings(raw("reefer_readings")))
    scans = put("staging", "wms_scan_events", staging.stage_wms_scans(raw("wms_scans")))

    outlets = put("clean", "dim_outlet", clean.outlet_history(raw("outlet_cdc")))
    products = put("clean", "dim_product", clean.product_history(raw("product_cdc")))
    put("clean", "orders_current", clean.orders_current(raw("order_cdc")))

    put("marts", "dim_date", marts.date_dimension(raw("fiscal_calendar")))
    warehouses = put("marts", "dim_warehouse", marts.warehouse_dimension(raw("warehouse_master")))
    put("marts", "dim_carrier", marts.carrier_dimension(raw("carrier_master")))
    put("marts", "fact_sales", marts.fact_sales(pos, outlets, products))
    put("marts", "fact_cold_chain_reading", marts.fact_cold_chain_readings(reefer, warehouses))
    put("marts", "fact_wms_scan_event", marts.fact_warehouse_scans(scans, warehouses))

    counts = None
    for layer, name in written:
        row = spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
