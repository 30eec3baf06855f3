"""Reading raw tables and landed feeds.

A raw table is Parquet at ``<root>/<name>.parquet`` (one file or a folder of parts). Landed
feeds are folders of date directories (``<col>=YYYY-MM-DD``) whose files may differ in layout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provena.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, skip_damaged: bool = False) -> DataFrame:
    """Read one raw table by name, aligned by name to its declared schema when it has one.

    Columns the declared schema lacks are kept as they are; declared columns missing from the
    files read as NULL, so a table that gained or lost columns still reads whole. A part that cannot be read fails the
    scan, unless ``skip_damaged`` passes over it; that is for checks that look for such parts.
    """
    path = table_path(root, name)
    schema = RAW_SCHEMAS.get(name)
    try:
        # The columns of all parts, not of one; the footers of damaged parts are passed over, their rows are not.
        found = spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "true").parquet(path).schema
    except Py4JJavaError:
        if schema is None:
            raise
        found = schema  # damage that stops even the search for columns, such as a failed checksum
    df = spark.read.schema(found).option("ignoreCorruptFiles", str(skip_damaged).lower()).parquet(path)
    if schema is None:
        return df
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    declared = set(schema.names)
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if c not in declared])


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType, merge_schema: bool = False) -> DataFrame:
    """Read every part of a landed feed; the directory date is exposed as its column.

    With the feed's superset schema, parts of different layouts align by name (absent columns
    are NULL) and only the footers needed are opened. ``merge_schema`` discovers columns instead.
    """
    reader = spark.read.option("basePath", root)
    if merge_schema:
        return reader.option("mergeSchema", "true").parquet(root)
    return reader.schema(schema).parquet(root)


def with_lineage(df: DataFrame, name: str = "source_path") -> DataFrame:
    """Add each row's file path. Take it at the scan, before any join or union."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def scan_excluding(df: DataFrame, bad_files: Iterable[str]) -> DataFrame:
    """Skip named unreadable files of a file-based scan without opening them, and report them in the log.

    The filter on the file-name metadata column prunes those files at planning time; any other
    unreadable file still fails the read. ``bad_files`` are file names or full paths.
    """
    bad = [str(b) for b in bad_files]
    if not bad:
        return df
    log.warning("skipping unreadable landing files: %s", ", ".join(bad))
    names = [b.rsplit("/", 1)[-1] for b in bad]
    return df.where(~F.col("_metadata.file_name").isin(*names))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; typed by ``schema`` when given, else by inference."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
