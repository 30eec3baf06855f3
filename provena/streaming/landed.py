"""Appending a feed to a table as its files land."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_landed(
    spark: SparkSession, schema: T.StructType, landing_dir: str, conform: Callable[[DataFrame], DataFrame], table_path: str, checkpoint_dir: str,
    files_per_trigger: int, partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stream every file landed since the last run into the table at ``table_path``, stop, and return all its rows.

    The table and the checkpoint belong together: a restart with both goes on after the last finished batch.
    """
    landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    rows = conform(landed)
    query = (
        rows.writeStream.format("parquet").partitionBy(*partition_by)
        .option("path", table_path).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(table_path).select(*rows.columns)
