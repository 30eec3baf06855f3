"""Writing layers, landed feeds and partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "overwrite", compression: str = "zstd") -> None:
    """Write zstd Parquet with one directory per value of ``by``. Overwrite replaces the whole
    folder whatever the session's partition overwrite mode.

    Rows are rebalanced on the partition value first, so each task writes few directories; with
    adaptive execution a value holding a large share of the rows is split across several tasks
    (and files) instead of landing on one.
    """
    (
        df.hint("rebalance", by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("compression", compression)
        .partitionBy(by)
        .parquet(path)
    )
