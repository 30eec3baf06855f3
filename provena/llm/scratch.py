"""Intermediate tables in the cluster's shared folder, and sums and components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provena.session import new_run_dir

KEYS_PER_BLOCK = 4096


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back, so that later steps neither recompute it
    nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def starts(totals: DataFrame, key: str, amount: str) -> DataFrame:
    """Exclusive running sum of ``amount`` over ascending non-negative whole ``key`` (one row each).

    Keys are summed in blocks of 4,096; only one row per block meets in a single task.
    Returns ``key`` and ``before``.
    """
    blocked = totals.select(F.col(key), F.col(amount).alias("_amount"), F.floor(F.col(key) / KEYS_PER_BLOCK).alias("_block"))
    up_to_here = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocked.groupBy("_block").agg(F.sum("_amount").alias("_sum")).select(
        "_block", (F.sum("_sum").over(up_to_here) - F.col("_sum")).alias("_before")
    )
    within = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return blocked.join(blocks, "_block").select(
        key, (F.col("_before") + F.sum("_amount").over(within) - F.col("_amount")).cast("long").alias("before")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): linked ids with the smallest id that they reach.

    Alternates the large-star and small-star steps: every node points its larger neighbours, then
    its smaller ones, at the smallest id around it, until only stars are left. A step is an
    aggregate and a join on the node, so a node with very many links is a join key that adaptive
    execution can split, never a collected group. Rounds grow with the logarithm of the longest
    chain. Returns ``id`` and ``component``; absent are ids without links
    and those that are the smallest of their component.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    mark = _fingerprint(edges)
    while True:
        edges = stored(_next_edges(edges), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def _next_edges(edges: DataFrame) -> DataFrame:
    """The edges (hi, lo) after a large-star and a small-star step.

    Each step reads its edges once for the smallest neighbours and once to move them: the driver holds the plan of every
    round, with a thread and buffers for each of its shuffles and broadcasts.
    """
    way = lambda node, other: F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
    lowest = edges.select(F.inline(F.array(way("hi", "lo"), way("lo", "hi")))).groupBy("node").agg(F.min("other").alias("low"))
    large = edges.join(lowest, F.col("lo") == F.col("node")).select("hi", F.least("low", "node").alias("lo"))
    lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
    # An edge to the smallest neighbour stays; another one also ties its own lower end to that neighbour.
    ends = F.when(F.col("lo") == F.col("low"), F.array("hi")).otherwise(F.array("hi", "lo"))
    return large.join(lowest, "hi").select(F.explode(ends).alias("hi"), F.col("low").alias("lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when the set of edges is unchanged."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
