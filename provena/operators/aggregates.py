"""Aggregates the metrics need beyond plain sums and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provena.functions.exact import round_half_away


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true; NULL counts as not true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


# Cells each group's value range is split into per refining pass, and the widest range of
# whole numbers that is resolved directly by counting its distinct values. Both bound the rows
# one window partition holds, whatever the size of a group.
MEDIAN_CELLS = 1 << 16
MEDIAN_PICK_SPAN = 1 << 20


def group_median(
    df: DataFrame, keys: list[str], value: str | Column, out: str = "median",
    cells: int = MEDIAN_CELLS, pick_span: int = MEDIAN_PICK_SPAN,
) -> DataFrame:
    """Exact median of a whole-number column per group: one row per group with a non-NULL value.

    The answer is that of ``percentile(value, 0.5)``: with the group's n values ranked 0 to
    n - 1, the value at rank (n - 1) / 2, or the mean of ranks (n - 1) div 2 and n div 2 when n
    is even. A single aggregation buffer would hold every distinct value of a group in one task,
    so a hot group is instead narrowed in passes that all aggregate map-side:

    1. per group, the count, minimum and maximum (one scalar, the widest range among groups of
       more than ``pick_span`` rows, reaches the driver and fixes the number of passes);
    2. each pass splits every wanted rank's current range into at most ``cells`` equal cells,
       counts rows per cell, and keeps the cell holding the rank and the rows below it;
    3. when each range spans at most ``pick_span`` whole numbers or its group has at most that
       many rows, the rows in it are counted per distinct value and the rank is read from their
       running total.

    A window partition holds at most ``cells`` or ``pick_span`` rows per group, never the
    group's rows. Values must span less than 2**63 within a group.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*keys, v.cast("long").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    large = stats.where(F.col("_n") > pick_span)
    widest = large.agg(F.max(F.col("_hi") - F.col("_lo") + 1)).first()[0] or 0
    passes = 0
    while widest > pick_span:
        widest = -(-widest // cells)
        passes += 1

    ranks = F.array_distinct(F.array(F.expr("(_n - 1) div 2"), F.expr("_n div 2")))
    state = stats.select(
        *keys, F.explode(ranks).alias("_k"), "_lo", (F.col("_hi") - F.col("_lo") + 1).alias("_w"),
        F.lit(0).cast("long").alias("_below"),
    )
    target = Window.partitionBy(*keys, "_k")

    def in_range() -> DataFrame:
        # NULL is a group of its own, so the keys match null-safely.
        aliases = [f"_key{i}" for i in range(len(keys))]
        targets = state.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], "_k", "_lo", "_w", "_below")
        same_group = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
        return vals.join(targets, same_group).drop(*aliases).where(
            (F.col("_v") >= F.col("_lo")) & (F.col("_v") < F.col("_lo") + F.col("_w"))
        )

    def holding_rank(counted: DataFrame, order: str) -> DataFrame:
        upto = counted.withColumn("_upto", F.sum("_c").over(target.orderBy(order)))
        rank = F.col("_k") - F.col("_below")
        return upto.where((F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto")))

    for _ in range(passes):
        cell_width = F.expr(f"(_w + {cells - 1}) div {cells}")
        binned = in_range().withColumn("_cw", cell_width).withColumn("_cell", F.expr("(_v - _lo) div _cw"))
        counted = binned.groupBy(*keys, "_k", "_lo", "_below", "_cw", "_cell").agg(F.count(F.lit(1)).alias("_c"))
        chosen = holding_rank(counted, "_cell")
        state = chosen.select(
            *keys, "_k", (F.col("_lo") + F.col("_cell") * F.col("_cw")).alias("_lo"), F.col("_cw").alias("_w"),
            (F.col("_below") + F.col("_upto") - F.col("_c")).alias("_below"),
        )

    counted = in_range().groupBy(*keys, "_k", "_below", "_v").agg(F.count(F.lit(1)).alias("_c"))
    picked = holding_rank(counted, "_v")
    half = F.lit(0.5)
    return picked.groupBy(*keys).agg(
        (F.min("_v").cast("double") * half + F.max("_v").cast("double") * half).alias(out)
    )


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows with both sides set; NULL for fewer than two or a constant side."""
    x, y = _col(x), _col(y)
    paired = x.isNotNull() & y.isNotNull()
    cov = F.covar_pop(x, y)
    den = F.stddev_pop(F.when(paired, x)) * F.stddev_pop(F.when(paired, y))
    return F.when(F.count(F.when(paired, 1)) >= 2, F.try_divide(cov, F.nullif(den, F.lit(0.0))))


def top_values(df: DataFrame, value: str, k: int = 10, count_name: str = "lines") -> DataFrame:
    """The ``k`` most frequent values; ties by value ascending with NULL last."""
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias(count_name))
    return counted.orderBy(F.col(count_name).desc(), F.col(value).asc_nulls_last()).limit(k)




def ordered_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sort a small result for presentation: ascending on ``cols`` (default: all), NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in (cols or df.columns)])


__all__ = ["count_where", "group_median", "ordered_report", "safe_corr", "top_values", "round_half_away"]
