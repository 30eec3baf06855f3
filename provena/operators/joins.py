"""Joins: as-of-time (interval) joins to history, dimension lookups, misses and existence.

No join here forces a broadcast: Spark broadcasts a side only when its measured or estimated
size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides on the
equi-keys, with adaptive execution splitting a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An open-ended version is valid up to this instant.
OPEN_END = "9999-12-31 00:00:00"


def _open_end(valid_to: Column) -> Column:
    return F.coalesce(valid_to, F.lit(OPEN_END).cast("timestamp_ntz"))


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    ts: str,
    attributes: dict[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left-join each fact to the dimension version valid at its time.

    A version matches on equal keys and ``valid_from <= ts < valid_to`` (an open end counts as
    9999-12-31). Versions never overlap, so a fact matches at most one and the row count is
    kept. A fact with no covering version (unknown key, before the first version, after a
    delete, in a deletion gap) gets NULL attributes. ``attributes`` maps dimension columns to
    output names. Planned as an equi-join on the keys with the interval as a residual filter;
    zero-length versions never match.
    """
    d = dim.select(*keys, valid_from, valid_to, *attributes.keys()).where(
        F.col(valid_from) < _open_end(F.col(valid_to))
    )
    d = d.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(src).alias(dst) for src, dst in attributes.items()],
    )
    cond = [fact[k] == d[f"_k_{k}"] for k in keys]
    cond.append(d["_vf"] <= fact[ts])
    cond.append(fact[ts] < _open_end(d["_vt"]))
    joined = fact.join(d, on=_and(cond), how="left")
    return joined.drop(*[f"_k_{k}" for k in keys], "_vf", "_vt")


def point_in_time_merge(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    ts: str,
    attributes: dict[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    slice_days: int = 31,
) -> DataFrame:
    """The rows of :func:`point_in_time_join`, for keys with very long histories.

    The join compares a fact with every version of its key. Here versions and facts form one stream, sorted by time within
    each key and slice of ``slice_days``: a fact takes the last version before it and rechecks that version's end. A version
    that outlasts its slice is carried into each later one, so a busy key spreads over its slices and no fact looks back
    further than its own. Cost is linear in facts, versions and the slices that versions span.
    """
    slice_of = lambda t: F.floor(F.datediff(t, F.lit("1970-01-01").cast("date")) / slice_days)
    known = [F.col(k).isNotNull() for k in keys]
    # An open version has to reach the last fact, not the end of time.
    latest = fact.agg(F.max(slice_of(F.col(ts))).alias("_latest"))
    versions = dim.where(_and([F.col(valid_from) < _open_end(F.col(valid_to)), *known])).crossJoin(F.broadcast(latest))
    first, last = slice_of(F.col(valid_from)), F.least(slice_of(_open_end(F.col(valid_to))), "_latest")
    version = F.struct(F.col(valid_to).alias("_end"), *[F.col(source).alias(name) for source, name in attributes.items()])
    versions = versions.where(first <= last).select(
        *keys, F.explode(F.sequence(first, last)).alias("_slice"), F.col(valid_from).alias("_at"), F.lit(0).alias("_kind"), version.alias("_version")
    )
    facts = fact.select(*keys, slice_of(F.col(ts)).alias("_slice"), F.col(ts).alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("_fact"))
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = versions.unionByName(facts, allowMissingColumns=True).withColumn("_valid", F.last("_version", ignorenulls=True).over(so_far)).where("_kind = 1")
    covers = F.col("_at") < _open_end(F.col("_valid._end"))
    return merged.select("_fact.*", *[F.when(covers, F.col(f"_valid.{name}")).alias(name) for name in attributes.values()])


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def point_in_time_misses(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    ts: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Facts that no version covers: the interval join's condition as an anti join."""
    d = dim.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"))
    cond = [fact[k] == d[f"_k_{k}"] for k in keys]
    cond.append(d["_vf"] <= fact[ts])
    cond.append(fact[ts] < _open_end(d["_vt"]))
    return fact.join(d, on=_and(cond), how="left_anti")


def lookup_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Left equi-join to a dimension keyed by ``keys``, adding ``attributes``."""
    return fact.join(dim.select(*keys, *attributes), on=list(keys), how="left")


def missing_keys(a: DataFrame, b: DataFrame, keys: Sequence[str], b_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` with no equal key in ``b`` (anti join; NULL keys never match)."""
    b_keys = list(b_keys or keys)
    right = b.select(*[F.col(bk).alias(f"_m_{i}") for i, bk in enumerate(b_keys)])
    cond = _and([a[k] == right[f"_m_{i}"] for i, k in enumerate(keys)])
    return a.join(right, on=cond, how="left_anti")


def has_prior_event(
    later: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    ts: str,
    flag: str = "has_prior",
) -> DataFrame:
    """Flag each row of ``later`` that has a row of ``earlier`` with equal keys and a strictly
    earlier time. Never multiplies rows.

    ``earlier`` is first reduced to its least time per key (a partial aggregate before the
    shuffle), so a key holding many rows contributes one row to the join.
    """
    first = earlier.where(F.col(ts).isNotNull()).groupBy(*keys).agg(F.min(ts).alias("_first_ts"))
    first = first.select(*[F.col(k).alias(f"_e_{k}") for k in keys], "_first_ts")
    cond = _and([later[k] == first[f"_e_{k}"] for k in keys])
    joined = later.join(first, on=cond, how="left")
    return joined.withColumn(flag, F.coalesce(F.col("_first_ts") < F.col(ts), F.lit(False))).drop(
        *[f"_e_{k}" for k in keys], "_first_ts"
    )
