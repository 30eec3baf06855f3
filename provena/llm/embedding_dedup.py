"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors lexicographically by concatenated random hashes, so that similar vectors
tend to stand close together, and compares every vector with its neighbours in a bounded window.
Verified pairs of all passes are united into components. The more rows a label has, the more hashes two vectors
must share to stand in one window, so the number of passes follows from the largest label. Equal vectors take
part in the passes once.

Inside a component every link is then counted, also those that no window saw. Members within half the
threshold angle of the component's centre are all linked with each other and need no comparison, so a
large group of near copies costs one look per member; only the members further out are compared with the
rest, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from provena.llm.scratch import components, stored
from provena.llm.vectors import by_id, matrix, unit

HASHES = 4
MOST_AXES = 128
BLOCK = 512


def passes_needed(rows: int, axes: int, threshold: float, window: int, recall: float) -> int:
    """Passes after which two vectors exactly at the threshold have met in a window with probability ``recall``.

    ``rows`` is the size of their label, whose other vectors are taken to point in all directions alike.
    """
    if axes < 2:
        return 1  # all vectors on one side are parallel, so neighbours link them
    draw = np.random.default_rng(3)
    one, noise = draw.standard_normal((2, 20_000, axes))
    other = threshold * one + math.sqrt(max(0.0, 1 - threshold**2)) * noise
    axis = np.abs(one).argmax(axis=1)
    each = np.arange(len(one))
    share = ((axis == np.abs(other).argmax(axis=1)) & (one[each, axis] * other[each, axis] > 0)).mean()
    # One hash at least has to be shared: a task can end inside a label, at another place in each pass.
    hashes, group = 1, rows / (2 * axes)
    while group > window and hashes < HASHES:
        hashes, group = hashes + 1, group / (2 * axes)
    reach = min(1.0, window / group)
    met = max(share, 1 / len(one)) ** hashes * reach * (2 - reach)
    return 1 if met >= recall else math.ceil(math.log(1 - recall) / math.log1p(-met))


def _sort_keys(rows: np.ndarray, turn: int) -> np.ndarray:
    """``HASHES`` concatenated hashes per vector: each is the axis nearest to the randomly turned vector."""
    size = rows.shape[1]
    key = np.zeros(len(rows), np.int64)
    for k in range(HASHES):
        turned = rows @ np.random.default_rng([turn, k, size]).standard_normal((size, min(size, MOST_AXES)))
        axis = np.abs(turned).argmax(axis=1)
        key = key << 8 | axis << 1 | (turned[np.arange(len(rows)), axis] > 0)
    return key


def _window_links(vectors: DataFrame, turn: int, threshold: float, window: int) -> DataFrame:
    """Links (a, b) that connect whatever one pass finds similar: at most one row per vector and block."""

    @F.pandas_udf(LongType())
    def sort_key(column: pd.Series) -> pd.Series:
        keys = pd.Series(0, column.index, "int64")
        for _, same_size in column.groupby(column.map(len)):
            keys[same_size.index] = _sort_keys(unit(matrix(same_size)), turn)
        return keys

    def links(part: pd.DataFrame) -> pd.DataFrame:
        ids, found = part["id"].to_numpy(), []
        for start in range(0, max(1, len(part) - window), BLOCK):
            block = part.iloc[start : start + BLOCK + window]
            rows = unit(matrix(block["vector"]))
            near = (rows @ rows.T >= threshold) & (block["label"].to_numpy()[:, None] == block["label"].to_numpy())
            lowest, before = np.arange(len(block)), None
            while before is None or (lowest != before).any():
                before, lowest = lowest, np.where(near, lowest, len(block)).min(axis=1, initial=len(block))
                lowest = np.minimum(lowest, before)
            moved = np.flatnonzero(lowest != np.arange(len(block)))
            found.append(pd.DataFrame({"a": ids[start + moved], "b": ids[start + lowest[moved]]}))
        return pd.concat(found)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch])
            for _, same_size in rows.groupby(rows["vector"].map(len)):
                yield links(same_size)
            tail = rows.iloc[-window:]

    # The last sort column splits any number of equal keys over several tasks.
    order = ["label", "key", "tie"]
    keyed = vectors.select("id", "label", "vector", sort_key("vector").alias("key"), F.xxhash64("id").alias("tie"))
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "vector").mapInPandas(neighbours, "a long, b long")


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links`` of component members (id, component, vector), all pairs of a component counted."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def scaled(column: pd.Series) -> pd.Series:
        return column.map(lambda row: unit(np.asarray(row, float)[None])[0])

    members = stored(members.select("id", "component", scaled("vector").alias("unit")), "members")
    axes = members.select("component", F.posexplode("unit").alias("axis", "value")).groupBy("component", "axis").agg(F.avg("value").alias("value"))
    centres = axes.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias("centre"))
    centres = stored(centres, "centres")  # a join of two plain tables lets Spark split a very large component
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    cosine = product("unit", "centre") / F.sqrt(product("centre", "centre"))
    near = F.coalesce(cosine > math.cos(math.acos(threshold) / 2) + 1e-9, F.lit(False))
    placed = stored(members.join(centres, "component").select("id", "component", "unit", near.alias("near")), "placed")
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"), F.count_if("near").alias("n_near"))
    inner = placed.where("near").join(sizes, "component").select("id", (F.col("n_near") - 1).alias("n"))

    spread = placed.join(sizes.where("n_near < size"), "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    )
    blocks = lambda rows, name: rows.groupBy("component", "block").agg(F.collect_list(F.struct("id", "near", "unit")).alias(name)).drop("block")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for outer, others in zip(batch["outer"], batch["others"]):
                left, right = pd.DataFrame(list(outer)), pd.DataFrame(list(others))
                linked = matrix(left["unit"]) @ matrix(right["unit"]).T >= threshold
                linked &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
                yield pd.DataFrame({"id": left["id"], "n": linked.sum(axis=1)})
                yield pd.DataFrame({"id": right["id"], "n": linked.sum(axis=0)})[right["near"].astype(bool)]

    compared = blocks(spread.where("not near"), "outer").join(blocks(spread, "others"), "component").select("outer", "others")
    return inner.union(compared.mapInPandas(compare, "id long, n long")).groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, window: int = 128,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Group vectors of equal label whose cosine similarity is at least ``threshold``.

    ``recall`` is the probability that two vectors exactly at the threshold are compared; more similar ones are more surely.

    Returns for each row ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the row has that id). Vectors that are null, all zero or hold
    null or non-finite components, and rows without a label, are linked with nothing. Rows with the same id
    are one vector; rows without an id are kept, without a component.
    """
    labelled = vectors.where(F.col(label_col).isNotNull())
    usable = stored(by_id(labelled, id_col, vector_col, F.xxhash64(F.col(label_col)).alias("label")), "vectors")
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id")).select("id", "label", "vector"), "distinct-vectors")
    first = distinct.select("label", "vector", F.col("id").alias("b"))
    links = stored(usable.join(first, ["label", "vector"]).where("id <> b").select(F.col("id").alias("a"), "b"), "copies")
    labels = distinct.groupBy("label").agg(F.count("*").alias("rows"), F.collect_set(F.least(F.size("vector"), F.lit(MOST_AXES))).alias("axes"))
    largest = labels.select("rows", F.explode("axes").alias("axes")).groupBy("axes").agg(F.max("rows").alias("rows")).collect()
    for turn in range(max((passes_needed(x["rows"], x["axes"], threshold, window, recall) for x in largest), default=0)):
        links = links.union(stored(_window_links(distinct, turn, threshold, window), "window-links"))
    reached = components(links)
    reached = reached.union(reached.select(F.col("component").alias("id"), "component").distinct())
    counts = _link_counts(reached.join(usable, "id"), threshold)
    grouped = vectors.select(F.col(id_col).cast("long").alias("id")).join(reached, "id", "left").join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return grouped.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
