"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's graph is a few flat arrays: for every layer
the rows in it and a table of their neighbours. Nodes join in random order and are linked to diverse
near nodes among those already there, so early nodes keep the long links that a search needs. Blocks of
queries walk every shard's graph, and the shards' nearest are merged.

A graph holds each distinct vector once: copies would fill the neighbour lists and a walk's places. Their ids
wait in a table beside the graphs and join the results when these are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provena.llm.scratch import stored
from provena.llm.vectors import by_id, matrix

LINKS = 24
CANDIDATES = 64
LAYER_RATIO = 16
TOP_LAYER = 64


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def _diverse(rows: np.ndarray, nodes: np.ndarray, near: np.ndarray, gap: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` of each node's candidates (sorted by ``gap``): first those that are nearer to the
    node than to any chosen one, then the nearest others. Unused places hold -1."""
    chosen = np.full((len(nodes), links), -1, np.int32)
    for start in range(0, len(nodes), 256):
        part = slice(start, start + 256)
        points = rows[near[part]]
        square = (points * points).sum(-1)
        between = square[:, :, None] + square[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        valid = np.isfinite(gap[part])
        keep = np.zeros(valid.shape, bool)
        for k in range(keep.shape[1]):
            blocked = (keep & (between[:, k] < gap[part][:, k : k + 1])).any(axis=1)
            keep[:, k] = valid[:, k] & ~blocked & (keep.sum(axis=1) < links)
        order = np.argsort(np.where(keep, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :links]
        picked = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(near[part], order, 1), -1)
        chosen[part, : picked.shape[1]] = picked
    return chosen


def build_layer(rows: np.ndarray, links: int = LINKS) -> np.ndarray:
    """Neighbour table of one layer; rows join in order, in batches that double the layer."""
    count, edges = len(rows), []
    start = 0
    while start < count:
        end = min(count, max(2 * start, CANDIDATES))
        for low in range(start, end, 1024):
            new = np.arange(low, min(end, low + 1024))
            gap = _distances(rows[new], rows[:end])
            gap[np.arange(len(new)), new] = np.inf
            width = min(CANDIDATES, end)
            near = np.argpartition(gap, width - 1, axis=1)[:, :width]
            gap = np.take_along_axis(gap, near, 1)
            order = np.argsort(gap, axis=1)
            near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
            picked = _diverse(rows, new, near, gap, links)
            edges.append(np.column_stack([np.repeat(new, picked.shape[1]), picked.reshape(-1)])[picked.reshape(-1) >= 0])
        start = end
    one_way = np.concatenate(edges) if edges else np.empty((0, 2), np.int64)
    both = np.unique(np.concatenate([one_way, one_way[:, ::-1]]), axis=0)
    gap = ((rows[both[:, 0]] - rows[both[:, 1]]) ** 2).sum(1)
    both, gap = both[order := np.lexsort([gap, both[:, 0]])], gap[order]
    place = np.arange(len(both)) - np.searchsorted(both[:, 0], both[:, 0])
    near, apart = np.zeros((count, 3 * links), np.int64), np.full((count, 3 * links), np.inf)
    fits = place < 3 * links
    near[both[fits, 0], place[fits]], apart[both[fits, 0], place[fits]] = both[fits, 1], gap[fits]
    return _diverse(rows, np.arange(count), near, apart, 2 * links)


def build_graph(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the bottom up: the rows in each (a prefix, as rows come in random order) and their neighbours."""
    layers, size = [], len(rows)
    while True:
        layers.append(build_layer(rows[:size]))
        if size <= TOP_LAYER:
            return layers
        size = max(size // LAYER_RATIO, 1)


def search(rows: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the ``width`` nearest rows that the walk finds (-1 where there are fewer), all queries at once."""
    top = np.arange(len(layers[-1]))
    gap = _distances(queries, rows[top])
    order = np.argsort(gap, axis=1)[:, :width]
    beam, gap = top[order], np.take_along_axis(gap, order, 1)
    each = np.arange(len(queries))[:, None]
    for table in layers[-2::-1] or layers:
        if beam.shape[1] < width:
            more = ((0, 0), (0, width - beam.shape[1]))
            beam, gap = np.pad(beam, more, constant_values=-1), np.pad(gap, more, constant_values=np.inf)
        seen = np.zeros((len(queries), len(table) + 1), bool)
        seen[each, beam] = True
        done = beam < 0
        active = np.arange(len(queries))
        while len(active):
            at = np.where(done[active], np.inf, gap[active]).argsort(axis=1)[:, :2]
            open_ = ~np.take_along_axis(done[active], at, 1)
            active, at, open_ = active[open_.any(1)], at[open_.any(1)], open_[open_.any(1)]
            if not len(active):
                break
            done[active[:, None], at] = True
            near = np.where(open_[:, :, None], table[np.take_along_axis(beam[active], at, 1)], -1).reshape(len(active), -1)
            near = np.where(seen[active[:, None], near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[active[:, None], near] = True
            apart = ((rows[near] - queries[active][:, None]) ** 2).sum(-1)
            apart[near < 0] = np.inf
            nodes, gaps = np.hstack([beam[active], near]), np.hstack([gap[active], apart])
            over = np.hstack([done[active], near < 0])
            best = np.argpartition(gaps, width - 1, axis=1)[:, :width]
            beam[active], gap[active], done[active] = (np.take_along_axis(x, best, 1) for x in (nodes, gaps, over))
            done[active] |= ~np.isfinite(gap[active])
    return np.where(np.isfinite(gap), beam, -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 4096, query_block: int = 512, width: int = 160,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance found for each query, the query's own id left out.

    Every usable vector can be found, however many equal ones there are. ``width`` is the number of nodes that a walk keeps: more find more.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (the distance in double precision); ties go to
    the smaller id. Vectors that are null, all zero or hold null or non-finite components take no part, nor do
    rows without an id or queries of another length than the shard's vectors; rows with the same id are one vector.
    """
    # Of equal vectors a query returns the smallest k ids at most, and its own may be among them.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    smallest = by_id(vectors, id_col, vector_col).withColumn("place", place).where(F.col("place") <= k + 1)
    rows = smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    rows = stored(rows.select(F.col("ids")[0].alias("id"), "vector", "ids"), "vectors")
    asked = by_id(queries, id_col, vector_col)
    counts = lambda df, size: df.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.count("*") / size).alias("parts"))
    deal = lambda df, parts: df.withColumn("length", F.size("vector")).join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64("id", F.lit(7)), F.col("parts"))
    )
    shard_counts, block_counts = counts(rows, shard_rows), counts(asked, query_block)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1, random_state=5) if len(shard) > 1 else shard
        points = matrix(shard["vector"])
        scale = np.abs(points).max()
        graph = pickle.dumps((shard["id"].to_numpy(), points, scale, build_graph((points / scale).astype(np.float32))))
        return pd.DataFrame({"length": [shard["length"].iloc[0]], "shard": [shard["part"].iloc[0]], "graph": [graph]})

    graphs = stored(
        deal(rows.select("id", "vector"), shard_counts).groupBy("length", "part").applyInPandas(build, "length int, shard long, graph binary"), "graphs"
    )
    blocks = deal(asked, block_counts).groupBy("length", "part").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for graph, block in zip(batch["graph"], batch["queries"]):
                ids, points, scale, layers = pickle.loads(graph)
                wanted = pd.DataFrame(list(block))
                own, targets = wanted["id"].to_numpy(), matrix(wanted["vector"])
                found = search((points / scale).astype(np.float32), layers, (targets / scale).astype(np.float32), width)
                query, place = np.nonzero(found >= 0)
                row = found[query, place]
                hits = pd.DataFrame({
                    "query_id": own[query], "first": ids[row], "score": np.sqrt(((points[row] - targets[query]) ** 2).sum(1)),
                })
                yield hits.sort_values(["query_id", "score", "first"]).groupby("query_id").head(k + 1)

    # Each block of queries meets each shard once: the stated queries against all rows, in blocks.
    pairs = blocks.join(graphs, "length").repartition("shard", "part").select("graph", "queries")
    hits = pairs.mapInPandas(walk, "query_id long, first long, score double")
    best = lambda found, size, tie: found.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", tie))
    ).where(F.col("rank") <= size)
    # One vector more than asked for, as the query's own may have no copy.
    copies = rows.select(F.col("id").alias("first"), "ids")
    named = best(hits, k + 1, "first").join(copies, "first").select("query_id", "score", F.explode("ids").alias(id_col))
    return best(named.where(F.col("query_id") != F.col(id_col)), k, id_col).select("query_id", "rank", id_col, "score")
