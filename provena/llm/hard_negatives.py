"""Mine hard negatives: rows of another label that are nearly, but not quite, as close to an anchor as its positives.

Rows lie in an inverted multi-index. Each half of the vectors has its own small codebook, and a cell holds the rows with one
entry of each. For an anchor, an entry bounds the half-score of all its rows: the entry's own score plus the anchor's length
times the entry's radius. A heap yields cells by the sum of their two bounds, highest first, so the search can stop as soon
as the next bound shows that no later cell can change the answer, and it skips cells whose lowest score lies above all
windows. The results are exact; the codebooks only decide how early a search ends.

Rows are dealt out to shards of bounded size and every anchor visits each shard. Anchors arrive in a sorted stream behind
the rows of a shard, so a task holds one shard and a batch of anchors, however many there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provena.llm.scratch import stored

SCALE = 256
ROWS_PER_SHARD = 1 << 16
CODES = 16
SAMPLED_ROWS = 4096
EXACT_PRODUCTS = 2**53


def complete_rows(rows: DataFrame, id_col: str, vector_col: str, label: Column, is_anchor: Column) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``anchor`` of complete rows, one for each id."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    found = rows.where(F.col(id_col).isNotNull() & label.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(label.cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"),
    )
    return found.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")


def codebook(half: np.ndarray) -> np.ndarray:
    """A few centres of one half of the vectors, by k-means."""
    centres = half[np.random.default_rng(5).permutation(len(half))[:CODES]]
    for _ in range(8):
        nearest = _nearest(half, centres)
        centres = np.stack([half[nearest == k].mean(axis=0) if (nearest == k).any() else centre for k, centre in enumerate(centres)])
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector, in whole steps of 1/256; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        rows[k, : len(vector)] = vector
    return np.floor(rows * SCALE)


class Shard:
    """The rows of one shard by cell, with each entry's radius."""

    def __init__(self, rows: pd.DataFrame, books: tuple[np.ndarray, np.ndarray]):
        rows = rows.sort_values("id", kind="stable")
        self.split, self.width = books[0].shape[1], books[0].shape[1] + books[1].shape[1]
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _padded(rows["vector"], self.width)
        self.books, codes, self.radii = books, [], []
        for half, book in zip(self._halves(self.vectors), books):
            code = _nearest(half, book)
            away = np.linalg.norm(half - book[code], axis=1)
            self.radii.append(np.array([away[code == k].max(initial=0) for k in range(len(book))]))
            codes.append(code)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.cells = {int(cell[part[0]]): part for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1) if len(part)}
        self.largest = np.abs(self.vectors).max(initial=0)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.split], vectors[..., self.split :]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
        """The cells with the highest and lowest score that a row in them can have, by descending highest score."""
        bounds = []
        for half, book, radius in zip(self._halves(anchor), self.books, self.radii):
            middle, spread = book @ half, np.linalg.norm(half) * radius
            # Floating-point bounds get a little room, as a bound that is too tight would lose rows.
            room = 1e-9 * (np.abs(book) @ np.abs(half) + spread) + 1e-6
            order = np.argsort(-(middle + spread + room), kind="stable")
            bounds.append((order, (middle + spread + room)[order], (middle - spread - room)[order]))
        (one, high1, low1), (two, high2, low2) = bounds
        queue, columns = [(-(high1[0] + high2[0]), 0, 0)], len(self.books[1])
        while queue:
            high, i, j = heapq.heappop(queue)
            if j + 1 < len(two):
                heapq.heappush(queue, (-(high1[i] + high2[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(queue, (-(high1[i + 1] + high2[0]), i + 1, 0))
            rows = self.cells.get(int(one[i]) * columns + int(two[j]))
            if rows is not None:
                yield -high, low1[i] + low2[j], rows

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Whole inner products, exact also where they exceed what a double holds."""
        if self.largest * np.abs(anchor).max(initial=0) * self.width < EXACT_PRODUCTS:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        return np.array([sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in self.vectors[rows]], object)


def _best(found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The ``most`` highest (score, -id), given those found so far."""
    if len(found) == most:
        better = scores >= found[-1][0]
        scores, ids = scores[better], ids[better]
    if len(scores) > most:
        # Ids ascend, so the first of equal scores have the smallest ids.
        first = np.argsort(-scores, kind="stable")[:most]
        scores, ids = scores[first], ids[first]
    return sorted([*found, *zip(scores.tolist(), (-ids).tolist())], reverse=True)[:most]


def nearest_of_label(shard: Shard, anchor: pd.Series, vector: np.ndarray, most: int) -> Iterator[tuple]:
    """The anchor's best other rows of its own label in a shard: (anchor, label, vector, row, score)."""
    found: list[tuple[int, int]] = []
    for high, _, rows in shard.visit(vector):
        if len(found) == most and high < found[-1][0]:
            break
        rows = rows[(shard.labels[rows] == anchor["label"]) & (shard.ids[rows] != anchor["id"])]
        found = _best(found, shard.scores(rows, vector), shard.ids[rows], most)
    return ((anchor["id"], anchor["label"], anchor["vector"], -row, score) for score, row in found)


def negatives_in_windows(shard: Shard, anchor: pd.Series, vector: np.ndarray, most: int, window: tuple[int, int]) -> Iterator[tuple]:
    """Of each positive's window of scores, the best rows of other labels in a shard: (anchor, positive, its score, row, score)."""
    lowest, highest = window
    goals = [(positive["id"], int(positive["score"]), []) for positive in anchor["positives"]]
    for high, low, rows in shard.visit(vector):
        # A window is settled when it is full of better rows, or lies above all that is left.
        still = [goal for goal in goals if not (100 * high < lowest * goal[1] or len(goal[2]) == most and high < goal[2][-1][0])]
        if not still:
            break
        if all(100 * low > highest * score for _, score, _ in still):
            continue
        rows = rows[shard.labels[rows] != anchor["label"]]
        scores = shard.scores(rows, vector)
        for _, score, found in still:
            inside = (100 * scores >= lowest * score) & (100 * scores <= highest * score)
            found[:] = _best(found, scores[inside], shard.ids[rows[inside]], most)
    return ((anchor["id"], positive, score, -row, negative) for positive, score, found in goals for negative, row in found)


def _search(rows: DataFrame, anchors: DataFrame, shards: int, books, look: Callable[[Shard, pd.Series, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """Let every anchor look through every shard."""
    shared, columns = rows.sparkSession.sparkContext.broadcast(books), [part.split()[0] for part in schema.split(", ")]

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shard, at = [], None, None
        for batch in batches:
            for (number, asks), part in batch.groupby(["shard", "asks"]):
                if not asks:
                    held, shard, at = [*(held if number == at else []), part], None, number
                    continue
                if number != at or not held and shard is None:
                    continue  # no rows in this shard
                if shard is None:
                    shard, held = Shard(pd.concat(held), shared.value), []
                vectors = _padded(part["vector"], shard.width)
                found = [row for k, (_, anchor) in enumerate(part.iterrows()) for row in look(shard, anchor, vectors[k])]
                yield pd.DataFrame(found, columns=columns)

    stream = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "*").unionByName(
        anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "*"), allowMissingColumns=True
    )
    return stream.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInPandas(answer, schema)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", vector_col: str = "embedding", label: Column | None = None,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels inside the positive's window.

    A score is the inner product in whole steps of 1/256. An anchor's positives are its ``positives`` best other rows of the
    same label. Negatives score between ``window`` per cent of the positive's score; the best ``negatives`` of them are
    returned as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Equal
    scores rank by id. ``label`` defaults to the column of that name.

    Rows with a null id or label, a null vector or a null or non-finite component take no part. Shorter vectors count
    as if they ended in zeros. Of several rows with one id the greatest counts. Scores have to fit 64 bits. The codebooks are
    fitted on ``SAMPLED_ROWS`` rows; every row is searched.
    """
    kept = stored(complete_rows(rows, id_col, vector_col, F.col("label") if label is None else label, is_anchor), "complete-rows")
    count, width = kept.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    if not count or not width:
        found = rows.sparkSession.createDataFrame([], result)
    else:
        sample = _padded(kept.orderBy(F.xxhash64("id", F.lit(1))).limit(SAMPLED_ROWS).select("vector").toPandas()["vector"], width)
        books = codebook(sample[:, : width // 2]), codebook(sample[:, width // 2 :])
        shards = -(-count // ROWS_PER_SHARD)
        anchors, kept = kept.where("anchor").drop("anchor"), kept.drop("anchor")
        near = _search(kept, anchors, shards, books, lambda shard, anchor, vector: nearest_of_label(shard, anchor, vector, positives), "anchor long, label string, vector array<double>, id long, score long")
        best = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
        near = near.withColumn("best", best).where(F.col("best") <= positives)
        goals = near.groupBy(F.col("anchor").alias("id")).agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.collect_list(F.struct("id", "score")).alias("positives")
        )
        found = _search(kept, stored(goals, "positives"), shards, books, lambda shard, anchor, vector: negatives_in_windows(shard, anchor, vector, negatives, window), result)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
