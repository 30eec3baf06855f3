"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A table key normally needs its own run of minhashes. Here two small collections of half-keys, ``ROWS`` minhashes
each, are computed, and every pair of a half-key from the first and one from the second is a table: with 12 half-keys
a collection, 144 tables from 96 minhashes instead of 1,152. The collections are as large as the asked similarity
needs: two documents exactly at it share no table with a probability of at most ``MISSED``.

A half-key that no other document has cannot complete a shared table, so only documents that share
one from each collection go on. Each first meets its most typical neighbour; documents that then are in
different groups but still share a table are compared with each other, unless their minhashes agree too rarely or the
shingles that nobody else has already rule the pair out. No group is ever expanded into all its pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from provena.llm.scratch import components, stored

MISSED = 3e-4
ROWS = 4
SHINGLE_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def half_count(percent: int) -> int:
    """Half-keys a collection needs so that documents of this similarity miss all tables as rarely as ``MISSED`` says."""
    agree = (percent / 100) ** ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISSED / 2) / math.log1p(-agree))


def multipliers(halves: int) -> np.ndarray:
    """One odd factor for each minhash of two collections."""
    return np.random.default_rng(11).integers(1, 1 << 63, 2 * halves * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text of one to
    four words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        rolled = rolled * STEP + hashes[k : len(words) - span + 1 + k]
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled * MIX)


def half_keys(shingles: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document's half-keys, those of the first collection and then as many of the second, and a
    sketch of one byte of every minhash."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[start : start + 4096, None] * factors).min(axis=0), out=lowest)
    keys = np.arange(len(factors) // ROWS, dtype=np.uint64)
    for row in lowest.reshape(-1, ROWS).T:
        keys = (keys ^ (row >> np.uint64(7))) * STEP
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64), sketch((lowest >> np.uint64(20)).astype(np.uint8))


def sketch(marks: np.ndarray) -> np.ndarray:
    """The bytes by bit: first all lowest bits, 64 to a number, then all second ones and so on."""
    bits = np.zeros((8, -(-len(marks) // 64) * 64), np.uint8)
    bits[:, : len(marks)] = marks >> np.arange(8, dtype=np.uint8)[:, None] & 1
    return np.packbits(bits).view(np.int64)


SIGNATURE = StructType().add("n_shingles", LongType()).add("same", StringType()).add("halves", ArrayType(LongType())).add("sketch", ArrayType(LongType()))


def _signature(text_col: str, halves: int) -> Column:
    factors = multipliers(halves)

    @F.pandas_udf(SIGNATURE)
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            keys = half_keys(shingles, factors) if len(shingles) else ([], [])
            rows.append((len(shingles), xxhash.xxh3_128_hexdigest(shingles.tobytes()), *keys))
        return pd.DataFrame(rows, columns=["n_shingles", "same", "halves", "sketch"])

    return signature(text_col)


@F.pandas_udf(ArrayType(LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_set(text).view(np.int64))


@F.pandas_udf(LongType())
def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)], dtype="int64")


def _similar(common: Column, size: Column, other_size: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other_size - common)


def _differing(hashes: int) -> Column:
    """In how many bytes the sketches of ``a`` and ``b`` differ. Each number is named once, which keeps the join's generated code short."""
    words = math.ceil(hashes / 64)
    unlike = [[F.get("a.sketch", F.lit(bit * words + k)).bitwiseXOR(F.get("b.sketch", F.lit(bit * words + k))) for bit in range(8)] for k in range(words)]
    return reduce(Column.__add__, [F.bit_count(reduce(Column.bitwiseOR, bits)) for bits in unlike])


def _likely(percent: int) -> Column:
    """The sketches of ``a`` and ``b`` agree in about as many minhashes as similar texts do: a true pair fails
    this once in about 70,000 cases."""
    hashes, share = 2 * half_count(percent) * ROWS, percent / 100
    differing = _differing(hashes)
    return hashes - differing >= int(hashes * share - 4.2 * (hashes * share * (1 - share)) ** 0.5)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(_similar(_shared("left", "right"), F.size("left"), F.size("right"), percent)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked if their shingle sets' Jaccard similarity is at least ``percent`` / 100.
    Returns for each row ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, the document's own included) and ``kept`` (it is that document). Texts without words are linked with
    nothing. Rows with the same id count as one document; rows without an id are kept, without a component.
    """
    signed = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), _signature(text_col, half_count(percent)).alias("s")).select("id", "s.*"), "signatures"
    )
    # Equal sets are one candidate, however many documents have them.
    classes = signed.where("id is not null and n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("class"), F.first(F.struct("n_shingles", "halves", "sketch")).alias("s")
    )
    classes = stored(classes.select("same", "class", F.col("s.n_shingles").alias("size"), "s.halves", "s.sketch"), "classes")
    links = _class_links(classes.withColumnRenamed("class", "id"), docs, percent, id_col, text_col)
    reached = components(links).withColumnsRenamed({"id": "class", "component": "reached"})
    grouped = signed.join(classes.select("same", "class"), "same", "left").join(reached, "class", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("reached", "class", "id"))
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def _class_links(classes: DataFrame, docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Enough confirmed links (a, b) between documents with different sets to connect all similar ones."""
    count = half_count(percent)
    halves = classes.select("id", "size", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("holders")).where("holders > 1")
    side = lambda test: F.collect_set(F.when(test, F.col("half")))
    useful = halves.join(shared, "half").groupBy("id", "size").agg(
        side(F.col("place") < count).alias("first"), side(F.col("place") >= count).alias("second"), F.sum("holders").alias("typical")
    )
    useful = stored(useful.where("size(first) > 0 and size(second) > 0"), "sharing")
    tables = useful.select("id", "size", "typical", "second", F.explode("first").alias("half")).select(
        "id", "size", "typical", "half", F.explode("second").alias("other")
    ).select("id", "size", "typical", F.xxhash64("half", "other").alias("table"))

    centre = F.struct("typical", (-F.col("id")).alias("minus_id"))
    middle = tables.groupBy("table").agg(F.max(centre).alias("centre"), F.count("*").alias("members")).where("members > 1")
    candidates = stored(tables.join(middle, "table"), "candidates")
    nearest = candidates.where("id <> -centre.minus_id").groupBy(F.col("id").alias("a")).agg((-F.max("centre")["minus_id"]).alias("b"))

    wanted = candidates.select("id").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(wanted, "id", "left_semi")
    sets = stored(texts.select("id", _shingles("text").alias("shingles")), "shingles")
    links = stored(_confirmed(nearest, sets, percent), "near-links")

    grouped = candidates.select("id", "size", "table").join(components(links), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    open_tables = grouped.groupBy("table").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    waiting = stored(grouped.join(open_tables, "table", "left_semi"), "open-tables")
    # A shingle found in no other waiting document is in no possible partner either.
    ids = waiting.select("id", "component").distinct()
    own = sets.join(ids, "id", "left_semi").select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("last")
    ).where("id = last").groupBy("id").agg(F.count("*").alias("own"))
    member = ids.join(own, "id", "left").join(useful, "id").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).where(
        F.col("common") * 100 >= F.col("size") * percent
    )
    member = member.join(classes.select("id", "sketch"), "id")
    member = stored(member.select("id", "size", "component", "common", "first", "second", "sketch", F.explode("first").alias("half")), "possible")
    a, b = member.alias("a"), member.alias("b")
    most = F.least("a.common", "b.common")
    possible = (
        (F.col("a.half") == F.col("b.half")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
        & _similar(most, F.col("a.size"), F.col("b.size"), percent) & _likely(percent) & F.arrays_overlap("a.second", "b.second")
        & (F.col("a.half") == F.array_min(F.array_intersect("a.first", "b.first")))  # a pair once, not per shared key
    )
    rest = stored(a.join(b, possible).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), "likely-pairs")
    return links.union(_confirmed(rest, sets, percent))
