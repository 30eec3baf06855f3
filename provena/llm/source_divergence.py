"""Audit how far the sources of a language differ in the words they use.

Every (language, source) group gives each common term of the language a smoothed share of its words, in billionths. The
divergence of one group's shares from another's is a sum over all terms, yet a share depends on the term's count only.
So each group keeps one bitset of term numbers for every count that occurs in it. ANDing two groups' bitsets and counting
the bits gives the number of terms with that pair of counts, the joint cells, and each cell is worth one term of the sum
times that number. Terms that a group lacks have no bitset: their cells follow from the other totals by complement.

Bitsets are cut into 64-bit words. Term numbers run by descending count, so a word holds few different counts, and words
without bits are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provena.llm.scratch import stored

BILLION = 1_000_000_000
TERMS_PER_BLOCK = 1 << 14
WORDS_AT_ONCE = 64
TILE = 1024
DOCS_AT_ONCE = 4000
EXACT = "decimal(38,0)"
# Keeps a-z and all bytes of other alphabets, lower-cases A-Z and blanks the rest.
LETTERS = bytes(b if b > 0x7F or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number and the values by number."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ascending order, and how often each occurs."""
    numbers = np.sort(numbers)
    starts = np.flatnonzero(np.r_[numbers[:1] == numbers[:1], numbers[1:] != numbers[:-1]])
    return numbers[starts], np.diff(starts, append=len(numbers))


def count_terms(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """How often and in how many of some documents each group of a language and source has each term."""
    langs, lang_names = _codes(lang)
    sources, source_names = _codes(source)
    text = pa.concat_arrays([text.cast(pa.large_binary())])  # a slice's copy, whose bytes begin with its own first text
    _, ends, letters = text.buffers()
    blanked = letters.to_pybytes().translate(LETTERS) if letters else b""
    words = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(text), ends, pa.py_buffer(blanked)))
    term, terms = _codes(words.flatten())
    doc = pc.list_parent_indices(words).to_numpy()
    group = langs * len(source_names) + sources
    # One number for each group and term; sorted twice, once with a term for each time it occurs and once for each document.
    found, times = _runs(group[doc] * len(terms) + term)
    doc, term = np.divmod(_runs(doc * len(terms) + term)[0], len(terms))
    _, docs = _runs(group[doc] * len(terms) + term)
    group, term = np.divmod(found, len(terms))
    lang, source = np.divmod(group, len(source_names))
    return pa.RecordBatch.from_arrays(
        [
            lang_names.take(pa.array(lang)), source_names.take(pa.array(source)), terms.take(pa.array(term)).cast(pa.string()),
            pa.array(times), pa.array(docs),
        ],
        ["lang", "source", "term", "times", "docs"],
    )


def common_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``times`` it occurs, for terms in at least ``least_docs`` documents of the language,
    with ``all_times`` in the language and ``first``, true in one source of each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                yield count_terms(*batch.slice(start, DOCS_AT_ONCE).columns)

    partial = docs.mapInArrow(count, "lang string, source string, term string, times long, docs long").where("term <> ''")
    # Dealt out by term once, for the sums of each source and those of the language alike.
    counts = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    return counts.select(
        "lang", "source", "term", "times", F.sum("times").over(everywhere).alias("all_times"), F.sum("docs").over(everywhere).alias("docs"),
        (F.min("source").over(everywhere) == F.col("source")).alias("first"),
    ).where(F.col("docs") >= least_docs).drop("docs")


def share(times: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths: ``1 + floor(10^9 * (times + 1) / (words + terms))``."""
    return F.lit(1) + F.call_function("div", (times + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), (words + terms).cast("decimal(20,0)"))


def surplus(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / q)``: what a term with share p adds to the divergence from shares q."""
    return F.call_function("div", (p - q) * (p - q), q)


def joint_cells(source: np.ndarray, p: np.ndarray, p0: np.ndarray, bits: np.ndarray) -> dict[tuple[int, int], int]:
    """What the terms that two sources share add to the divergence of the first from the second, for one word of all bitsets.

    ``p`` is the share of a bitset's terms and ``p0`` that of a term which its source lacks.
    """
    found: dict[tuple[int, int], int] = {}
    tiles = range(0, len(bits), TILE)
    for top in tiles:
        for left in tiles:
            cells = np.bitwise_count(bits[top : top + TILE, None] & bits[None, left : left + TILE])
            a, b = np.nonzero(cells)
            cells, a, b = cells[a, b].astype(np.int64), a + top, b + left
            a, b, cells = (x[source[a] != source[b]] for x in (a, b, cells))
            if not len(a):
                continue
            surplus = lambda p, q: (p - q) ** 2 // q
            # The margins count every term of a bitset as lacking in the other source; a joint cell takes that back.
            worth = [surplus(p[a], p[b]), -surplus(p[a], p0[b]), -surplus(p0[a], p[b]), surplus(p0[a], p0[b])]
            if sum(float(np.abs(part).max()) for part in worth) * 64 * len(a) >= 2**62:
                worth, cells = [part.astype(object) for part in worth], cells.astype(object)
            order = np.lexsort((source[b], source[a]))
            pair = np.column_stack((source[a], source[b]))[order]
            starts = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]).any(axis=1)])
            for (one, two), value in zip(pair[starts].tolist(), np.add.reduceat((cells * sum(worth))[order], starts).tolist()):
                found[one, two] = found.get((one, two), 0) + value
    return found


def pair_divergence(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``: the sum of surpluses over all terms.

    ``levels`` has the bitset words: ``lang, word, source, p, p0, bits``, where p is the share of every term in the bitset;
    ``groups`` has ``lang, source, terms`` and ``p0``, the share of a term that the group lacks.
    """

    def shared(words: pa.Table) -> pa.Table:
        source, names = _codes(words["source"].combine_chunks())
        word, p, p0, bits = (words[name].to_numpy() for name in ("word", "p", "p0", "bits"))
        total: dict[tuple[int, int], int] = {}
        order = np.argsort(word, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(word[order])) + 1):
            for pair, value in joint_cells(source[at], p[at], p0[at], bits[at].view(np.uint64)).items():
                total[pair] = total.get(pair, 0) + value
        ends = np.array(list(total), np.int64).reshape(-1, 2)
        return pa.table({
            "lang": pa.array([words["lang"][0].as_py()] * len(total), pa.string()), "source": names.take(pa.array(ends[:, 0])), "item": names.take(pa.array(ends[:, 1])),
            "value": pa.array(map(Decimal, total.values()), pa.decimal128(38, 0)),
        })

    joint = levels.groupBy("lang", F.floor(F.col("word") / WORDS_AT_ONCE).alias("words")).applyInArrow(shared, f"lang string, source string, item string, value {EXACT}")
    one = groups.select("lang", "source", F.col("p0").alias("p0_a"))
    others = one.join(groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("p0_b"), "terms"), "lang").where("source <> item")
    margins = levels.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).cast(EXACT).alias("cell")).join(others, ["lang", "source"])
    p, a, b = F.col("p"), F.col("p0_a"), F.col("p0_b")
    parts = [
        joint,
        margins.select("lang", "source", "item", (F.col("cell") * (surplus(p, b) - surplus(a, b))).alias("value")),
        margins.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("cell") * (surplus(b, p) - surplus(b, a))).alias("value")),
        others.select("lang", "source", "item", (F.col("terms").cast(EXACT) * surplus(a, b)).alias("value")),
    ]
    return reduce(DataFrame.union, parts).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))


def source_divergence(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """For every group of a language and source, its divergence from each other source and its most over-used terms.

    A term is a run of letters, with only A-Z lower-cased; terms in fewer than ``least_docs`` documents (rows) of a
    language are left out there. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then
    item). In part ``pair`` the items are the language's other sources, all of them. In part ``term`` they are the
    ``top_terms`` terms with the largest surplus over their share of the whole language.

    Null texts, languages and sources are empty strings. Repeated rows count each time. A group without any term, or in a
    language without common terms, still has its pairs.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    used = stored(common_terms(texts, least_docs), "common-terms")
    languages = used.groupBy("lang").agg(F.sum(F.col("first").cast("long")).alias("terms"), F.sum("times").alias("all_words"))
    words = used.groupBy("lang", "source").agg(F.sum("times").alias("words"))
    groups = texts.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    # Without common terms there is nothing to sum; any share will do.
    groups = stored(groups.withColumn("p0", F.when(F.col("terms") > 0, share(F.lit(0), F.col("words"), F.greatest("terms", F.lit(1)))).otherwise(1)), "groups")

    # Terms are numbered in blocks of similar counts, so that no task has to sort a whole vocabulary.
    located = used.join(groups, ["lang", "source"]).withColumns({
        "size": F.floor(F.log2("all_times")), "block": F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_PER_BLOCK)),
        "p": share(F.col("times"), F.col("words"), F.col("terms")),
    })
    number = F.dense_rank().over(Window.partitionBy("lang", "size", "block").orderBy(F.desc("all_times"), "term")) - 1
    levels = located.select("lang", "source", "p", "p0", "size", "block", number.alias("number")).groupBy(
        "lang", ((F.col("block") * 64 + F.col("size")) * (1 << 24) + F.floor(F.col("number") / 64)).alias("word"), "source", "p", "p0"
    ).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)).alias("bits"))
    pairs = pair_divergence(stored(levels, "count-bitsets"), groups)

    p, q = F.col("p"), F.col("q")
    terms = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("times"), F.col("words"), F.col("terms")).alias("p"),
        share(F.col("all_times"), F.col("all_words"), F.col("terms")).alias("q"),
    ).where(p > q).select("lang", "source", "item", surplus(p, q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).union(
        terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(columns)
    )
