"""Drop lines that an earlier document already holds.

Two Bloom filters find the lines worth looking at: the first marks hashes seen once, the second
hashes seen again. Only lines that the second filter suspects are shuffled, as 128-bit digests, to
confirm the repeat and to choose the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.llm.scratch import stored

BLANKS = b" \t\n\x0b\x0c\r"
SEGMENT_BITS = 20
POSITIONS_HELD = 4_000_000
# Filters take 16 MB at least and 256 MB at most.
FEWEST_BITS, MOST_BITS = 27, 31
BITS_PER_LINE = 4


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest per line of the text; None for lines whose trimmed key is too short to count."""
    digests: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(BLANKS).lower()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        digests.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return digests


def _positions(digests: np.ndarray, filter_bits: int) -> np.ndarray:
    """Two filter positions for each digest (rows of two 64-bit halves)."""
    return digests & np.uint64((1 << filter_bits) - 1)


def _as_halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def seen_twice(docs: DataFrame, text_col: str, min_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of hashes that more than one document holds, as packed bits.

    Every task sends the positions that it set, once for each document; tasks that each own some
    segments merge them. The result has a fixed size, whatever the input.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def send() -> pa.RecordBatch:
            at, times = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.flatnonzero(np.diff(at >> np.uint64(SEGMENT_BITS))) + 1
            offset = (at & np.uint64((1 << SEGMENT_BITS) - 1)).astype("<u4")
            segments = [int(part[0]) >> SEGMENT_BITS for part in np.split(at, cuts)]
            once = [part.tobytes() for part in np.split(offset, cuts)]
            again = [part[n > 1].tobytes() for part, n in zip(np.split(offset, cuts), np.split(times, cuts))]
            return pa.RecordBatch.from_arrays(
                [pa.array(segments, pa.int32()), pa.array(once, pa.binary()), pa.array(again, pa.binary())],
                ["segment", "once", "again"],
            )

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if digests := {d for d in line_digests(text, min_chars) if d}:
                    # A document counts once at each position, even where two of its lines meet.
                    held.append(np.unique(_positions(_as_halves(list(digests)), filter_bits)))
                    count += len(held[-1])
            if count > POSITIONS_HELD:
                yield send()
                held, count = [], 0
        if held:
            yield send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, again in zip(*(column.to_pylist() for column in batch.columns)):
                if segment not in filters:
                    filters[segment] = np.zeros((2, 1 << SEGMENT_BITS), bool)
                first, second = filters[segment]
                at = np.frombuffer(once, "<u4")
                second[at[first[at]]] = True
                second[np.frombuffer(again, "<u4")] = True
                first[at] = True
        for segment, (_, second) in filters.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(second).tobytes()], pa.binary())],
                ["segment", "bits"],
            )

    marks = docs.select(text_col).mapInArrow(mark, "segment int, once binary, again binary")
    bits = np.zeros((1 << (filter_bits - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in marks.repartition("segment").mapInArrow(merge, "segment int, bits binary").toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def bits_for(lines: int) -> int:
    """The power of two of filter bits that leaves few single lines suspected."""
    return min(max((BITS_PER_LINE * lines - 1).bit_length(), FEWEST_BITS), MOST_BITS)


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, filter_bits: int | None = None
) -> DataFrame:
    """Keep a repeated line only in the document with the smallest id among those that hold it.

    Lines end at ``\\n`` and are compared without blanks at their ends and with A-Z in lower case;
    keys under ``min_chars`` characters are always kept. Within the keeping document every copy stays.

    The filters have ``2**filter_bits`` bits each, by default at least four for every line up to 256 MB; one is broadcast,
    and no other data. With more lines they suspect more of them, which costs shuffle but never changes the result.

    Returns all columns, with the remaining text, and ``n_lines`` (before) and ``n_dropped``; these
    two replace columns of the same name. A null text is one empty line and stays null. Rows with
    the same id count as one document; rows without an id lose no line and take none from others.
    """
    if filter_bits is None:
        breaks = F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("\n"), F.lit("")))
        filter_bits = bits_for(docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0)
    bits = docs.sparkSession.sparkContext.broadcast(seen_twice(docs.where(F.col(id_col).isNotNull()), text_col, min_chars, filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = bits.value
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digests := list({d for d in line_digests(text, min_chars) if d}):
                    at = _positions(_as_halves(digests), filter_bits)
                    hit = (twice[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=1)
                    found = [digests[k] for k in np.flatnonzero(hit)]
                    ids += [doc] * len(found)
                    keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.binary())], ["doc", "line"])

    id_type = docs.schema[id_col].dataType.simpleString()
    suspects = stored(
        docs.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(suspect, f"doc {id_type}, line binary"),
        "suspected-lines",
    )
    first = suspects.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    first = stored(first, "repeated-lines")  # a join of two plain tables lets Spark split a very common line
    repeats = suspects.join(first, "line").where("doc > first").groupBy(F.col("doc").alias("__doc")).agg(
        F.collect_set("line").alias("__repeats")
    )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lines in zip(texts, repeated):
            split = (text or "").split("\n")
            if lines is None or not len(lines):
                rows.append((text, len(split), 0))
                continue
            drop = set(lines)
            left = [line for line, digest in zip(split, line_digests(text, min_chars)) if digest not in drop]
            rows.append(("\n".join(left), len(split), len(split) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(repeats, docs[id_col] == repeats["__doc"], "left").withColumn("__kept", keep(F.col(text_col), F.col("__repeats")))
    return joined.withColumns(
        {text_col: F.col("__kept.text"), "n_lines": F.col("__kept.n_lines"), "n_dropped": F.col("__kept.n_dropped")}
    ).drop("__doc", "__repeats", "__kept")
