"""Pack documents into fixed-length training sequences that follow a mixture of sources.

Each source is a queue of documents. A round gives every source a quantum of tokens in proportion to its
share; a document is cut where its source's quantum ends, and goes on in the source's next round. So each window
of ``window`` tokens holds the target mixture to within a token per source, however long the documents are. Sources too
small for a useful piece in every round carry their share over until they have one. A
round follows from a running token count over the whole source, which carries over windows and partitions
alike. Rounds are laid end to end and cut every ``length`` tokens: only the very last sequence of the corpus is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provena.llm.scratch import starts, stored
from provena.llm.tokens import task_encoder

PART_BITS = 33  # monotonically_increasing_id() holds the partition number above them
LEAST_PIECE = 256


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Store each document's ids (``ids``, little-endian, ``width`` bytes each), their count and a row number."""

    @F.arrow_udf("struct<ids:binary,width:int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(tokenizer) as coder:
            width = coder.dtype.itemsize
            ending = np.array([end_id], coder.dtype).tobytes()
            for texts in batches:
                ids = pa.array((coder.encode(text.as_py() or "") + ending for text in texts), pa.binary())
                yield pa.StructArray.from_arrays([ids, pa.array(np.full(len(ids), width, "<i4"))], ["ids", "width"])

    coded = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        encode(text_col).alias("coded"), F.monotonically_increasing_id().alias("row"),
    ).select("doc", "source", "row", "coded.*")
    return stored(coded.withColumn("tokens", (F.length("ids") / F.col("width")).cast("long")), "token-ids")


def stream_positions(rows: DataFrame, shares: dict[str, float] | None, window: int) -> DataFrame:
    """Where each row's tokens fall in the packed stream: ``row`` and ``places``, an array of the row's pieces with
    ``start`` and ``size`` in the row and ``at`` in the stream."""
    so_far = (Window.unboundedPreceding, Window.currentRow)
    queue = rows.select("row", "tokens", "source", F.shiftright("row", PART_BITS).alias("part"))
    # A source's running count is taken over input partitions first, then inside each: no task holds a whole source.
    parts = queue.groupBy("source", "part").agg(F.sum("tokens").alias("sum"))
    parts = parts.select(
        "source", "part", (F.sum("sum").over(Window.partitionBy("source").orderBy("part").rowsBetween(*so_far)) - F.col("sum")).alias("before")
    )
    sizes = queue.groupBy("source").agg(F.sum("tokens").alias("size"))
    weight = F.col("size") / F.col("all")
    for source, share in (shares or {}).items():
        weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    quantum = weight * window
    # A source due less than ``LEAST_PIECE`` tokens a round saves them up and sends that many every ``stride`` rounds.
    stride = F.greatest(F.ceil(F.lit(LEAST_PIECE) / F.greatest(quantum, F.lit(1e-9))), F.lit(1)).cast("long")
    quanta = sizes.crossJoin(sizes.agg(F.sum("size").alias("all"))).select(
        "source", stride.alias("stride"), (F.greatest(quantum, F.lit(1e-9)) * stride).alias("quantum"), F.pmod(F.xxhash64("source"), stride).alias("offset")
    )
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(*so_far)
    due = queue.withColumn("inside", F.sum("tokens").over(inside) - F.col("tokens")).join(parts, ["source", "part"]).join(quanta, "source").select(
        "row", "tokens", "source", "quantum", "stride", "offset", (F.col("before") + F.col("inside")).alias("first")
    )
    end = F.col("first") + F.col("tokens")
    turn_of = lambda token: F.floor(token / F.col("quantum"))
    opens = lambda turn: F.ceil(turn * F.col("quantum"))
    # One turn more on either side, as a quotient can be rounded over a boundary.
    turns = F.sequence(F.greatest(turn_of(F.col("first")) - 1, F.lit(0)), turn_of(end - 1) + 1)
    by_turn = F.transform(turns, lambda turn: F.struct(
        (turn * F.col("stride") + F.col("offset")).alias("round"), F.greatest(opens(turn), F.col("first")).alias("from"), F.least(opens(turn + 1), end).alias("to")
    ))
    pieces = due.select("row", "source", "first", F.explode(by_turn).alias("piece")).where("piece.from < piece.to").select(
        "row", "source", "piece.round", (F.col("piece.from") - F.col("first")).alias("start"), (F.col("piece.to") - F.col("piece.from")).alias("size")
    )
    rounds = starts(pieces.groupBy("round").agg(F.sum("size").alias("tokens")), "round", "tokens")
    turn = Window.partitionBy("round").orderBy("source", "row", "start").rowsBetween(*so_far)
    placed = pieces.withColumn("inside", F.sum("size").over(turn) - F.col("size")).join(rounds, "round")
    place = F.struct("start", "size", (F.col("before") + F.col("inside")).alias("at"))
    return placed.groupBy("row").agg(F.sort_array(F.collect_list(place)).alias("places"))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, shares: dict[str, float] | None = None, window: int = 1 << 16,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Tokenize whole texts and lay them gaplessly into sequences of ``length`` tokens.

    ``end_id`` closes each document. ``shares`` maps sources to target shares of every ``window`` tokens;
    a source it does not name keeps its share of the corpus, as all do by default. Once a source has
    run out, the others fill the windows: every token is packed exactly once. Null texts are empty, null sources
    form one queue, and repeated rows are packed as often as they occur.

    Returns a row for each piece of a document: ``id_col``, ``start`` and ``length`` in the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, starts_, lengths, totals, sequences, offsets, pieces = [], [], [], [], [], [], []
            for doc, ids, width, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
                raw = np.frombuffer(ids.as_py(), f"<u{width}")
                for place in places.as_py():
                    start, at, end = place["start"], place["at"], place["start"] + place["size"]
                    while start < end:
                        sequence, offset = divmod(at, length)
                        size = min(length - offset, end - start)
                        docs_.append(doc)
                        starts_.append(start)
                        lengths.append(size)
                        totals.append(len(raw))
                        sequences.append(sequence)
                        offsets.append(offset)
                        pieces.append(raw[start : start + size].astype("<u4").tobytes())
                        start, at = start + size, at + size
            numbers = [pa.array(column, pa.int64()) for column in (starts_, lengths, totals, sequences, offsets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_, batch.schema.field(0).type), *numbers, pa.array(pieces, pa.binary())],
                [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    rows = tokenized(docs, tokenizer, end_id, id_col, text_col, source_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.join(stream_positions(rows, shares, window), "row").select("doc", "ids", "width", "places").mapInArrow(
        cut, f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
