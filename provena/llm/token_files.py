"""Token-id files: texts encoded once, stored as compressed byte planes, read back without the tokenizer.

Layout, inside Parquet so that any store Spark writes to will do:

* ``chunks/`` - one row for each chunk of whole documents. ``part`` and ``chunk`` number it in
  document order; ``ids`` counts its ids; ``doc_ids`` and ``lengths`` list its documents; ``planes``
  holds its ids. Ids are cut into blocks of 65,536; each block is transposed into byte planes (all low
  bytes, then all second bytes, ...) and each plane is one zstandard frame.
* ``index/`` - for each chunk, ``start``: the number of ids in all chunks before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provena.llm.scratch import starts
from provena.llm.tokens import encoder

BLOCK = 1 << 16
CHUNK_IDS = 4 * BLOCK
CHUNK_SCHEMA = "part long, chunk long, ids long, width int, doc_ids array<long>, lengths array<long>, planes array<binary>"
LEVEL = 1


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of the ids, block after block."""
    packer = zstandard.ZstdCompressor(level=LEVEL)
    planes = []
    for start in range(0, len(ids), BLOCK):
        block = np.ascontiguousarray(ids[start : start + BLOCK])
        planes += [packer.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(len(block), -1).T]
    return planes


def from_planes(planes: list[bytes], width: int) -> np.ndarray:
    """The ids that ``to_planes`` stored, ``width`` bytes each."""
    opener = zstandard.ZstdDecompressor()
    blocks = []
    for start in range(0, len(planes), width):
        columns = [np.frombuffer(opener.decompress(plane), np.uint8) for plane in planes[start : start + width]]
        blocks.append(np.column_stack(columns).reshape(-1).view(f"<u{width}"))
    return np.concatenate(blocks) if blocks else np.empty(0, f"<u{width}")


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them under ``path`` in ascending id order.

    ``tokenizer`` is a ``tokenizers`` JSON file that every executor can open. ``end_id`` is appended to
    each document. A null text is empty. Rows with equal or null ids are all written, nulls first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, chunk = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ending = b"" if end_id is None else np.array([end_id], coder.dtype).tobytes()
        width = coder.dtype.itemsize
        names: list[int | None] = []
        coded: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), coder.dtype)
            row = {
                "part": part, "chunk": chunk, "ids": len(ids), "width": width, "doc_ids": names,
                "lengths": [len(c) // width for c in coded], "planes": to_planes(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                coded.append(coder.encode(text.as_py() or "") + ending)
                size += len(coded[-1])
                if size >= CHUNK_IDS * width:
                    yield close()
                    names, coded, size, chunk = [], [], 0, chunk + 1
        if names:
            yield close()

    schema = pa.schema([
        ("part", pa.int64()), ("chunk", pa.int64()), ("ids", pa.int64()), ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = read_chunks(docs.sparkSession, path).select("part", "chunk", "ids")
    parts = starts(chunks.groupBy("part").agg(F.sum("ids").alias("ids")), "part", "ids")
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = chunks.join(parts, "part").select(
        "part", "chunk", (F.col("before") + F.coalesce(F.sum("ids").over(before), F.lit(0))).alias("start")
    )
    index.write.parquet(f"{path}/index")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it) and its
    ``ids`` as little-endian unsigned 32-bit bytes. Each chunk is decoded where it is read."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                ids = from_planes(row["planes"], row["width"]).astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                begins = ends - np.array(row["lengths"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    index = spark.read.schema("part long, chunk long, start long").parquet(f"{path}/index")
    chunks = read_chunks(spark, path).join(index, ["part", "chunk"]).select("start", "width", "doc_ids", "lengths", "planes")
    return chunks.mapInArrow(decode, "doc_id long, start long, ids binary")
