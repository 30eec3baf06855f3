"""Byte-pair encoding and decoding with a contiguous rank array.

A word is a row of parts with the merge rank of each neighbouring pair beside them. The lowest rank
is found by scanning, the boundary under it is deleted, and only the two ranks next to it are looked
up again. For short words, which nearly all are, this beats a queue. The results equal those of the
``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provena.llm.tokens import byte_letters, split_pieces

CACHED_PIECES = 400_000
CACHED_WORDS = 400_000
ROWS_AT_ONCE = 256
NO_MERGE = 1 << 40
SHORT_WORD = 256
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankArrayCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self._lowers = spec["normalizer"] is not None  # composes, lower-cases and drops white space
        self._words = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] if self._lowers else BYTE_LEVEL_WORDS
        )
        self._joins_with_spaces = spec["decoder"] is None
        self._vocab, self._end = vocab, model["end_of_word_suffix"] or ""
        self._letters = byte_letters()
        self._bytes = {letter: value for value, letter in self._letters.items()}
        self._ranks, self._merged = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self._ranks[vocab[left] << 20 | vocab[right]] = rank
            self._merged.append(vocab[left + right])
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special_text = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._names = {number: token for token, number in [*vocab.items(), *self._special.items()]}
        self._known: dict[str, tuple[int, ...]] = {}
        self._merged_words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        pieces = split_pieces(text, self._lowers)
        found = map(self._known.get, pieces)
        return [number for piece, ids in zip(pieces, found) for number in (self._piece(piece) if ids is None else ids)]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included."""
        tokens = map(self._names.__getitem__, ids)
        if self._joins_with_spaces:
            return " ".join(tokens)
        return b"".join(
            token.encode() if token in self._special else bytes(map(self._bytes.__getitem__, token)) for token in tokens
        ).decode(errors="replace")

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids: list[int] = []
        seen = True
        for part in self._special_text.split(piece) if self._special_text else [piece]:
            if part in self._special:
                ids.append(self._special[part])
                continue
            if self._lowers:
                # Letters are lowered one by one: a sigma at a word's end stays an ordinary one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self._words.findall(part):
                merged = self._merged_words.get(word)
                if merged is None:
                    seen, merged = False, self._new_word(word)
                ids += merged
        # Words that occur once would fill the memory for pieces: a piece is kept when its words have been seen before.
        if seen and len(self._known) < CACHED_PIECES:
            self._known[piece] = tuple(ids)
        return tuple(ids)

    def _new_word(self, word: str) -> tuple[int, ...]:
        if len(self._merged_words) >= CACHED_WORDS:
            self._merged_words.clear()
        merged = self._merged_words[word] = tuple(self._merge(word))
        return merged

    def _merge(self, word: str) -> list[int]:
        letters = [self._letters[value] for value in word.encode()]
        letters[-1] += self._end
        parts = [self._vocab[letter] for letter in letters]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of, merged = self._ranks.get, self._merged
        ranks = [rank_of(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            at = ranks.index(lowest)
            parts[at] = merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 20 | parts[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] << 20 | parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a very long word, by a queue over linked parts: scans would take quadratic time."""
        count = len(parts)
        left, right = list(range(-1, count - 1)), list(range(1, count + 1))
        queue = [(r, k, parts[k], parts[k + 1]) for k in range(count - 1) if (r := self._ranks.get(parts[k] << 20 | parts[k + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, at, first, second = heapq.heappop(queue)
            after = right[at]
            if parts[at] != first or after >= count or parts[after] != second:
                continue
            parts[at], parts[after] = self._merged[rank], -1
            right[at] = right[after]
            if right[at] < count:
                left[right[at]] = at
            for a, b in ((left[at], at), (at, right[at])):
                if a >= 0 and b < count and (r := self._ranks.get(parts[a] << 20 | parts[b])) is not None:
                    heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return [part for part in parts if part >= 0]


_codecs: dict[str, RankArrayCodec] = {}


def codec(path: str) -> RankArrayCodec:
    """The worker process's codec for a vocabulary file, shared by its tasks."""
    if path not in _codecs:
        _codecs[path] = RankArrayCodec(path)
    return _codecs[path]


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False, as_array: bool = False
) -> DataFrame:
    """Ids of every whole text: ``id_col`` and ``ids`` (little-endian unsigned 32-bit bytes).

    ``vocabulary`` is a path that every executor can open. A null text has no ids. One row for each input row.
    With ``decode``, the same pass also turns the ids back into text (``decoded``). With ``as_array``, ``ids`` is an
    array of numbers, which column expressions can read without a second Python worker beside each task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [coder.encode(text.as_py() or "") for text in part.column(1)]
                coded = pa.array(ids, pa.list_(pa.int32())) if as_array else pa.array([np.array(row, "<u4").tobytes() for row in ids], pa.binary())
                decoded = [pa.array(map(coder.decode, ids), pa.string())] if decode else []
                yield pa.RecordBatch.from_arrays([part.column(0), coded, *decoded], [id_col, "ids", "decoded"][: 2 + decode])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        encode, f"`{id_col}` {kind}, ids {'array<int>' if as_array else 'binary'}" + ", decoded string" * decode
    )


def decode_ids(coded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Texts of encoded rows: ``id_col``, ``ids`` and ``decoded``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_col, "ids", "decoded"])

    kind = coded.schema[id_col].dataType.simpleString()
    return coded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, ids binary, decoded string")
