"""Exact, fast encoding of whole texts with a ``tokenizers`` file.

Both supported tokenizer kinds always break before a space that is followed by visible text, so
a text's ids are the ids of its space-separated pieces in order. Pieces repeat heavily, so their
ids are kept. A new piece that is a plain word with closing punctuation is merged by ``tiktoken``
over the same vocabulary, several times faster with the same ids; any other new piece goes through
the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

CACHED_PIECES = 600_000
TWO_SPACES = re.compile(r"\s\s")
SPACE_BEFORE_TEXT = re.compile(r" (?=\S)")
PLAIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def split_pieces(text: str, drops_spaces: bool) -> list[str]:
    """Cut a text where no token can reach across; the ids of the pieces in order are the text's ids."""
    if drops_spaces:
        return text.replace("\n", " ").split(" ")
    if TWO_SPACES.search(text) or "\0" in text:
        first, *rest = SPACE_BEFORE_TEXT.split(text)
        return [first, *(" " + piece for piece in rest)]
    # Each space or line end starts a piece and stays with it.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def word_merger(model: dict):
    """A ``tiktoken`` encoder of single words with the merges and ids of a byte-level BPE model.

    Where the vocabulary marks word ends, a zero byte stands for the mark: it joins the last letter first.
    """
    import tiktoken

    values, end = {c: b for b, c in byte_letters().items()}, model["end_of_word_suffix"]
    ranks = {}
    for token, rank in model["vocab"].items():
        ends = bool(end) and token.endswith(end)
        letters = token.removesuffix(end) if ends else token
        ranks[bytes(map(values.__getitem__, letters)) + b"\0" * ends] = rank
    if end:
        ranks[b"\0"] = 1 << 30
    return tiktoken.Encoding("words", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Encodes texts to little-endian id bytes, equal to ``encode(text, add_special_tokens=False)``.

    Memory is bounded: once ``most_pieces`` pieces are held, new ones are encoded without being kept.
    """

    most_pieces = CACHED_PIECES

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._drops_spaces = spec["normalizer"] is not None  # and lower-cases
        self._end = "\0" if spec["model"]["end_of_word_suffix"] else ""
        self._merger = word_merger(spec["model"])
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        pieces = split_pieces(text, self._drops_spaces)
        found = list(map(self._known.get, pieces))
        if None in found:
            found = [self._new(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)

    def _new(self, piece: str) -> bytes:
        if piece in self._known:
            return self._known[piece]
        plain = PLAIN_WORD.fullmatch(piece)
        if not plain:
            coded = array(self._code, self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            space, word, marks = plain.groups()
            if space == "\n":
                coded = self._new(space)
            else:
                coded, word = b"", space + word
            word = word.lower() + self._end if self._drops_spaces else word
            coded += array(self._code, self._merger.encode_ordinary(word)).tobytes()
            if marks:
                coded += self._new(marks)
        if len(self._known) < self.most_pieces:
            self._known[piece] = coded
        return coded

    def forget(self) -> None:
        """Free the memory of all pieces seen so far."""
        self._known = {"": b""}


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a tokenizer file, shared by its tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


@contextmanager
def task_encoder(path: str) -> Iterator[PieceEncoder]:
    """The worker process's encoder for the time of one task. Spark keeps worker processes for later stages, so
    the pieces, which take far more memory than the vocabulary, are freed at the end."""
    coder = encoder(path)
    try:
        yield coder
    finally:
        coder.forget()
