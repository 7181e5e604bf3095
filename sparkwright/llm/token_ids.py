"""Byte-level BPE token ids of whole texts, through the ``tokenizers`` library with a word cache.

The split pattern of byte-level BPE never lets a token cross from a non-space character to a space
that follows it. So a text is the concatenation of independent stretches that begin at such spaces,
and the ids of a stretch can be remembered. Natural text repeats most of its words, which makes the
cache much faster than encoding every text anew, with the same ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPACE_AFTER_TEXT = re.compile(r"(?<=\S) ")
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: The split pattern of byte-level BPE: the library encodes each match separately.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Texts with other characters go to the library whole, whose Unicode tables then decide.
COMMON = re.compile(r"[\x00-\u024f\u2010-\u2027\u20ac]*")
#: Remembered stretches and pieces per worker. When full, a cache starts anew; ids do not depend on it.
CACHE_SIZE = 500_000
#: Longer stretches are not remembered, so that the memory stays bounded.
CACHED_CHARS = 64


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes every byte as a printable letter: itself, or the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class TokenIds:
    """Encodes texts to packed little-endian unsigned 16-bit ids (vocabularies below 65,536 ids).

    Special tokens are never added; their strings in a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 65_536:
            raise ValueError("token ids must fit into 16 bits")
        self.stretches: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("H", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _cached_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self._piece(piece)
            if len(piece) <= CACHED_CHARS:
                if len(self.pieces) >= CACHE_SIZE:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def _stretch(self, stretch: str) -> bytes:
        return b"".join(map(self._cached_piece, PIECES.findall(stretch)))

    def forget(self) -> None:
        """Empty the caches."""
        self.stretches, self.pieces = {}, {}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        if not COMMON.fullmatch(text):
            return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        known = self.stretches
        if SPACE_AFTER_SPACE.search(text):
            first, *rest = SPACE_AFTER_TEXT.split(text)
        else:
            first, *rest = text.split(" ")
        # All but the first stretch begin with the space that the split took away.
        packed = [self._stretch(first)]
        for s in rest:
            ids = known.get(s)
            if ids is None:
                ids = self._piece(" " + s) if s.isalpha() else self._stretch(" " + s)
                if len(s) <= CACHED_CHARS:
                    if len(known) >= CACHE_SIZE:
                        known.clear()
                    known[s] = ids
            packed.append(ids)
        return b"".join(packed)


@lru_cache(maxsize=1)
def shared_token_ids(vocabulary: str) -> TokenIds:
    """One encoder per Python worker, so that its caches outlive a task."""
    return TokenIds(vocabulary)


def token_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int = 0, forget: bool = False
) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` for batches of ids and texts, within a task.

    Workers outlive their tasks, and what they remember makes the next task faster. With ``forget`` they empty their
    caches instead, which leaves the memory to other stages.
    """
    encoder, end = shared_token_ids(vocabulary), array("H", [end_id]).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            ids = [encoder.encode(t or "") + end for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    if forget:
        encoder.forget()


def token_table(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """``doc_id`` and ``ids``: each text's ids and then ``end_id``, as packed unsigned 16-bit numbers.

    A null text counts as empty, so it has the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return token_batches(batches, shared.value, end_id)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
