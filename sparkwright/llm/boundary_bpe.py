"""Byte-level BPE as a tree reduction: halves are encoded apart and joined at their boundary.

Encoded texts form a monoid. To join two neighbours, the text around the boundary is encoded again in
a window that grows until both of its edges are stable. A place where a non-space character is
followed by a space, tab or line end is stable: no match of the split pattern crosses it, and no match looks beyond
it. Tokens outside such edges are therefore those of the whole text. Decoding concatenates.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
STABLE_EDGE = re.compile(r"(?<=\S)(?=[ \t\n])")
#: Longer texts are halved. Most documents are, down to leaves of this many characters.
LEAF_CHARS = 1 << 9
FIRST_WINDOW = 32


class TreeEncoder:
    """Encodes by the ranks of a ``.tiktoken`` file, without special tokens."""

    def __init__(self, ranks: str, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.leaf_chars = leaf_chars
        self.token_bytes: list[bytes] = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.token_bytes[rank] = token
        self.digits = [str(n) for n in range(len(self.token_bytes))]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right``, given the ids of both."""
        window = FIRST_WINDOW
        begin = end = None
        while begin is None or end is None:
            if begin is None:
                tail = max(0, len(left) - window)
                found = STABLE_EDGE.search(left, tail)
                begin = found.start() if found else 0 if tail == 0 else None
            if end is None:
                found = STABLE_EDGE.search(right, 0, min(len(right), window))
                end = found.start() if found else len(right) if window >= len(right) else None
            window *= 2
        kept = self._tokens_within(reversed(left_ids), left[begin:])
        dropped = self._tokens_within(iter(right_ids), right[:end])
        middle = self.leaf.encode_ordinary(left[begin:] + right[:end])
        return left_ids[: len(left_ids) - kept] + middle + right_ids[dropped:]

    def _tokens_within(self, ids: Iterator[int], text: str) -> int:
        """How many of the ids make up the text."""
        left, count = len(text.encode()), 0
        while left > 0:
            left -= len(self.token_bytes[next(ids)])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.token_bytes[i] for i in ids])


@lru_cache(maxsize=1)
def shared_encoder(ranks: str) -> TreeEncoder:
    """One encoder per Python worker."""
    return TreeEncoder(ranks)


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), one row per input row. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(",".join([encoder.digits[i] for i in ids]).encode()).hexdigest())
                text_hash.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
