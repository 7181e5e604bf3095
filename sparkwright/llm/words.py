"""Words of whole texts as 64-bit hashes, for many texts at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A-Z to lower case; every kind of ASCII white space to a space.
PLAIN = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Random factors for the bytes of a word; later bytes compute theirs.
FACTORS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


class Words(NamedTuple):
    """``hashes`` of all words in order, ``ends``: where each text's words end, ``tails``: each word's
    last two bytes as one number."""

    hashes: np.ndarray
    ends: np.ndarray
    tails: np.ndarray


def hashed_words(texts: list[str], plain: bytes = PLAIN) -> Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of every text, with A-Z lower-cased.

    ``plain`` maps every byte to the one that stands for it; spaces part words.
    """
    raw = [t.encode().translate(plain) for t in texts]
    letters = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(letters != 32)) + 1
    starts, stops = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    ends = np.searchsorted(starts, text_ends, side="right")
    if not len(starts):
        return Words(np.empty(0, np.uint64), ends, np.empty(0, np.int64))
    lengths = stops - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    in_words = letters[letters != 32].astype(np.uint64) + np.uint64(1)
    if lengths.max() <= len(FACTORS):
        factors = FACTORS[place]
    else:
        factors = mixed(place.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    sums = np.add.reduceat(in_words * factors, np.cumsum(lengths) - lengths)
    last = letters[stops - 1].astype(np.int64)
    return Words(mixed(sums), ends, last * 256 + letters[stops - 2])
