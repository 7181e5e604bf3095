"""Document fingerprints by a randomised edit embedding.

A text falls into short stretches at places that its own characters choose, so an edit changes the
stretches around it only. A random walk, the same for all texts, embeds each stretch: at every step it
emits the current character, and a random bit drawn for that step and character says whether to go on
to the next one. Stretches at a small edit distance then agree in most steps. Each band samples its own
steps of the walk, so stretches with few differing steps still agree in some band. The fingerprint
keeps, for each of 128 slots, eight bits of the smallest band value that falls there; verification
compares two fingerprints slot by slot.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ranges import document_ranges, key_and_text, original_id

SLOTS = 128
LONGEST_STRETCH = 256
#: One in so many characters ends a stretch.
STRETCH_CHARS = 32
BANDS = 3
SYMBOLS = 1024

_random = np.random.default_rng(20240607)
#: The walk: whether a character moves on at a step. Symbol 0 ends a stretch and never does.
MOVES = _random.integers(0, 2, (4 * LONGEST_STRETCH, SYMBOLS), dtype=np.uint8)
MOVES[:, 0] = 0
#: After three steps a character each, the rest of a stretch moves on at every step.
MOVES[3 * LONGEST_STRETCH :, 1:] = 1
FACTORS = _random.integers(0, 1 << 63, 4 * LONGEST_STRETCH, dtype=np.uint64) | np.uint64(1)
#: Each step belongs to two bands of three.
LEFT_OUT = _random.integers(0, BANDS, 4 * LONGEST_STRETCH)
SALTS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

FINGERPRINT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)
FINGERPRINT_COLUMNS = [column.split()[0] for column in FINGERPRINT_SCHEMA.split(",")]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _stretches(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where stretches start, for joined texts that end at ``ends``."""
    h = points.astype(np.uint32)
    near = h * np.uint32(0x85EBCA6B)
    near[1:] += h[:-1] * np.uint32(0xC2B2AE35)
    near[2:] += h[:-2] * np.uint32(0x27D4EB2F)
    near ^= near >> np.uint32(15)
    cut = np.flatnonzero(near * np.uint32(0x9E3779B1) < np.uint32((1 << 32) // STRETCH_CHARS)) + 1
    starts = np.union1d(np.concatenate([[0], ends[:-1]]), cut[cut < len(points)])
    lengths = np.diff(np.append(starts, len(points)))
    pieces = -(-lengths // LONGEST_STRETCH)
    if (pieces > 1).any():
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + within * LONGEST_STRETCH
    return starts


def _walk(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band values of every stretch, a row for each band."""
    # An end mark after each stretch stops its walk.
    symbols = np.zeros(len(points) + len(starts), np.uint16)
    number = np.zeros(len(points), np.int64)
    number[starts[1:]] = 1
    symbols[np.arange(len(points)) + np.cumsum(number)] = points % (SYMBOLS - 1) + 1
    at = starts + np.arange(len(starts))
    values = np.zeros((BANDS, len(starts)), np.uint64)
    lanes, sums = np.arange(len(starts)), np.zeros((BANDS, len(starts)), np.uint64)
    for step in range(len(MOVES)):
        symbol = symbols[at]
        emitted = symbol * FACTORS[step]
        for band in range(BANDS):
            if band != LEFT_OUT[step]:
                sums[band] += emitted
        at = at + MOVES[step][symbol]
        if step % 16 == 15:
            going = symbol != 0
            if not going.all():
                values[:, lanes[~going]] = sums[:, ~going]
                lanes, at, sums = lanes[going], at[going], sums[:, going]
                if not len(lanes):
                    break
    values[:, lanes] = sums
    return values


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 128 bytes for each text. A byte of 0 is an empty slot; an empty text has only these."""
    found = np.zeros((len(texts), SLOTS), np.uint8)
    full = [n for n, t in enumerate(texts) if t]
    if not full:
        return found
    points = np.frombuffer("".join(texts[n] for n in full).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(texts[n]) for n in full])
    starts = _stretches(points, ends)
    text = np.searchsorted(ends, starts, side="right")
    values = _mixed(_mixed(_walk(points, starts)) + SALTS[:, None]).ravel()
    place = np.tile(text, BANDS) * SLOTS + (values % np.uint64(SLOTS)).astype(np.int64)
    # Sorting by place and value brings the smallest value of each slot to its front.
    order = np.sort((place.astype(np.uint64) << np.uint64(32)) | (values >> np.uint64(32)))
    place = (order >> np.uint64(32)).astype(np.int64)
    smallest = order[np.flatnonzero(np.diff(place, prepend=-1))]
    place = (smallest >> np.uint64(32)).astype(np.int64)
    found[np.array(full)[place // SLOTS], place % SLOTS] = _mixed(smallest & np.uint64(0xFFFFFFFF)) % np.uint64(255) + 1
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of text that two fingerprints' documents have in common, from 0 to 1.

    Equal slots that are not empty estimate the share of common band values, corrected for chance hits.
    """
    used = ((a != 0) | (b != 0)).sum(axis=1)
    same = ((a == b) & (a != 0)).sum(axis=1)
    common = np.clip((same / np.maximum(used, 1) - 1 / 255) / (1 - 1 / 255), 0, 1)
    return np.where(used == 0, 1.0, 2 * common / (1 + common))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter replaced.

    The last ``floor(n_chars / 4)`` characters give way to as many from the start of the next document
    in ``doc_id`` order (or all, if it has fewer); the first document follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).

    Null texts count as empty. Rows that share an id are ordered by text, null ids come first. Two empty
    texts are alike.
    """
    keyed = key_and_text(docs)
    ranges = document_ranges(keyed)
    placed = keyed.withColumn("ranges", ranges.with_successors(F.col("doc_id"))).select(
        F.posexplode("ranges").alias("guest", "range"), "doc_id", "text"
    )

    def compare(table: pa.Table) -> pa.Table:
        # Guests come last: the documents that follow this range.
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in ("guest", "doc_id", "text")]))
        own = pc.sum(pc.equal(table["guest"], 0)).as_py()
        found = []
        for at in range(0, own, 1000):
            part = table.slice(at, min(1000, own - at) + 1)
            ids, texts = part["doc_id"].to_pylist(), part["text"].to_pylist()
            edited = [
                a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:])
            ]
            plain, changed = fingerprints(texts), fingerprints(edited)
            columns = [
                pa.array(ids[:-1], pa.int64()),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([f.tobytes().hex() for f in plain[:-1]], pa.string()),
                pa.array([f.tobytes().hex() for f in changed], pa.string()),
                pa.array(likeness(plain[:-1], changed), pa.float64()),
                pa.array(likeness(plain[:-1], plain[1:]), pa.float64()),
            ]
            found.append(pa.Table.from_arrays(columns, FINGERPRINT_COLUMNS))
        return pa.concat_tables(found)

    return placed.groupBy("range").applyInArrow(compare, FINGERPRINT_SCHEMA).withColumn("doc_id", original_id(F.col("doc_id")))
