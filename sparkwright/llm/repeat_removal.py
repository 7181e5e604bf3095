"""Removal of passages that an earlier document has already, found by suffix arrays.

Every 50-byte string has a seed: the 24 bytes in it with the smallest hash. Equal strings have equal
seeds at equal places, so strings of different documents need comparing only where seeds agree. The
strings around one seed form a stretch of at most 76 bytes.

* Ranges of documents send each distinct stretch once, as a hash, to the owner of its seed. The owner
  answers whether an earlier range has the same stretch, and whether the seed has other stretches too.
* Where a seed has several stretches, their first appearances go to its owner as text. There a suffix
  array gives all maximal repeats among them, and with these the parts that an earlier document has.
* Every range then removes what it has learned is covered.

Copies travel once for each range at most, so a passage in every third document makes no large group.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ranges import document_ranges, key_and_text, original_id
from sparkwright.llm.suffix_repeats import covered_by_earlier
from sparkwright.llm.words import mixed

LENGTH = 50
SEED_BYTES = 24
WINDOW = LENGTH - SEED_BYTES + 1
#: The upper bits of a stretch's key tell its seed, the others the stretch.
SEED_BITS = np.uint64(24)
EARLIER, CONTESTED = 1, 2
#: A slice needs about a hundred times its bytes while its hashes are compared.
SLICE = 1 << 17
COMPARED_BYTES = 1 << 18
#: So many documents are text in Python at a time.
BLOCK = 256

MESSAGE_SCHEMA = "kind string, owner int, range int, data binary, more binary"


class Stretches(NamedTuple):
    """Runs of 50-byte strings that share a seed: where each begins, and how many bytes it has."""

    first: np.ndarray
    size: np.ndarray
    key: np.ndarray
    owner: np.ndarray


class Distinct(NamedTuple):
    """Distinct stretches in the order of owner and key: where they first appear, and which is which."""

    sample: np.ndarray
    which: np.ndarray
    splits: np.ndarray


def joined_documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The bytes of a range's documents in ``doc_id`` order, and where each ends. The bytes are those of the table."""
    table = table.sort_by("doc_id")
    texts = table["text"].cast(pa.large_binary()).combine_chunks()
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[limits[0] : limits[-1]], limits[1:] - limits[0], table


def _eight(letters: np.ndarray) -> np.ndarray:
    """The hash of the 8 bytes from every position on."""
    raw = np.ndarray((len(letters) - 7,), "<u8", letters.tobytes(), strides=(1,))
    x = raw * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def find_stretches(letters: np.ndarray, ends: np.ndarray, owners: int) -> Stretches:
    """Slice by slice, which bounds the memory. A stretch that a slice cuts is compared as text."""
    found = [Stretches(*(np.empty(0, kind) for kind in (np.int64, np.uint8, np.uint64, np.int32)))]
    valid = np.zeros(len(letters) + 1, np.int8)
    starts = ends - np.diff(ends, prepend=0)
    long = ends - starts >= LENGTH
    valid[starts[long]] += 1
    valid[ends[long] - LENGTH + 1] -= 1
    valid = np.cumsum(valid, dtype=np.int8, out=valid).view(bool)
    for at in range(0, len(letters) - LENGTH + 1, SLICE):
        part = _slice_stretches(letters[at : at + SLICE + LENGTH - 1], valid[at : at + SLICE], owners)
        found.append(part._replace(first=part.first + at))
    return Stretches(*map(np.concatenate, zip(*found)))


def _slice_stretches(letters: np.ndarray, inside: np.ndarray, owners: int) -> Stretches:
    """``inside`` tells where a 50-byte string of a single document starts."""
    inside = inside[: len(letters) - LENGTH + 1]
    eight = _eight(letters)
    seed = eight[:-16] * np.uint64(3) + eight[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + eight[16:] * np.uint64(0x165667B19E3779F9)
    seed = seed ^ (seed >> np.uint64(29))
    seed *= np.uint64(0xBF58476D1CE4E5B9)
    # The smallest hash of each window, the leftmost of equal ones; its place is in the lower bits.
    least = (seed & ~np.uint64(0xFFFFFFFF)) | np.arange(len(seed), dtype=np.uint64)
    for step in (1, 2, 4, 8, WINDOW - 16):
        least = np.minimum(least[:-step], least[step:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(inside & np.append(True, (np.diff(place) != 0) | ~inside[:-1]))
    stops = np.flatnonzero(inside & np.append((np.diff(place) != 0) | ~inside[1:], True))

    def whole(at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for step in (0, 8, 16, 24, 32, 40, LENGTH - 8):
            total = mixed(total + eight[at + step])
        return total

    own = mixed(seed[place[starts]])
    stretch = mixed(whole(starts) + np.uint64(7) * whole(stops) + (place[starts] - starts).astype(np.uint64) * np.uint64(64)
                    + (stops - starts).astype(np.uint64))
    key = (own << (np.uint64(64) - SEED_BITS)) | (stretch >> SEED_BITS)
    owner = ((own >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
    return Stretches(starts, (stops - starts + LENGTH).astype(np.uint8), key, owner.astype(np.int32))


def distinct_stretches(found: Stretches, owners: int) -> Distinct:
    order = np.argsort(found.key, kind="stable")
    small = found.owner[order].astype(np.uint16 if owners <= 1 << 16 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    key, owner = found.key[order], found.owner[order]
    new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(order)]
    del key, owner
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    sample = order[new]
    return Distinct(sample, which, np.searchsorted(found.owner[sample], np.arange(owners + 1)))


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.Table.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["kind", "owner", "range", "data", "more"]
    )


def _answers(rows: list[dict]) -> list[tuple]:
    """For every stretch of every range whether an earlier range has it, and whether its seed has others."""
    rows.sort(key=lambda r: r["range"])
    keys = np.concatenate([np.frombuffer(r["data"], "<u8") for r in rows])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = np.append(False, ordered[1:] == ordered[:-1])
    seed = ordered >> (np.uint64(64) - SEED_BITS)
    group = np.cumsum(np.append(True, seed[1:] != seed[:-1])) - 1
    several = np.bincount(group, ~again)[group] > 1
    codes = np.empty(len(keys), np.uint8)
    codes[order] = again * EARLIER + several * CONTESTED
    parts = np.split(codes, np.cumsum([len(r["data"]) // 8 for r in rows])[:-1])
    return [("code", r["owner"], r["range"], c.tobytes(), None) for r, c in zip(rows, parts)]


def _compare(rows: list[dict]) -> list[tuple]:
    """For every stretch sent as text which of its bytes an earlier document has in a repeat."""
    texts: list[bytes] = []
    turns, seeds, sizes = [], [], []
    for r in rows:
        about = np.frombuffer(r["more"], "<i8").reshape(3, -1)
        ends = np.cumsum(about[0])
        texts += [r["data"][b - n : b] for b, n in zip(ends.tolist(), about[0].tolist())]
        turns.append(about[1] + (r["range"] << 32))
        seeds.append(about[2])
        sizes.append(len(ends))
    turn, seed = np.concatenate(turns), np.concatenate(seeds)
    # Stretches of different seeds have no 50-byte string in common, so a few seeds at a time will do.
    order = np.argsort(seed, kind="stable")
    filled = np.cumsum([len(texts[n]) for n in order]) // COMPARED_BYTES
    new_seed = np.append(True, np.diff(seed[order]) != 0)
    begins = np.flatnonzero(new_seed)
    begins = begins[np.append(True, np.diff(filled[begins]) != 0)]
    covered: list[np.ndarray] = [turn[:0]] * len(texts)
    for at, end in zip(begins, np.append(begins[1:], len(order))):
        own = order[at:end]
        some = [texts[n] for n in own]
        marks = covered_by_earlier(some, turn[own], LENGTH)
        for n, part in zip(own, np.split(marks, np.cumsum([len(t) for t in some])[:-1])):
            covered[n] = part
    ends = np.cumsum(sizes)
    return [
        ("part", r["owner"], r["range"], np.packbits(np.concatenate(covered[end - n : end])).tobytes(), None)
        for r, n, end in zip(rows, sizes, ends)
    ]


def remove_repeats(docs: DataFrame, *keep: str) -> DataFrame:
    """Remove every byte that a 50-byte string covers which a document with a smaller ``doc_id`` has too.

    Strings are judged on the input, not on what is left, and never cross documents. Returns per document
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``, ``kept_text``
    (characters that a removal cuts are left out) and the columns named in ``keep``. Null texts count as
    empty. Rows that share an id don't remove each other's text; a null id comes before all others.
    """
    keyed = key_and_text(docs)
    ranges = document_ranges(keyed)
    owners = ranges.count
    extra = [F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep)]
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    placed = docs.select(ranges.of(doc_id).alias("range"), doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *extra)
    # One shuffle of the texts serves all three passes.
    placed = placed.repartition(2 * owners, "range")

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table, Stretches, Distinct]:
        letters, ends, table = joined_documents(table)
        found = find_stretches(letters, ends, owners)
        return letters, ends, table, found, distinct_stretches(found, owners)

    def send_keys(table: pa.Table) -> pa.Table:
        *_, found, distinct = read(table)
        number, keys = table["range"][0].as_py(), found.key[distinct.sample]
        return _messages(
            [("key", o, number, keys[i:j].tobytes(), None) for o, (i, j) in enumerate(zip(distinct.splits, distinct.splits[1:])) if i < j]
        )

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        kinds = {"key": _answers, "text": _compare}
        return _messages(kinds[rows[0]["kind"]](rows) if rows[0]["kind"] in kinds else [tuple(r.values()) for r in rows])

    def codes_of(answers: pa.Table) -> np.ndarray:
        rows = sorted((r for r in answers.to_pylist() if r["kind"] == "code"), key=lambda r: r["owner"])
        return np.frombuffer(b"".join(r["data"] for r in rows), np.uint8)

    def turns_of(table: pa.Table) -> np.ndarray:
        """Documents numbered by their ids, so that equal ids have equal numbers."""
        return np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1]

    def asked(distinct: Distinct, codes: np.ndarray, owner: int) -> np.ndarray:
        i, j = distinct.splits[owner : owner + 2]
        return i + np.flatnonzero(codes[i:j] == CONTESTED)

    def send_texts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _messages([])
        letters, ends, table, found, distinct = read(table)
        number, codes, turns = table["range"][0].as_py(), codes_of(answers), turns_of(table)
        rows = [tuple(r.values()) for r in answers.to_pylist()]
        for owner in range(owners):
            sample = distinct.sample[asked(distinct, codes, owner)]
            if len(sample):
                size = found.size[sample].astype(np.int64)
                texts = b"".join([letters[a : a + n].tobytes() for a, n in zip(found.first[sample].tolist(), size.tolist())])
                seeds = found.key[sample] >> (np.uint64(64) - SEED_BITS)
                about = np.array([size, turns[np.searchsorted(ends, found.first[sample], side="right")], seeds.astype(np.int64)], "<i8")
                rows.append(("text", owner, number, texts, about.tobytes()))
        return _messages(rows)

    def covered(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table, np.ndarray]:
        """The range's bytes, where its documents end, their rows, and which bytes an earlier document has."""
        letters, ends, table, found, distinct = read(table)
        # Stretches begin at places of their own and have 76 bytes at most, so few of them overlap.
        edges = np.zeros(len(letters) + 1, np.int16)
        if len(found.key):
            codes = codes_of(answers)
            turn = turns_of(table)[np.searchsorted(ends, found.first, side="right")]
            # The sample is the first appearance: stretches are in document order, and sorting is stable.
            again = ((codes[distinct.which] & EARLIER) > 0) | (turn > turn[distinct.sample][distinct.which])
            np.add.at(edges, found.first[again], 1)
            np.add.at(edges, found.first[again] + found.size[again], -1)
            spans = _partial_spans(answers, found, distinct, codes, asked, ~again)
            np.add.at(edges, spans[0], 1)
            np.add.at(edges, spans[1], -1)
        return letters, ends, table, np.cumsum(edges, dtype=np.int16, out=edges)[:-1] > 0

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        letters, ends, table, gone = covered(table, answers)
        starts = ends - np.diff(ends, prepend=0)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        blocks = []
        for at in range(0, len(ends), BLOCK):
            rows = [_what_is_left(letters[a:b], gone[a:b]) for a, b in zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())]
            blocks.append(pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names))
        left = pa.Table.from_batches(blocks)
        return pa.Table.from_arrays(
            [table["doc_id"], *left.columns, *(table[f"kept_{n}"] for n in range(len(keep)))],
            ["doc_id", *names, *(f"kept_{n}" for n in range(len(keep)))],
        )

    keys = placed.groupBy("range").applyInArrow(send_keys, MESSAGE_SCHEMA)
    codes = keys.groupBy("kind", "owner").applyInArrow(answer, MESSAGE_SCHEMA)
    texts = placed.groupBy("range").cogroup(codes.groupBy("range")).applyInArrow(send_texts, MESSAGE_SCHEMA)
    # Codes go on to their range beside the answers on texts.
    parts = texts.groupBy("kind", "owner", F.when(F.col("kind") == "code", F.col("range"))).applyInArrow(answer, MESSAGE_SCHEMA)
    kept = "".join(f", kept_{n} {docs.schema[c].dataType.simpleString()}" for n, c in enumerate(keep))
    cleaned = placed.groupBy("range").cogroup(parts.groupBy("range")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string" + kept
    )
    return cleaned.select(
        original_id(F.col("doc_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text",
        *(F.col(f"kept_{n}").alias(c) for n, c in enumerate(keep)),
    )


def _what_is_left(own: np.ndarray, gone: np.ndarray) -> tuple[int, int, int, str, str]:
    """A document's bytes, how many of them go, in how many runs, and the hash and text of the others."""
    left = own[~gone].tobytes()
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
    return len(own), len(own) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")


def _partial_spans(answers, found, distinct, codes, asked, here) -> tuple[np.ndarray, np.ndarray]:
    """The covered parts of stretches whose first document this is, as starts and ends."""
    begins, stops = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    places = np.argsort(distinct.which, kind="stable")
    counts = np.cumsum(np.bincount(distinct.which, minlength=len(distinct.sample)))
    for r in answers.to_pylist():
        if r["kind"] != "part":
            continue
        numbers = asked(distinct, codes, r["owner"])
        sample = distinct.sample[numbers]
        size = found.size[sample].astype(np.int64)
        covered = np.unpackbits(np.frombuffer(r["data"], np.uint8), count=int(size.sum())).astype(np.int8)
        limits = np.cumsum(size)
        owner_of = np.repeat(np.arange(len(size)), size)
        new = np.append(True, np.diff(owner_of) != 0)
        on = np.flatnonzero((covered == 1) & (new | (np.append(0, covered[:-1]) == 0)))
        off = np.flatnonzero((covered == 1) & (np.append(new[1:], True) | (np.append(covered[1:], 0) == 0))) + 1
        which = owner_of[on]
        base = (limits - size)[which]
        # A stretch may appear several times in its first document.
        last = counts[numbers[which]]
        first = np.where(numbers[which] > 0, counts[numbers[which] - 1], 0)
        times = last - first
        each = np.repeat(np.arange(len(which)), times)
        place = places[np.arange(len(each)) - (np.cumsum(times) - times)[each] + first[each]]
        own = here[place]
        begins.append((found.first[place] + (on - base)[each])[own])
        stops.append((found.first[place] + (off - base)[each])[own])
    return np.concatenate(begins), np.concatenate(stops)
