"""Phrases whose words occur together more often than chance, per language, with exact counts.

Rabin-Karp fingerprints find the frequent phrases: prefix polynomials over a block of texts give the
fingerprint of every run of words, and a shuffle adds up how often each occurs. Only runs whose fingerprint is
frequent are then written out as text, next to the smallest document that has them. Within a block, the
occurrences of a fingerprint are compared with its first one, and between blocks the text itself is the key.
So two phrases with one fingerprint can cost time, but no count depends on fingerprints being unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.ranges import NULL_ID, original_id
from sparkwright.llm.storage import stored
from sparkwright.llm.words import mixed

#: Bytes of text that are handled together. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Frequent fingerprints are marked in a bitmap of this many bits, whatever their number. A mark that stands for
#: several fingerprints only lets rare phrases through, which the exact counts then remove.
FILTER_BITS = 26
UNKNOWN = "und"
SPACE, STOP = 32, 10
#: A-Z to lower case, tabs to spaces, and all characters that end a piece to one of them.
LETTERS = bytes(
    STOP if chr(b) in ".,;:!?\n\v\f\r" else SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


#: Occurrences ``n`` of a phrase of ``words`` words, and the smallest id of a document that has it.
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64()), ("first_doc", pa.int64())])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Block(NamedTuple):
    """The words of several texts, joined by single spaces, with what is needed to take runs of them."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray  # a number for the piece that each word is in
    texts: np.ndarray  # the text that each word is in
    sums: np.ndarray  # prefix sums of the polynomial over all letters
    back: np.ndarray  # powers that move a polynomial to place 0
    salts: np.ndarray  # a number for the language of each word

    def runs(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words within a piece."""
        last = len(self.starts) - size + 1
        return np.flatnonzero(self.pieces[: max(last, 0)] == self.pieces[size - 1 :]) if last > 0 else np.empty(0, np.int64)

    def fingerprints(self, runs: np.ndarray, size: int) -> np.ndarray:
        start = self.starts[runs]
        return mixed((self.sums[self.ends[runs + size - 1]] - self.sums[start]) * self.back[start] ^ self.salts[runs])


def read_block(texts: list[str], salts: np.ndarray) -> Block:
    """Split texts at ``[.,;:!?\\x0A-\\x0D]`` into pieces and these into words ``[^\\x20\\x09]+``."""
    raw = [t.encode().translate(LETTERS) for t in texts]
    letters = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    in_word = (letters != SPACE) & (letters != STOP)
    edges = np.flatnonzero(np.diff(in_word)) + 1
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(ends[-1] + 1 if len(ends) else 0, SPACE, np.uint8)
    joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(first)), lengths)] = letters[in_word]
    terms = (joined.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(joined) + 1)[1:]
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), first - 1, side="right")
    return Block(
        joined, ends - lengths, ends, np.cumsum(letters == STOP)[first], text,
        np.append(np.uint64(0), np.cumsum(terms)), _powers(INVERSE, len(joined) + 1), salts[text],
    )


def _marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(65 - (8 * len(marks)).bit_length())
    return (marks[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _likely_runs(block: Block, size: int, marks: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words, and their fingerprints, that no bitmap shows to be rare.

    A phrase is at most as frequent as its parts, so both runs that are one word shorter must be marked.
    """
    runs = block.runs(size)
    if size - 1 in marks:
        shorter = np.zeros(len(block.starts), bool)
        all_shorter = block.runs(size - 1)
        shorter[all_shorter] = _marked(marks[size - 1], block.fingerprints(all_shorter, size - 1))
        runs = runs[shorter[runs] & shorter[runs + 1]]
    prints = block.fingerprints(runs, size)
    if size in marks:
        kept = _marked(marks[size], prints)
        runs, prints = runs[kept], prints[kept]
    return runs, prints


class Texts(NamedTuple):
    """A block with the ids and languages of its texts, in ascending order of the ids."""

    ids: np.ndarray
    languages: pa.Array
    words: Block


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Texts]:
    """About ``size`` bytes of text at a time. The columns are id, language and text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
        cuts = np.searchsorted(ends, np.arange(size, ends[-1] if len(ends) else 0, size), side="right")
        bounds = np.unique([0, *cuts, batch.num_rows])
        for start, end in zip(bounds[:-1], bounds[1:]):
            part = batch.slice(start, end - start)
            part = part.take(pc.sort_indices(part.column(0)))
            names = part.column(1).to_pylist()
            salts = mixed(np.array([crc32(name.encode()) for name in names], np.uint64))
            yield Texts(part.column(0).to_numpy(), part.column(1), read_block(part.column(2).to_pylist(), salts))


def _letters(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all letters of several stretches, one stretch after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _counts(block: Texts, runs: np.ndarray, prints: np.ndarray, size: int) -> pa.RecordBatch:
    """How often each phrase among ``runs`` occurs, as text, with the smallest id that has it."""
    words = block.words
    _, first, same, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    starts, lengths = words.starts[runs], words.ends[runs + size - 1] - words.starts[runs]
    alike = (lengths == lengths[first[same]]) & (words.salts[runs] == words.salts[runs[first[same]]])
    places = np.flatnonzero(alike)
    letters = _letters(starts[places], lengths[places])
    equal = words.letters[letters] == words.letters[_letters(starts[first[same[places]]], lengths[places])]
    if len(places):
        alike[places] = np.logical_and.reduceat(equal, np.cumsum(lengths[places]) - lengths[places])
    # Runs that differ from the first one with their fingerprint count for themselves.
    others = np.flatnonzero(~alike)
    np.subtract.at(n, same[others], 1)
    first, n = np.append(first, others), np.append(n, np.ones(len(others), n.dtype))
    starts, lengths, text = starts[first], lengths[first], words.texts[runs[first]]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    data = words.letters[_letters(starts, lengths)]
    phrases = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
    columns = [block.languages.take(pa.array(text)), phrases, pa.array(np.full(len(first), size, np.int32)), pa.array(n), pa.array(block.ids[text])]
    return pa.RecordBatch.from_arrays(columns, COUNTS.names)


def _frequent(texts: DataFrame, size: int, marks: dict[int, np.ndarray], least: int, block_bytes: int) -> np.ndarray:
    """A bitmap of the fingerprints of phrases of ``size`` words that occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            prints, n = np.unique(_likely_runs(block.words, size, marks)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], ["print", "n"])

    counted = texts.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    bits = counted.groupBy(F.shiftright(place, 3).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (place % 8).cast("int"))).alias("bits"))
    found = bits.toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bitmap


def phrase_counts(docs: DataFrame, max_words: int = 3, least: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``n`` and ``first_doc`` of all words and of all frequent phrases.

    Phrases have up to ``max_words`` words of one piece and occur ``least`` times or more in their language.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
    )
    marks: dict[int, np.ndarray] = {}
    for size in range(2, max_words + 1):
        marks[size] = _frequent(texts, size, marks, least, block_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            for size in range(1, max_words + 1):
                yield _counts(block, *_likely_runs(block.words, size, shared.value), size)

    schema = "lang string, phrase string, words int, n long, first_doc long"
    counts = texts.mapInArrow(count, schema).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"), F.min("first_doc").alias("first_doc"))
    return counts.where((F.col("words") == 1) | (F.col("n") >= least)).withColumn("first_doc", original_id(F.col("first_doc")))


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2_000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words occur together than apart.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored. A null language counts as
    ``und``, a null text as empty, and repeated rows count as often as they occur. For a phrase that occurs
    ``a`` times and a cut into parts that occur ``l`` and ``r`` times, the score is ``floor(1000000 a a / (l r))``;
    the cut with the lowest score counts. Phrases go if a longer one around them has ``covered`` percent of their
    occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language),
    ``score`` and ``first_doc``, the smallest id of a document with the phrase. An empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, max_words, least), "phrase-counts")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    size = F.col("words")
    lengths = F.sequence(F.lit(2), size - 1)
    inner = phrases.where("words > 2").select("lang", "a", "phrase", "words", F.explode(lengths).alias("_size"))
    inner = inner.select("lang", "a", "phrase", "_size", F.explode(F.sequence(F.lit(1), size - F.col("_size") + 1)).alias("_at"))
    longer = inner.groupBy("lang", _part(F.col("_at"), F.col("_size")).alias("phrase")).agg(F.max("a").alias("_longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < covered * F.col("a"), F.lit(True)))

    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cuts = free.select("lang", "phrase", "words", "a", "first_doc", cut)
    cuts = cuts.withColumns({"_left": _part(F.lit(1), F.col("k")), "_right": _part(F.col("k") + 1, size)})
    part = counts.select("lang", "phrase", "n")
    cuts = cuts.join(part.toDF("lang", "_left", "l"), ["lang", "_left"]).join(part.toDF("lang", "_right", "r"), ["lang", "_right"])
    # Products of two counts can pass 64 bits.
    score = F.expr("CAST(1000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "first_doc").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score", "first_doc")
