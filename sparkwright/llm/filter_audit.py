"""What each document filter removes in every order of the filters, and what it is worth on its own.

Filters that overlap hide each other's work: the first one removes what the next would have removed too. All a
part of the corpus has to give for this audit is how many documents fail each set of filters, so texts are read
once. Coalitions of filters follow from these counts, the steps of every order from differences between them, and
Shapley values from the weighted least-squares problem that defines them, solved in whole fractions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ranges import NULL_ID
from sparkwright.llm.storage import stored

FILTERS = "ABCDE"
UPPER_CASE = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
TEXTS_AT_ONCE = 1_000


def failed_conditions(text: str) -> int:
    """A bit for each condition on the text alone that it fails, the first filter's lowest.

    A: under 200 words. B: fewer than half of the words are distinct. C: more than 2% of the characters are
    A-Z. D: it has one of ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()
    upper = len(raw) - len(raw.translate(None, UPPER_CASE))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * upper > 2 * len(text)) << 2
        | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3
    )


def judge_documents(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` for every document: a bit for each failed filter, A the lowest.

    Filter E fails documents whose text a smaller ``doc_id`` has too; a null id comes before all others. Null texts
    and parts count as empty. The smallest id of each text is found after a first reduction on every executor,
    so a text in a third of all rows makes no large group.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                texts = rows.column(2).to_pylist()
                fails = pa.array([failed_conditions(t) for t in texts], pa.int32())
                digests = pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], fails, digests], ["doc_id", "part", "fails", "digest"])

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"),
    )
    judged = stored(rows.mapInArrow(judge, "doc_id long, part string, fails int, digest binary"), "judged-documents")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    again = F.when(F.col("_first").isNull(), F.lit(16)).otherwise(F.lit(0))
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("fails") + again).alias("fails"))


def shapley_values(worth: Sequence[int], players: int) -> list[Fraction]:
    """Each player's Shapley value, where ``worth[s]`` belongs to the players whose bits are in ``s``.

    The values are the additive worths that fit all coalitions best by least squares, where a coalition of k
    weighs ``(players - 1) / (comb(players, k) k (players - k))``, and add up to the worth of all players.
    """
    everyone = (1 << players) - 1
    if players == 1:
        return [Fraction(worth[1] - worth[0])]
    # One row for each player, and one for the total with its multiplier.
    rows = [[Fraction(0)] * (players + 2) for _ in range(players + 1)]
    for s in range(1, everyone):
        k = s.bit_count()
        weight = Fraction(players - 1, comb(players, k) * k * (players - k))
        members = [i for i in range(players) if s >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (worth[s] - worth[0])
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][-1] = Fraction(worth[everyone] - worth[0])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [rows[i][-1] for i in range(players)]


REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _report(part: str, cells: dict[int, tuple[int, int, int]], filters: str) -> Iterator[tuple]:
    """All steps of all orders. ``cells`` has the documents, good ones and toxic ones for each set of failed filters."""
    coalitions = range(1 << len(filters))
    removed, good, toxic = ([sum(c[n] for s, c in cells.items() if s & team) for team in coalitions] for n in range(3))
    total = sum(c[0] for c in cells.values())
    shares = [int(v * factorial(len(filters))) for v in shapley_values(removed, len(filters))]
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (
                part, "".join(filters[j] for j in order), step, total - removed[after], here, removed[1 << i] - here,
                cells.get(1 << i, (0,))[0], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            )
            before = after


def audit_filters(judged: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of ``filters``, for each part: see ``REPORT``.

    ``judged`` comes from ``judge_documents`` or has the same columns for other filters (one letter each, few enough
    to list their orders). ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without a row there are
    neither good nor toxic, and repeated rows count once. ``removed`` and ``kept`` are documents at and after the
    step; ``redundant`` ones fail its filter but were gone before; ``unique_fails`` fail no other filter. ``shapley``
    is what the filter removes in all orders together. Repeated documents each count. An empty table gives no rows.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    cells = judged.join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def report(part: pa.Table) -> pa.Table:
        counts = {r["fails"]: (r["n"], r["good"], r["toxic"]) for r in part.to_pylist()}
        rows = list(_report(part.column("part")[0].as_py(), counts, filters))
        names = [c.split()[0] for c in REPORT.split(", ")]
        return pa.table(list(map(pa.array, zip(*rows))), names=names).set_column(2, "step", pa.array([r[2] for r in rows], pa.int32()))

    # A part has one row for each set of failed filters.
    return cells.groupBy("part").applyInArrow(report, REPORT)
