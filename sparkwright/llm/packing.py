"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents are range-sorted by length, longest first, which numbers them all. The sweep then goes down
the lengths. All documents of one length are matched at once with their successor among the gaps, the
smallest gap that holds them; where several want the same gap, the lower rank gets it. The gaps are
updated and the next length follows. Both sorted orders are run-length coded: a document's length and
a gap are at most the sequence length, so the sweep needs the count of each length only, never the
documents. Every document finds its place from its rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.llm.token_ids import token_batches
from sparkwright.operators.positions import with_positions

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, forget: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens. Only longer documents are cut; of their
    pieces all but the first are full.

    Encoding and cutting are one step, so each task needs one Python worker and not two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in token_batches(batches, shared.value, end_id, forget):
            rows: list[tuple] = []
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(packed, "<u2").astype("<u4")
                first = len(ids) % capacity or min(capacity, len(ids))
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents go, as rows (first rank, first sequence, offset) in ascending rank.

    From a row's first rank to the next row's, ranks and sequences go up together. ``counts`` has the
    number of documents of each length. Ranks follow descending length.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # gap -> runs (first sequence, how many)
    runs: list[tuple[int, int, int]] = []
    rank = opened = 0
    for length in sorted(counts, reverse=True):
        left, gap = counts[length], length
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if gaps[gap]:
                sequence, many = gaps[gap].pop()
            else:
                sequence, many = opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            # Sequences that take as many documents of this length as fit, then one that takes the rest.
            for first, some, take in ((sequence, full, each), (sequence + full, 1, left - full * each)):
                if some and take and first < sequence + many:
                    for n in range(take):
                        runs.append((rank, first, capacity - gap + n * length))
                        rank += some
                    left -= some * take
                    gaps[gap - take * length].append((first, some))
                    sequence, many = first + some, many - (first + some - sequence)
            if many:
                gaps[gap].append((sequence, many))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def pack_best_fit(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, forget: bool = False
) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as best-fit can.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there). Null and empty texts
    are one end id. Repeated rows are packed once each. An empty table gives no rows.
    ``forget`` empties the workers' token caches after each task, for when other stages need the memory.
    """
    # Range partitioning reads its input twice, to sample it first. The texts are encoded once.
    pieces = stored(cut_pieces(docs, vocabulary, capacity, end_id, forget), "pieces")
    # The last key spreads equal rows, which a range could not part otherwise.
    order = [F.col("length").desc(), "doc_id", "piece", "_row"]
    ranked = with_positions(pieces.withColumn("_row", F.monotonically_increasing_id()), order, "_rank")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    runs = best_fit_runs(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            run = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 1] + rank - run[:, 0]), pa.array(run[:, 2])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    placed = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "_rank")
    return placed.mapInArrow(place, PIECES_SCHEMA + ", sequence_id long, offset long")
