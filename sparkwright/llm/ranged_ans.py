"""Token ids on disk, entropy-coded with a static range asymmetric numeral system (rANS).

A stretch of documents forms a segment. Its blocks share one frequency table and are coded
independently. A block is dealt out to interleaved lanes, each with its own coder state, so that one
NumPy step codes a token of every lane. The lanes' states and the place of each block's words are its
checkpoint: a reader can start at any block. A checksum of its ids closes every block.

The segments are rows of a Parquet table, in ascending ``doc_id`` order within and across the files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE_BITS = 20
#: States stay in [2^31, 2^63); a step moves at most one 32-bit word.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
MASK = np.uint64((1 << SCALE_BITS) - 1)

BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 21
MOST_LANES = 4096

SEGMENT_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<int>, symbols binary, frequencies binary,"
    " blocks array<struct<n_tokens:int,lanes:int,states:binary,words:binary,crc32:long>>"
)
DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, scaled to sum to 2^20 with at least 1 each."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts[symbols] * (total - len(symbols)) // max(1, counts.sum()))
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u2"), scaled.astype("<u4")


def encode_block(ids: np.ndarray, frequency: np.ndarray, before: np.ndarray) -> dict:
    """``frequency`` and ``before`` (the sum of the frequencies of smaller ids) are indexed by id."""
    lanes = max(1, min(MOST_LANES, len(ids) // 64))
    state = np.full(lanes, LOW, np.uint64)
    words: list[np.ndarray] = []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):  # the reader goes forwards
        step = ids[at : at + lanes]
        x, f = state[: len(step)], frequency[step]
        full = (x >> np.uint64(63 - SCALE_BITS)) >= f
        if full.any():
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
        whole, rest = np.divmod(x, f)
        state[: len(step)] = (whole << SCALE) + rest + before[step]
    return {
        "n_tokens": len(ids),
        "lanes": lanes,
        "states": state.astype("<u8").tobytes(),
        "words": b"".join(w.tobytes() for w in reversed(words)),
        "crc32": zlib.crc32(ids.astype("<u4")),
    }


def decode_block(block: dict, frequency: np.ndarray, before: np.ndarray, id_at: np.ndarray) -> np.ndarray:
    n, lanes = block["n_tokens"], block["lanes"]
    state = np.frombuffer(block["states"], "<u8").copy()
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    ids, read = np.empty(n, np.uint16), 0
    for at in range(0, n, lanes):
        x = state[: n - at]
        slot = x & MASK
        step = id_at[slot]
        ids[at : at + lanes] = step
        x = frequency[step] * (x >> SCALE) + slot - before[step]
        low = np.flatnonzero(x < LOW)
        if len(low):
            x[low] = (x[low] << WORD) | words[read : read + len(low)]
            read += len(low)
        state[: len(step)] = x
    if zlib.crc32(ids.astype("<u4")) != block["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def _by_id(symbols: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    frequency, before = np.zeros((2, int(symbols[-1]) + 1), np.uint64)
    frequency[symbols] = frequencies
    before[symbols] = np.cumsum(frequencies, dtype=np.uint64) - frequencies
    return frequency, before


def encode_segment(doc_ids: list[int | None], packed: list[bytes]) -> dict:
    """A segment of documents whose ids are packed unsigned 16-bit numbers."""
    ids = np.frombuffer(b"".join(packed), "<u2")
    symbols, frequencies = frequency_table(ids)
    frequency, before = _by_id(symbols, frequencies)
    return {
        "n_tokens": len(ids),
        "doc_ids": doc_ids,
        "lengths": [len(p) // 2 for p in packed],
        "symbols": zlib.compress(symbols.tobytes(), 1),
        "frequencies": zlib.compress(frequencies.tobytes(), 1),
        "blocks": [
            encode_block(ids[at : at + BLOCK_TOKENS], frequency, before) for at in range(0, len(ids), BLOCK_TOKENS)
        ],
    }


def decode_segment(segment: dict) -> np.ndarray:
    """All ids of a segment; ``lengths`` says where its documents end."""
    symbols = np.frombuffer(zlib.decompress(segment["symbols"]), "<u2")
    frequencies = np.frombuffer(zlib.decompress(segment["frequencies"]), "<u4")
    frequency, before = _by_id(symbols, frequencies)
    id_at = np.repeat(symbols, frequencies)
    return np.concatenate([decode_block(b, frequency, before, id_at) for b in segment["blocks"]])


def in_order(docs: DataFrame) -> DataFrame:
    """Documents in ascending ``doc_id`` order within and across partitions, null ids first.

    Rows that share a ``doc_id`` keep no particular order among themselves. Range partitioning reads its
    input twice, to sample it first, so it comes before the texts are encoded.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids`` (packed, never empty) to a new folder, in the order that they have.

    ``tokens`` comes from ``token_table`` over documents that ``in_order`` has sorted.
    """
    schema = pa.schema(
        [("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
         ("lengths", pa.list_(pa.int32())), ("symbols", pa.binary()), ("frequencies", pa.binary()),
         ("blocks", pa.list_(pa.struct([("n_tokens", pa.int32()), ("lanes", pa.int32()), ("states", pa.binary()),
                                        ("words", pa.binary()), ("crc32", pa.int64())])))]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, packed, size, start, part = [], [], 0, 0, 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "start": start} | encode_segment(doc_ids, packed)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for part, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                packed.append(ids)
                size += len(ids) // 2
                if size >= SEGMENT_TOKENS:
                    yield finished()
                    doc_ids, packed, size, start = [], [], 0, start + size
        if packed:
            yield finished()

    rows = tokens.select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    rows.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files and return per document ``doc_id``, ``start`` (the ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers)."""
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One number per written part: what lies before it.
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    parts = sorted(sizes)
    before = dict(zip(parts, np.cumsum([0, *(sizes[p] for p in parts)]).tolist()))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                [row] = batch.slice(at, 1).to_pylist()
                ids = decode_segment(row).astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                begins = ends - row["lengths"]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                first = before[row["part"]] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + first), pa.array(ends - begins),
                     pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.mapInArrow(digests, DIGEST_SCHEMA)
