"""Shards whose files can be skipped by several metadata columns at once.

Sorting by one column lets readers skip files by that column only. Here each column is divided into cells, the
cells of a document are a point in a grid, and documents are sorted along a Hilbert curve through it. Neighbours on
the curve are neighbours in every column, so a run cut from it covers a narrow span of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.ranges import NULL_ID, original_id
from sparkwright.operators.positions import positions_and_count

#: Cells of a column: 2 to this power.
BITS = 6
DIMENSIONS = ("lang", "source", "n_chars")
#: Letters of a text that its order is judged by.
PREFIX = 7


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The places on the Hilbert curve of grid points, given as a column of cell numbers for each dimension.

    From the highest bit down, each level of the curve turns and mirrors what lies below it; the bits that are
    left are then interleaved as a Gray code.
    """
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            upper = x[:, i] >> level & 1 == 1
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(upper, below, swapped)
            x[:, i] ^= swapped
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turned = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turned[:, None]
    place = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | x[:, i] >> level & 1
    return place


def ordered_number(docs: DataFrame, name: str) -> Column:
    """A column as a number in the same order. Texts go by their first letters; null comes first."""
    kind = docs.schema[name].dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, PREFIX)), 2 * PREFIX, "0")
        number = F.conv(start, 16, 10).cast("double") + 1
    else:
        number = F.col(name).cast("double")
    return F.coalesce(number, F.lit(float("-inf")))


def curve_places(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> Column:
    """Each document's place on the curve. The cells of a column hold about equally many documents.

    A value in many documents fills several cells' worth of them and makes one cell. The bounds of the cells, a
    fixed number, are found once on Spark and then stay the same for every task.
    """
    steps = [n / (1 << bits) for n in range(1, 1 << bits)]
    numbers = [ordered_number(docs, name) for name in dimensions]
    found = docs.agg(*[F.percentile_approx(number, steps, 10_000).alias(f"c{n}") for n, number in enumerate(numbers)]).first()
    bounds = [np.unique(b or []) for b in found]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(b, c.to_numpy(), side="right") for b, c in zip(bounds, columns)]
        return pd.Series(hilbert_index(np.column_stack(cells), bits))

    return place(*numbers)


def _in_shards(rows: DataFrame, shards: int, *order: str) -> DataFrame:
    """Add ``shard`` and ``slot``: ``rows`` in the given order, cut into runs of equal length, give or take a row."""
    positioned, count = positions_and_count(rows, order, "_position")
    shard = F.expr(f"int(_position * {shards} div {max(count, 1)})")
    start = F.expr(f"(shard * {count}L + {shards - 1}) div {shards}")
    return positioned.withColumn("shard", shard).withColumn("slot", F.col("_position") - start).drop("_position")


def assign_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``place`` on the curve for every document.

    Shards from 0 on have equal numbers of documents, give or take one; slots count from 0 within a shard. ``size`` is
    the text's UTF-8 bytes and 8 more. Documents at one place follow their ids, so a value in a third of all rows is
    divided like any other. A null text counts as empty, null metadata comes first, and repeated rows each get a slot.
    An empty table gives no rows. ``dimensions`` can be any columns of numbers, times or texts.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), curve_places(docs, dimensions, bits).alias("place"),
    )
    found = _in_shards(placed, shards, "place", "doc_id", "text_crc32", "size")
    return found.select(original_id(F.col("doc_id")).alias("doc_id"), "size", "text_crc32", "shard", "slot", "place")


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = BITS) -> None:
    """Write the documents with all their columns as Parquet, a folder ``shard=<n>`` for each shard.

    Shards and order are those of ``assign_shards``. ``path`` must not exist. If the documents have a column named
    ``shard``, the folders get underscores before that name.
    """
    folder = "shard"
    while folder in docs.columns:
        folder = f"_{folder}"
    text = F.coalesce("text", F.lit(""))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), curve_places(docs, dimensions, bits).alias("place"), doc_id.alias("doc_id"),
        F.crc32(text).alias("text_crc32"), F.octet_length(text).alias("size"),
    )
    found = _in_shards(rows, shards, "place", "doc_id", "text_crc32", "size").sortWithinPartitions("shard", "slot")
    found.select("row.*", F.col("shard").alias(folder)).write.partitionBy(folder).parquet(path)
