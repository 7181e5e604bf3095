"""Ranges of documents: stretches of the ``doc_id`` order, of about equal size, each fit for one task.

The bounds are fixed numbers, so a document falls into the same range in every pass and after every
recomputation. What ranges must tell each other can then be sent between them in small tables.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20
#: Stands for a null ``doc_id``, which comes before all others.
NULL_ID = -(1 << 63)


class Ranges(NamedTuple):
    """``bounds`` are the smallest ids of the second and later ranges; ``first`` is the smallest id."""

    bounds: np.ndarray
    first: int

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def of(self, doc_id: Column) -> Column:
        """The number of the range that holds an id."""
        bounds = self.bounds

        @F.pandas_udf("int")
        def number(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right").astype(np.int32))

        return number(doc_id)

    def with_successors(self, doc_id: Column) -> Column:
        """The numbers of the ranges that need a document: its own, and the one before if it starts its
        range. The first document of all follows the last one."""
        bounds, first, last = self.bounds, self.first, len(self.bounds)

        @F.pandas_udf("array<int>")
        def numbers(ids: pd.Series) -> pd.Series:
            own = np.searchsorted(bounds, ids.to_numpy(), side="right")
            starts = np.isin(ids.to_numpy(), bounds)
            return pd.Series(
                [[r, r - 1] if s else [r, last] if i == first else [r] for r, s, i in zip(own, starts, ids)]
            )

        return numbers(doc_id)


def key_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long with nulls as NULL_ID, and ``text`` with nulls as empty."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return docs.select(doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def document_ranges(keyed: DataFrame, range_bytes: int = RANGE_BYTES) -> Ranges:
    """Ranges of about ``range_bytes`` of text. ``keyed`` comes from ``key_and_text``."""
    size, first = keyed.agg(F.sum(F.octet_length("text") + 16), F.min("doc_id")).first()
    count = -(-(size or 0) // range_bytes)
    if count < 2:
        return Ranges(np.empty(0, np.int64), first or 0)
    steps = [n / count for n in range(1, count)]
    [found] = keyed.agg(F.percentile_approx("doc_id", steps, max(10_000, 20 * count))).first()
    return Ranges(np.array(sorted({b for b in found if b != first}), dtype=np.int64), first)


def original_id(doc_id: Column) -> Column:
    return F.when(doc_id != NULL_ID, doc_id)
