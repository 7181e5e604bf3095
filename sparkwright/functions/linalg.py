"""Row-wise linear algebra as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(values: Sequence[Column | str], weights: Sequence[float], bias: float | None = None) -> Column:
    """``sum(values[i] * weights[i]) (+ bias)``, unrolled so it compiles to straight-line code."""
    if len(values) != len(weights):
        raise ValueError(f"{len(values)} values but {len(weights)} weights")
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    total = None
    for c, w in zip(cols, weights):
        term = c * F.lit(float(w))
        total = term if total is None else total + term
    if total is None:
        total = F.lit(0.0)
    if bias is not None:
        total = total + F.lit(float(bias))
    return total


def array_dot(arr: Column | str, weights: Sequence[float]) -> Column:
    """Dot product of an ``array<double>`` column with fixed weights (for wide vectors)."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(z: Column | str) -> Column:
    """``1 / (1 + e^-z)``; finite for any finite input (rounds to 0 or 1 far out)."""
    z = F.col(z) if isinstance(z, str) else z
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
