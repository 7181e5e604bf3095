"""Least squares without intercept from sufficient statistics, k-fold validation and row checks.

``X'X`` and ``X'y`` are sums over rows, so one aggregation (partial sums on every executor, a handful
of numbers per partition through the shuffle) gives everything a fit needs, and the driver solves a
d x d system. Fold statistics come from the same pass grouped by fold: the training statistics of
fold i are the totals minus fold i's sums, so k folds cost one pass, not k fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.linalg import dot
from sparkwright.operators.positions import positions_and_count


def _gram_aggs(features: Sequence[str], label: str) -> list[Column]:
    d = len(features)
    aggs = [F.count(F.lit(1)).cast("long").alias("n")]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(F.col(features[i]) * F.col(label)).alias(f"xy_{i}"))
    return aggs


def _unpack(row, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return int(row["n"] or 0), xtx, xty


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """The least-squares weights for the given ``X'X`` and ``X'y``; raises if the system is singular."""
    if not np.all(np.isfinite(xtx)) or not np.all(np.isfinite(xty)):
        raise ValueError("non-finite sums in the normal equations")
    return np.linalg.solve(xtx, xty)


def ols_fit(df: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
    """No-intercept, unpenalised least-squares weights: the solution of ``X'X w = X'y``."""
    n, xtx, xty = _unpack(df.agg(*_gram_aggs(features, label)).first(), len(features))
    if n == 0:
        raise ValueError("cannot fit on empty input")
    return solve_normal_equations(xtx, xty)


def ols_predict(df: DataFrame, features: Sequence[str], weights: Sequence[float], out: str = "prediction") -> DataFrame:
    """Add ``out = x . w`` (no intercept)."""
    return df.withColumn(out, dot(list(features), list(weights)))


def contiguous_folds(df: DataFrame, order: str, k: int, fold: str = "fold") -> tuple[DataFrame, int]:
    """Add ``fold`` (1..k, or 0 for rows that only train) from each row's position in ``order``.

    With ``step = n div k``, fold i validates positions ``[(i-1) step, i step)``; the last ``n mod k``
    rows are in no validation fold. Requires ``2 <= k <= n``. Returns the frame and ``n``.
    """
    positioned, n = positions_and_count(df, [order], "_pos")
    if not 2 <= k <= n:
        raise ValueError(f"need 2 <= k <= n, got k={k}, n={n}")
    step = n // k
    f = F.when(F.col("_pos") < k * step, (F.col("_pos") / F.lit(step)).cast("int") + 1).otherwise(F.lit(0))
    return positioned.withColumn(fold, f).drop("_pos"), n


def kfold_with_full_fit(
    df: DataFrame, order: str, features: Sequence[str], label: str, k: int = 5
) -> tuple[list[tuple[int, int, int, float]], np.ndarray, float]:
    """k-fold validation and the fit on all rows from the same two passes.

    Returns ``[(fold, n_train, n_valid, mae)]``, the weights fitted on all rows and their mean
    absolute error on all rows. One pass gathers per-fold sums (their total is the full fit's
    statistics); the k + 1 systems are solved on the driver; a second pass scores every row with
    its fold's weights and with the full weights inside one expression (no join).
    """
    folded, n = contiguous_folds(df, order, k)
    d = len(features)
    per_fold = {r["fold"]: _unpack(r, d) for r in folded.groupBy("fold").agg(*_gram_aggs(features, label)).collect()}
    total_xtx = sum(v[1] for v in per_fold.values())
    total_xty = sum(v[2] for v in per_fold.values())
    full = solve_normal_equations(total_xtx, total_xty)
    weights = {}
    for i in range(1, k + 1):
        _, xtx, xty = per_fold[i]
        weights[i] = solve_normal_equations(total_xtx - xtx, total_xty - xty)
    pred = None
    for i in range(1, k + 1):
        expr = dot(list(features), list(weights[i]))
        pred = F.when(F.col("fold") == i, expr) if pred is None else pred.when(F.col("fold") == i, expr)
    y = F.col(label)
    errors = {
        r["fold"]: (r["fold_err"], r["full_err"])
        for r in folded.groupBy("fold")
        .agg(
            F.sum(F.abs(y - pred)).alias("fold_err"),
            F.sum(F.abs(y - dot(list(features), list(full)))).alias("full_err"),
        )
        .collect()
    }
    folds = [(i, n - per_fold[i][0], per_fold[i][0], float(errors[i][0]) / per_fold[i][0]) for i in range(1, k + 1)]
    train_mae = sum(e[1] for e in errors.values()) / n
    return folds, full, float(train_mae)


def kfold_mae(df: DataFrame, order: str, features: Sequence[str], label: str, k: int = 5) -> list[tuple[int, int, int, float]]:
    """Per fold: ``(fold, n_train, n_valid, mae)`` of a least-squares fit on the other rows."""
    return kfold_with_full_fit(df, order, features, label, k)[0]


def reject_reason(columns: Sequence[str]) -> Column:
    """'missing_value' if any column is NULL, else 'not_finite' if any is NaN or infinite, else NULL."""
    missing = None
    bad = None
    for c in columns:
        m = F.col(c).isNull()
        b = F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
        missing = m if missing is None else missing | m
        bad = b if bad is None else bad | b
    return F.when(missing, F.lit("missing_value")).when(bad, F.lit("not_finite"))


def split_valid_rows(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rejected rows carry ``reason``; accepted rows have every column finite."""
    tagged = df.withColumn("reason", reject_reason(columns))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
