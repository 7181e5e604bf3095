"""Mergeable count, mean and variance summaries.

A partial summary ``(n, mean, variance)`` is computed per chunk of the input (an export file, a day)
with Spark's partial/final aggregation, so a hot chunk is pre-aggregated on every executor before the
shuffle. Stored partials are merged without the raw rows:

    n = sum n_i
    mean = sum n_i * mean_i / n
    variance = [sum (n_i - 1) s_i^2 + sum n_i (mean_i - mean)^2] / (n - ddof)

which equals one pass over all values for any split into chunks. The merge centres on the merged
mean rather than expanding squares, so it stays accurate when the mean is large against the spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.workspace import checkpoint_root


def column_moments(df: DataFrame, value: str | Column) -> DataFrame:
    """One pass: n, mean, sample and population variance of the non-NULL values."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(
        F.count(v).cast("long").alias("n"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var_samp"),
        F.var_pop(v).alias("var_pop"),
    )


def partial_moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """One row per group with at least one non-NULL value: ``by..., n, mean, variance``.

    ``variance`` has divisor ``n - 1`` and is NULL for a one-value group.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(value).cast("long").alias("n"),
            F.avg(value).alias("mean"),
            F.var_samp(value).alias("variance"),
        )
    )


def _merged(partials: DataFrame, by: Sequence[str], mean: Column, ddof: int, formula: str) -> DataFrame:
    n_i, mean_i = F.col("n"), F.col("mean")
    var_i = F.coalesce(F.col("variance"), F.lit(0.0))
    n = F.sum(n_i)
    if formula == "exact":
        within = F.sum((n_i - 1) * var_i)
        between = F.sum(n_i * (mean_i - mean) * (mean_i - mean))
        variance = F.when(n > ddof, (within + between) / (n - F.lit(ddof)))
    elif formula == "legacy":
        spread = F.sum(n_i * (var_i + (mean_i - mean) * (mean_i - mean)))
        variance = F.when(n > 0, spread / n)
    else:
        raise ValueError(f"unknown merge formula {formula!r}")
    grouped = partials.groupBy(*by) if by else partials
    return grouped.agg(
        n.cast("long").alias("n"),
        (F.sum(n_i * mean_i) / n).alias("mean"),
        variance.alias("variance"),
    )


def merge_moments(
    partials: DataFrame, by: Sequence[str] = (), ddof: int = 1, formula: str = "exact"
) -> DataFrame:
    """Merge partial summaries ``(by..., n, mean, variance)`` into one row per group.

    ``formula='exact'`` gives the variance with divisor ``n - ddof``. ``formula='legacy'`` keeps
    the older merge ``sum n_i (s_i^2 + (mean_i - mean)^2) / n``, which mixes sample and population
    formulas and depends on the chunking; it exists to compare with results computed that way.
    Empty input gives ``n = 0`` (or no rows when grouped) and NULL mean and variance.
    """
    by = list(by)
    # The merge reads the partials twice (merged mean, then centred sums). Checkpointing the small
    # partials table keeps the raw rows behind it from being scanned twice.
    checkpoint_root(partials.sparkSession)
    partials = partials.where(F.col("n") > 0).checkpoint(eager=True)
    if not by:
        # The merged mean is one number; fetch it, then centre every partial on it in a second pass
        # over the (small) partials table.
        row = partials.agg(
            F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")
        ).first()
        mean = F.lit(row["mean"]).cast("double")
        out = _merged(partials, by, mean, ddof, formula)
        return out.select(F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean", "variance")
    # A window keeps the rows of a null group, which a join on the group would lose.
    group = Window.partitionBy(*by)
    merged_mean = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    return _merged(partials.withColumn("_merged_mean", merged_mean), by, F.col("_merged_mean"), ddof, formula)
