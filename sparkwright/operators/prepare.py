"""Preparing labelled text and feature tables: label casts, joins, column choice, describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.parsing import decimal_literal, int_literal

# The six comment labels, in table order.
LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

# A label value that marks a test row nobody scored.
UNSCORED = -1


def cast_labels(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Labels as integers in place; text that is not an integer literal becomes NULL, not an error."""
    return df.withColumns({c: int_literal(c) for c in labels})


def label_join(texts: DataFrame, labels: DataFrame, on: str = "id") -> DataFrame:
    """Inner equi-join of texts with their label rows; the key appears once."""
    return texts.join(labels, on=on, how="inner")


def scored_rows(
    texts: DataFrame, labels: DataFrame, on: str = "id", decide_by: str = "toxic", label_cols: Sequence[str] = LABELS
) -> DataFrame:
    """Texts joined with labels, keeping rows whose ``decide_by`` label is an integer other than -1.

    The one label decides for all of them. The filter runs on the label table before the join.
    """
    keep = labels.where(int_literal(decide_by) != F.lit(UNSCORED))
    return cast_labels(label_join(texts, keep, on), label_cols)


def columns_containing(df: DataFrame, text: str, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns plus every column whose name contains ``text`` (case-sensitive), in order."""
    chosen = [c for c in df.columns if text in c and c not in keep]
    return df.select(*keep, *chosen)


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count of non-NULL values, mean and sample stddev of the numeric values, and
    min and max compared as text. One aggregation pass, then one row per column."""
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        num = decimal_literal(c)
        aggs += [
            F.count(c).cast("long").alias(f"n{i}"),
            F.avg(num).alias(f"m{i}"),
            F.stddev_samp(num).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def split_features_label(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """``(key, features array<double> with NULLs kept in place, label)``."""
    return df.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("features"), F.col(label).alias("label"))


def assemble_features(
    df: DataFrame, columns: Sequence[str], intercept: bool = False, output: str = "features"
) -> DataFrame:
    """Assemble numeric columns into one ML vector, with a constant 1.0 last when ``intercept``.

    A NULL or NaN input value fails the job rather than producing a row.
    """
    inputs = list(columns)
    if intercept:
        df = df.withColumn("_intercept", F.lit(1.0))
        inputs.append("_intercept")
    out = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error").transform(df)
    return out.drop("_intercept") if intercept else out


def vector_mean(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """One row: ``n`` and ``mean``, the element-wise mean of an ML vector column as ``array<double>``.

    ``Summarizer`` keeps one running mean per element in each partition and merges them, so the result
    does not depend on how rows are split. Empty input gives ``n = 0`` and a NULL mean.
    """
    if df.isEmpty():
        # Summarizer refuses empty input; an empty table has no mean.
        return df.sparkSession.createDataFrame([(0, None)], "n long, mean array<double>")
    stats = df.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        Summarizer.mean(F.col(vector_col)).alias("_mean"),
    )
    return stats.select("n", vector_to_array(F.col("_mean"), "float64").alias("mean"))

