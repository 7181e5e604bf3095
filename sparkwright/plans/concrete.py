"""Least-squares model of concrete compressive strength.

Training rows are the ``concrete_mixes`` rows whose eight features and strength are all present and
finite, in ``row_no`` order; other rows are set aside with a reason. The model is no-intercept,
unpenalised least squares, validated by contiguous k-fold cross-validation, and it predicts the
``concrete_holdout`` mixes, written one value per line in ``row_no`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.linalg import dot
from sparkwright.operators.evaluation import mean_absolute_error
from sparkwright.operators.prepare import split_features_label as _split
from sparkwright.operators.regression import kfold_mae, kfold_with_full_fit, ols_fit, ols_predict, split_valid_rows
from sparkwright.sources.csv import read_lines, write_lines
from sparkwright.sources.tables import read_table
from sparkwright.workspace import fresh_folder

# The eight mix features in model order, then the label.
FEATURES = ["cement", "slag", "fly_ash", "water", "superplasticizer", "coarse_aggregate", "fine_aggregate", "age_days"]
LABEL = "strength"


def mixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "concrete_mixes")


def holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "concrete_holdout")


def validated_rows(df: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Rows fit for regression; rejected rows ``(row_no, reason)`` go to ``quarantine`` if given."""
    accepted, rejected = split_valid_rows(df, FEATURES + [LABEL])
    if quarantine is not None:
        rejected.select("row_no", "reason").write.mode("errorifexists").parquet(quarantine)
    return accepted


def concrete_row_validation(spark: SparkSession, tables_dir: str, parent: str | None = None) -> DataFrame:
    """Rejected training rows with the reason ('missing_value' or 'not_finite'), as stored in a new
    quarantine table under ``parent`` (default: the checkpoint folder)."""
    quarantine = fresh_folder(spark, "concrete-quarantine", parent)
    validated_rows(mixes(spark, tables_dir), quarantine)
    return spark.read.parquet(quarantine)


CONCRETE_ROW_VALIDATION_SQL = (
    "SELECT row_no, CASE WHEN "
    + " OR ".join(f"{c} IS NULL" for c in FEATURES + [LABEL])
    + " THEN 'missing_value' ELSE 'not_finite' END AS reason FROM concrete_mixes WHERE "
    + " OR ".join(f"{c} IS NULL OR isnan({c}) OR isinf({c})" for c in FEATURES + [LABEL])
)


def split_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mix as ``(row_no, features = the eight values in order with NULLs kept, label)``."""
    return _split(mixes(spark, tables_dir), "row_no", FEATURES, LABEL)


SPLIT_FEATURES_LABEL_SQL = (
    "SELECT row_no, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "] AS features, strength AS label FROM concrete_mixes"
)


def _weights(spark: SparkSession, tables_dir: str):
    return ols_fit(validated_rows(mixes(spark, tables_dir)), FEATURES, LABEL)


def concrete_ols_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-intercept least-squares weight of each feature."""
    w = _weights(spark, tables_dir)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, w)], "feature string, weight double")


def concrete_ols_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted strength of every holdout mix."""
    w = _weights(spark, tables_dir)
    return ols_predict(holdout(spark, tables_dir), FEATURES, list(w)).select("row_no", "prediction")


def concrete_training_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the model on its own training rows."""
    train = validated_rows(mixes(spark, tables_dir))
    w = ols_fit(train, FEATURES, LABEL)
    return mean_absolute_error(train, LABEL, dot(FEATURES, list(w)))


def concrete_holdout_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the predictions against the holdout mixes' true strength."""
    w = _weights(spark, tables_dir)
    return mean_absolute_error(holdout(spark, tables_dir), LABEL, dot(FEATURES, list(w)))


def concrete_kfold_mae(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Contiguous k-fold validation error per fold (no model selection)."""
    train = validated_rows(mixes(spark, tables_dir))
    rows = kfold_mae(train, "row_no", FEATURES, LABEL, k)
    return spark.createDataFrame(rows, "fold int, n_train long, n_valid long, mae double")


def write_holdout_predictions(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write holdout predictions one per line, no header, in ``row_no`` order."""
    preds = concrete_ols_predictions(spark, tables_dir)
    write_lines(preds, ["row_no"], "prediction", path)


def predictions_csv_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the holdout predictions as a line file at ``path`` (which must not exist; default: a
    new folder under the checkpoint folder) and read them back as ``(line_no, prediction)``."""
    path = path or fresh_folder(spark, "concrete-predictions")
    write_holdout_predictions(spark, tables_dir, path)
    return read_lines(spark, path).select("line_no", F.col("value").cast("double").alias("prediction"))


def concrete_strength_regression_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Validate rows, k-fold validation, fit on all rows, training error, write holdout predictions.

    Under ``output`` (which must not exist; default: a new folder under the checkpoint folder) the
    job writes ``rejected/`` (quarantined rows) and ``predictions/`` (one value per line). Returns
    ``(metric, value)`` rows: ``fold_1_mae`` .. ``fold_k_mae`` and ``train_mae``.
    """
    output = output or fresh_folder(spark, "concrete-job")
    train = validated_rows(mixes(spark, tables_dir), f"{output}/rejected")
    folds, w, train_mae = kfold_with_full_fit(train, "row_no", FEATURES, LABEL, k)
    preds = holdout(spark, tables_dir).select("row_no", dot(FEATURES, list(w)).alias("prediction"))
    write_lines(preds, ["row_no"], "prediction", f"{output}/predictions")
    metrics = [(f"fold_{i}_mae", float(m)) for i, _, _, m in folds] + [("train_mae", float(train_mae))]
    return spark.createDataFrame(metrics, "metric string, value double")


# --- the same least squares in plain SQL ---------------------------------------------------------
#
# The normal equations X'X w = X'y are built as an augmented d x (d+1) matrix per group and solved
# by Gauss-Jordan elimination in a recursive query (X'X is positive definite, so no pivoting).

_COLS = FEATURES + [LABEL]
_D = len(FEATURES)

_VALID_SQL = (
    "SELECT * FROM concrete_mixes WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})" for c in _COLS)
)


def _augmented_sums(prefix: str = "") -> str:
    rows = []
    for fi in FEATURES:
        rows.append("[" + ", ".join(f"sum({prefix}{fi} * {prefix}{c})" for c in _COLS) + "]")
    return "[" + ", ".join(rows) + "]"


def _solve_sql(stats_sql: str) -> str:
    """``(g, w)`` for every group ``g`` of ``stats_sql`` (columns ``g``, ``a``: augmented sums)."""
    d, e = _D, _D + 1
    return f"""
WITH RECURSIVE gj(g, k, a) AS (
  SELECT g, 0, a FROM ({stats_sql})
  UNION ALL
  SELECT g, k + 1, list_transform(range({d}), lambda i:
      CASE WHEN i = k THEN list_transform(a[k + 1], lambda v: v / a[k + 1][k + 1])
           ELSE list_transform(range({e}), lambda j: a[i + 1][j + 1] - a[i + 1][k + 1] / a[k + 1][k + 1] * a[k + 1][j + 1])
      END)
  FROM gj WHERE k < {d})
SELECT g, list_transform(range({d}), lambda i: a[i + 1][{e}]) AS w FROM gj WHERE k = {d}
"""


def _dot_sql(row: str, w: str) -> str:
    return " + ".join(f"{row}{c} * {w}[{i + 1}]" for i, c in enumerate(FEATURES))


_WEIGHTS_SQL = _solve_sql(f"SELECT 0 AS g, {_augmented_sums()} AS a FROM ({_VALID_SQL})")

CONCRETE_OLS_WEIGHTS_SQL = (
    f"WITH s AS ({_WEIGHTS_SQL}) SELECT f.name AS feature, s.w[f.pos] AS weight FROM s, "
    "(SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(FEATURES)) + ") t(name, pos)) f"
)

CONCRETE_OLS_PREDICTIONS_SQL = (
    f"WITH s AS ({_WEIGHTS_SQL}) SELECT h.row_no, {_dot_sql('h.', 's.w')} AS prediction FROM concrete_holdout h, s"
)

CONCRETE_TRAINING_MAE_SQL = (
    f"WITH s AS ({_WEIGHTS_SQL}) SELECT CAST(count(*) AS BIGINT) AS n, "
    f"avg(abs(t.strength - ({_dot_sql('t.', 's.w')}))) AS mae FROM ({_VALID_SQL}) t, s"
)

CONCRETE_HOLDOUT_MAE_SQL = (
    f"WITH s AS ({_WEIGHTS_SQL}) SELECT CAST(count(*) AS BIGINT) AS n, "
    f"avg(abs(h.strength - ({_dot_sql('h.', 's.w')}))) AS mae FROM concrete_holdout h, s"
)

PREDICTIONS_CSV_WRITE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS line_no, prediction FROM ("
    + CONCRETE_OLS_PREDICTIONS_SQL + ")"
)

_FOLDED_SQL = (
    f"WITH v AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS pos, count(*) OVER () AS n FROM ({_VALID_SQL})) "
    "SELECT *, CASE WHEN pos < 5 * (n // 5) THEN CAST(pos // (n // 5) AS INTEGER) + 1 ELSE 0 END AS fold FROM v"
)

_FOLD_WEIGHTS_SQL = _solve_sql(
    f"WITH f AS ({_FOLDED_SQL}), "
    f"per AS (SELECT fold, {_augmented_sums()} AS a FROM f GROUP BY fold), "
    f"tot AS (SELECT {_augmented_sums()} AS a FROM f) "
    f"SELECT per.fold AS g, list_transform(range({_D}), lambda r: list_transform(range({_D + 1}), "
    "lambda c: tot.a[r + 1][c + 1] - per.a[r + 1][c + 1])) AS a FROM per, tot WHERE per.fold > 0"
)

CONCRETE_KFOLD_MAE_SQL = (
    f"WITH f AS ({_FOLDED_SQL}), w AS ({_FOLD_WEIGHTS_SQL}) "
    "SELECT CAST(f.fold AS INTEGER) AS fold, CAST(max(f.n) - count(*) AS BIGINT) AS n_train, "
    f"CAST(count(*) AS BIGINT) AS n_valid, avg(abs(f.strength - ({_dot_sql('f.', 'w.w')}))) AS mae "
    "FROM f JOIN w ON f.fold = w.g GROUP BY f.fold"
)

CONCRETE_STRENGTH_REGRESSION_JOB_SQL = (
    f"SELECT 'fold_' || fold || '_mae' AS metric, mae AS value FROM ({CONCRETE_KFOLD_MAE_SQL}) "
    f"UNION ALL SELECT 'train_mae', mae FROM ({CONCRETE_TRAINING_MAE_SQL})"
)
