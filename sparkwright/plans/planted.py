"""Linear and logistic models on planted points (``x1, x2, x3`` with known-weight labels).

``y_linear`` is a linear function of the coordinates plus a bias and tiny noise; ``p_logistic`` is a
logistic probability of another linear function. These jobs fit the gradient-descent estimators,
score with given weights, save and reload models and pipelines, and expose a model to SQL.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.linalg import dot, sigmoid
from sparkwright.operators.gradient import (
    LinearGDModel,
    LinearGDRegression,
    LogisticGDModel,
    LogisticGDRegression,
)
from sparkwright.operators.prepare import assemble_features, vector_mean
from sparkwright.sources.tables import read_table
from sparkwright.workspace import fresh_folder

COORDS = ["x1", "x2", "x3"]
COEFFICIENTS = COORDS + ["bias"]


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "planted_points")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=COORDS, outputCol="features", handleInvalid="error")


def _coefficients(spark: SparkSession, model) -> DataFrame:
    values = list(model.weights) + [model.bias]
    return spark.createDataFrame(list(zip(COEFFICIENTS, map(float, values))), "coefficient string, value double")


def assemble_planted_features(spark: SparkSession, tables_dir: str, intercept: bool = True) -> DataFrame:
    """``(point_id, features = [x1, x2, x3, 1.0], label = y_linear)``; a NULL coordinate fails."""
    df = assemble_features(points(spark, tables_dir), COORDS, intercept=intercept)
    return df.select("point_id", vector_to_array("features", "float64").alias("features"), F.col("y_linear").alias("label"))


ASSEMBLE_PLANTED_FEATURES_SQL = "SELECT point_id, [x1, x2, x3, 1.0::DOUBLE] AS features, y_linear AS label FROM planted_points"


def planted_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and element-wise mean of the ``[x1, x2, x3]`` vectors (NULL mean for no rows)."""
    return vector_mean(assembler().transform(points(spark, tables_dir)), "features")


PLANTED_FEATURE_MEANS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n, [avg(x1), avg(x2), avg(x3)] AS mean FROM planted_points"


def planted_dot_product(spark: SparkSession, tables_dir: str, weights=(2.1, 0.4, -0.5)) -> DataFrame:
    """Dot product of every point with fixed weights (no bias)."""
    return points(spark, tables_dir).select("point_id", dot(COORDS, list(weights)).alias("dot"))


PLANTED_DOT_PRODUCT_SQL = "SELECT point_id, x1 * 2.1 + x2 * 0.4 + x3 * -0.5 AS dot FROM planted_points"


def planted_sigmoid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic sigmoid of ``y_linear`` for every point."""
    return points(spark, tables_dir).select("point_id", sigmoid("y_linear").alias("score"))


PLANTED_SIGMOID_SCORES_SQL = "SELECT point_id, 1.0 / (1.0 + exp(-y_linear)) AS score FROM planted_points"


def planted_linear_predict(spark: SparkSession, tables_dir: str, weights=(2.1, 0.4, -0.5), bias: float = 1.0) -> DataFrame:
    """Score points with a linear model built from given weights and bias."""
    model = LinearGDModel(weights=list(weights), bias=bias)
    scored = model.transform(assembler().transform(points(spark, tables_dir)))
    return scored.select("point_id", "prediction")


PLANTED_LINEAR_PREDICT_SQL = "SELECT point_id, x1 * 2.1 + x2 * 0.4 + x3 * -0.5 + 1.0 AS prediction FROM planted_points"


def planted_logistic_predict(spark: SparkSession, tables_dir: str, weights=(2.7, -2.3, 0.3, 1.0)) -> DataFrame:
    """Score points with a logistic model from given weights, the bias last (no threshold)."""
    model = LogisticGDModel(weights=list(weights[:-1]), bias=weights[-1])
    scored = model.transform(assembler().transform(points(spark, tables_dir)))
    return scored.select("point_id", F.col("prediction").alias("probability"))


PLANTED_LOGISTIC_PREDICT_SQL = (
    "SELECT point_id, 1.0 / (1.0 + exp(-(x1 * 2.7 + x2 * -2.3 + x3 * 0.3 + 1.0))) AS probability FROM planted_points"
)


def model_sql_function(spark: SparkSession, tables_dir: str, name: str = "planted_linear_model") -> DataFrame:
    """A linear model with given weights registered as a SQL function and applied in SQL."""
    LinearGDModel(weights=[2.1, 0.4, -0.5], bias=1.0).register_sql_function(spark, name)
    # A view name of its own, so no table or view of the caller's session is shadowed.
    view = f"planted_points_{uuid.uuid4().hex[:12]}"
    points(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT point_id, {name}(array(x1, x2, x3)) AS prediction FROM {view}")


MODEL_SQL_FUNCTION_SQL = PLANTED_LINEAR_PREDICT_SQL


def linear_gd_estimator_fit(spark: SparkSession, tables_dir: str, max_iter: int = 1500, step: float = 0.05) -> DataFrame:
    """Weights and bias of the linear estimator on ``y_linear`` after exactly ``max_iter`` steps."""
    data = assembler().transform(points(spark, tables_dir))
    model = LinearGDRegression(labelCol="y_linear", maxIter=max_iter, stepSize=step).fit(data)
    return _coefficients(spark, model)


def fit_logistic(points_df: DataFrame, label: str, max_iter: int = 1000, step: float = 0.75) -> DataFrame:
    """Weights (bias last) of the logistic estimator on points ``x1``, ``x2``, ``x3`` with fractional labels."""
    model = LogisticGDRegression(labelCol=label, maxIter=max_iter, stepSize=step).fit(assembler().transform(points_df))
    return _coefficients(points_df.sparkSession, model)


def logistic_gd_estimator_fit(spark: SparkSession, tables_dir: str, max_iter: int = 1000, step: float = 0.75) -> DataFrame:
    """Weights (bias last) of the logistic estimator on the fractional ``p_logistic`` labels."""
    return fit_logistic(points(spark, tables_dir), "p_logistic", max_iter, step)


def _roundtrip(spark: SparkSession, tables_dir: str, estimator, folder: str) -> tuple[DataFrame, DataFrame]:
    chain = Pipeline(stages=[assembler(), estimator])
    chain.write().overwrite().save(f"{folder}/chain")
    loaded = Pipeline.load(f"{folder}/chain")
    data = points(spark, tables_dir)
    fitted = loaded.fit(data)
    fitted.write().overwrite().save(f"{folder}/model")
    reloaded = PipelineModel.load(f"{folder}/model")
    return fitted.transform(data), reloaded.transform(data)


def linear_gd_saved_model_roundtrip(spark: SparkSession, tables_dir: str, parent: str | None = None) -> DataFrame:
    """Save an unfitted assembler + linear estimator chain, reload, fit, save, reload and score.

    Saves go to a new folder under ``parent`` (default: the checkpoint folder)."""
    folder = fresh_folder(spark, "linear-chain", parent)
    _, scored = _roundtrip(spark, tables_dir, LinearGDRegression(labelCol="y_linear", maxIter=100, stepSize=1.0), folder)
    return scored.select("point_id", "prediction")


def logistic_gd_saved_model_roundtrip(spark: SparkSession, tables_dir: str, parent: str | None = None) -> DataFrame:
    """Save an unfitted assembler + logistic estimator chain, reload, fit, save, reload and score.

    Saves go to a new folder under ``parent`` (default: the checkpoint folder)."""
    folder = fresh_folder(spark, "logistic-chain", parent)
    estimator = LogisticGDRegression(labelCol="p_logistic", predictionCol="probability")
    _, scored = _roundtrip(spark, tables_dir, estimator, folder)
    return scored.select("point_id", "probability")


def gd_estimator_save_load(spark: SparkSession, tables_dir: str, parent: str | None = None) -> DataFrame:
    """Save an unfitted linear estimator (100 steps of 1.0), load it and fit the loaded copy."""
    folder = fresh_folder(spark, "linear-estimator", parent)
    LinearGDRegression(labelCol="y_linear", maxIter=100, stepSize=1.0).write().overwrite().save(folder)
    loaded = LinearGDRegression.load(folder)
    model = loaded.fit(assembler().transform(points(spark, tables_dir)))
    return _coefficients(spark, model)


def gd_model_save_load(spark: SparkSession, tables_dir: str, parent: str | None = None) -> DataFrame:
    """Fit the logistic estimator, save the model, and load it in a new session object."""
    folder = fresh_folder(spark, "logistic-model", parent)
    model = LogisticGDRegression(labelCol="p_logistic").fit(assembler().transform(points(spark, tables_dir)))
    model.write().overwrite().save(folder)
    other = spark.newSession()
    loaded = LogisticGDModel.read().session(other).load(folder)
    return _coefficients(spark, loaded)


def gd_estimator_in_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both estimators as stages of one chain, configured by setters, defaults and copies.

    The linear stage keeps its defaults; the logistic stage is a copy with extra parameters. The
    output holds, per point, the linear prediction and the logistic probability.
    """
    linear = LinearGDRegression().setLabelCol("y_linear").setPredictionCol("linear_prediction")
    logistic = LogisticGDRegression(labelCol="p_logistic", predictionCol="probability")
    logistic = logistic.copy({logistic.maxIter: 300, logistic.stepSize: 0.75})
    chain = Pipeline(stages=[assembler(), linear, logistic])
    data = points(spark, tables_dir)
    return chain.fit(data).transform(data).select("point_id", "linear_prediction", "probability")


# --- the same gradient-descent updates in plain SQL (recursive CTEs) ------------------------------


def _linear_steps_sql(steps: int, step: float) -> str:
    """Final ``(w1, w2, w3, w4)`` of linear descent on ``y_linear`` via its sufficient statistics."""
    return f"""
WITH RECURSIVE g AS (
  SELECT avg(x1*x1) g11, avg(x1*x2) g12, avg(x1*x3) g13, avg(x1) g14,
         avg(x2*x2) g22, avg(x2*x3) g23, avg(x2) g24, avg(x3*x3) g33, avg(x3) g34,
         avg(x1*y_linear) c1, avg(x2*y_linear) c2, avg(x3*y_linear) c3, avg(y_linear) c4
  FROM planted_points),
steps(i, w1, w2, w3, w4) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT i + 1,
         w1 - {step} * (g11*w1 + g12*w2 + g13*w3 + g14*w4 - c1),
         w2 - {step} * (g12*w1 + g22*w2 + g23*w3 + g24*w4 - c2),
         w3 - {step} * (g13*w1 + g23*w2 + g33*w3 + g34*w4 - c3),
         w4 - {step} * (g14*w1 + g24*w2 + g34*w3 + w4 - c4)
  FROM steps, g WHERE i < {steps})
SELECT w1, w2, w3, w4 FROM steps WHERE i = {steps}
"""


def _logistic_steps_sql(steps: int, step: float) -> str:
    """Final ``(w1, w2, w3, w4)`` of logistic descent on ``p_logistic``, one aggregate per step."""
    s = "(1 / (1 + exp(-(x1*w1 + x2*w2 + x3*w3 + w4))) - p_logistic)"
    return f"""
WITH RECURSIVE steps(i, w1, w2, w3, w4) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT any_value(i) + 1,
         any_value(w1) - {step} * avg(x1 * {s}),
         any_value(w2) - {step} * avg(x2 * {s}),
         any_value(w3) - {step} * avg(x3 * {s}),
         any_value(w4) - {step} * avg({s})
  FROM steps, planted_points WHERE i < {steps} GROUP BY i)
SELECT w1, w2, w3, w4 FROM steps WHERE i = {steps}
"""


def _coefficient_rows_sql(weights_sql: str) -> str:
    return (
        f"WITH w AS ({weights_sql}) "
        "SELECT 'x1' AS coefficient, w1 AS value FROM w UNION ALL SELECT 'x2', w2 FROM w "
        "UNION ALL SELECT 'x3', w3 FROM w UNION ALL SELECT 'bias', w4 FROM w"
    )


LINEAR_GD_ESTIMATOR_FIT_SQL = _coefficient_rows_sql(_linear_steps_sql(1500, 0.05))
LINEAR_GD_100_STEPS_SQL = _coefficient_rows_sql(_linear_steps_sql(100, 1.0))
LOGISTIC_GD_ESTIMATOR_FIT_SQL = _coefficient_rows_sql(_logistic_steps_sql(1000, 0.75))
LINEAR_GD_ROUNDTRIP_PREDICTIONS_SQL = (
    f"WITH w AS ({_linear_steps_sql(100, 1.0)}) "
    "SELECT point_id, x1 * w1 + x2 * w2 + x3 * w3 + w4 AS prediction FROM planted_points, w"
)
LOGISTIC_GD_ROUNDTRIP_PROBABILITIES_SQL = (
    f"WITH w AS ({_logistic_steps_sql(1000, 0.75)}) "
    "SELECT point_id, 1.0 / (1.0 + exp(-(x1 * w1 + x2 * w2 + x3 * w3 + w4))) AS probability FROM planted_points, w"
)
GD_ESTIMATOR_IN_CHAIN_SQL = (
    f"WITH lw AS ({_linear_steps_sql(1500, 0.05)}), "
    f"gw AS ({_logistic_steps_sql(300, 0.75)}) "
    "SELECT point_id, x1 * lw.w1 + x2 * lw.w2 + x3 * lw.w3 + lw.w4 AS linear_prediction, "
    "1.0 / (1.0 + exp(-(x1 * gw.w1 + x2 * gw.w2 + x3 * gw.w3 + gw.w4))) AS probability "
    "FROM planted_points, lw, gw"
)
