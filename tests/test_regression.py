"""Least squares, folds, row checks and the gradient-descent estimators against NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sparkwright.operators.gradient import LinearGDModel, LinearGDRegression, LogisticGDModel, LogisticGDRegression
from sparkwright.operators.positions import with_positions
from sparkwright.operators.regression import contiguous_folds, kfold_mae, ols_fit, split_valid_rows
from sparkwright.plans import concrete, planted


def test_ols_no_intercept(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    assert ols_fit(df, ["x"], "y")[0] == pytest.approx(17 / 7)


def test_positions_match_sort(spark):
    rows = [(int(v),) for v in np.random.default_rng(3).permutation(5000)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r.k: r.pos for r in with_positions(df, ["k"], num_partitions=5).collect()}
    assert got == {k: k for k in range(5000)}


def test_positions_need_no_python_workers(spark):
    plan = with_positions(spark.range(10), ["id"], num_partitions=3)._jdf.queryExecution().executedPlan().toString()
    # Only the numbered rows come from a checkpoint; a list of offsets would be a second scan of this kind.
    assert plan.count("Scan ExistingRDD") == 1


def test_fold_sizes(spark):
    df = spark.range(772).withColumnRenamed("id", "row_no")
    folded, n = contiguous_folds(df, "row_no", 5)
    sizes = dict(folded.groupBy("fold").count().collect())
    assert n == 772 and sizes == {1: 154, 2: 154, 3: 154, 4: 154, 5: 154, 0: 2}
    with pytest.raises(ValueError):
        contiguous_folds(spark.range(3).withColumnRenamed("id", "row_no"), "row_no", 5)


def test_kfold_matches_numpy(spark, sf001):
    train, _ = split_valid_rows(concrete.mixes(spark, sf001), concrete.FEATURES + [concrete.LABEL])
    got = kfold_mae(train, "row_no", concrete.FEATURES, concrete.LABEL, 5)
    pdf = train.orderBy("row_no").toPandas()
    x, y = pdf[concrete.FEATURES].to_numpy(), pdf[concrete.LABEL].to_numpy()
    step = len(pdf) // 5
    for fold, n_train, n_valid, mae in got:
        valid = np.zeros(len(pdf), bool)
        valid[(fold - 1) * step : fold * step] = True
        w = np.linalg.lstsq(x[~valid], y[~valid], rcond=None)[0]
        assert (n_train, n_valid) == ((~valid).sum(), valid.sum())
        assert mae == pytest.approx(np.abs(y[valid] - x[valid] @ w).mean(), rel=1e-8)


def test_row_validation(spark):
    cols = concrete.FEATURES + [concrete.LABEL]
    rows = [(1, *[1.0] * 9), (2, None, *[1.0] * 8), (3, float("nan"), *[1.0] * 8), (4, *[1.0] * 8, float("inf"))]
    df = spark.createDataFrame(rows, "row_no long, " + ", ".join(f"{c} double" for c in cols))
    ok, bad = split_valid_rows(df, cols)
    assert [r.row_no for r in ok.collect()] == [1]
    assert sorted((r.row_no, r.reason) for r in bad.collect()) == [(2, "missing_value"), (3, "not_finite"), (4, "not_finite")]


def _numpy_gd(x, y, steps, step, logistic):
    xt = np.c_[x, np.ones(len(x))]
    w = np.zeros(xt.shape[1])
    for _ in range(steps):
        z = xt @ w
        r = (1 / (1 + np.exp(-z)) if logistic else z) - y
        w = w - step * xt.T @ r / len(x)
    return w


def _planted(spark, sf001):
    df = planted.points(spark, sf001)
    return VectorAssembler(inputCols=planted.COORDS, outputCol="features").transform(df), df.toPandas()


@pytest.mark.parametrize("partitions", [1, 3])
def test_gd_matches_numpy_iterates(spark, sf001, partitions):
    data, pdf = _planted(spark, sf001)
    data = data.repartition(partitions)
    x = pdf[planted.COORDS].to_numpy()
    lin = LinearGDRegression(labelCol="y_linear", maxIter=300, stepSize=0.5).fit(data)
    assert [*lin.weights, lin.bias] == pytest.approx(list(_numpy_gd(x, pdf.y_linear.to_numpy(), 300, 0.5, False)), abs=1e-9)
    from sparkwright.operators import gradient

    old = gradient._Blocks.BLOCK_BYTES
    # Small blocks force the one-reduce-per-step path over several partitions.
    gradient._Blocks.BLOCK_BYTES = 500 * 8 * 4 if partitions > 1 else old
    try:
        log = LogisticGDRegression(labelCol="p_logistic", maxIter=15).fit(data)
    finally:
        gradient._Blocks.BLOCK_BYTES = old
    assert [*log.weights, log.bias] == pytest.approx(list(_numpy_gd(x, pdf.p_logistic.to_numpy(), 15, 0.75, True)), abs=1e-9)


def test_gd_rejects_bad_input(spark):
    empty = spark.createDataFrame([], "x double, label double")
    with pytest.raises(ValueError):
        LinearGDRegression().fit(VectorAssembler(inputCols=["x"], outputCol="features").transform(empty))
    with pytest.raises(TypeError):
        LinearGDRegression(featuresCol="x").fit(spark.createDataFrame([(1.0, 1.0)], "x double, label double"))
    big = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame([(1e6, 1.0)], "x double, label double"))
    with pytest.raises(ArithmeticError):
        LinearGDRegression(stepSize=10.0, maxIter=50).fit(big)


def test_models_persist_and_predict(spark, sf001, scratch_dir):
    data, pdf = _planted(spark, sf001)
    model = LogisticGDModel(weights=[2.7, -2.3, 0.3], bias=1.0)
    model.write().overwrite().save(f"{scratch_dir}/m")
    loaded = LogisticGDModel.load(f"{scratch_dir}/m")
    assert loaded.weights == model.weights and loaded.bias == model.bias and loaded.uid == model.uid
    got = loaded.transform(data).select("prediction").toPandas().prediction.to_numpy()
    z = pdf[planted.COORDS].to_numpy() @ np.array([2.7, -2.3, 0.3]) + 1.0
    assert got == pytest.approx(1 / (1 + np.exp(-z)))
    est = LinearGDRegression(labelCol="y_linear", maxIter=100, stepSize=1.0)
    chain = Pipeline(stages=[VectorAssembler(inputCols=planted.COORDS, outputCol="features"), est])
    chain.write().overwrite().save(f"{scratch_dir}/chain")
    fitted = Pipeline.load(f"{scratch_dir}/chain").fit(planted.points(spark, sf001))
    fitted.write().overwrite().save(f"{scratch_dir}/fitted")
    again = PipelineModel.load(f"{scratch_dir}/fitted")
    a = fitted.transform(planted.points(spark, sf001)).orderBy("point_id").select("prediction").collect()
    b = again.transform(planted.points(spark, sf001)).orderBy("point_id").select("prediction").collect()
    assert a == b
    assert again.stages[-1].getMaxIter() == 100 and again.stages[-1].getLabelCol() == "y_linear"


def test_sql_function_equals_model(spark, sf001):
    data, _ = _planted(spark, sf001)
    model = LinearGDModel(weights=[2.1, 0.4, -0.5], bias=1.0)
    model.register_sql_function(spark, "lin_test_fn")
    data.createOrReplaceTempView("pts_test")
    sql = spark.sql("SELECT point_id, lin_test_fn(array(x1, x2, x3)) AS p FROM pts_test")
    ref = model.transform(data).select("point_id", F.col("prediction").alias("p"))
    assert sorted(sql.collect()) == sorted(ref.collect())


def test_planted_fits_within_tolerance(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    lin = dict(planted.linear_gd_estimator_fit(spark, sf).collect())
    for k, v in {"x1": 1.7, "x2": -0.6, "x3": 0.9, "bias": 0.5}.items():
        assert lin[k] == pytest.approx(v, abs=0.02)
    log = dict(planted.gd_model_save_load(spark, sf).collect())
    for k, v in {"x1": 2.2, "x2": -1.8, "x3": 0.4, "bias": -0.3}.items():
        assert log[k] == pytest.approx(v, abs=0.01)


def test_tolerance_stops_early_and_vector_mean(spark, sf001):
    data, pdf = _planted(spark, sf001)
    full = LinearGDRegression(labelCol="y_linear", maxIter=2000, stepSize=0.5).fit(data)
    early = LinearGDRegression(labelCol="y_linear", maxIter=2000, stepSize=0.5, tol=1e-3).fit(data)
    assert early.getTol() == 1e-3 and full.getTol() == 0.0
    assert [*early.weights, early.bias] != [*full.weights, full.bias]
    assert [*early.weights, early.bias] == pytest.approx([*full.weights, full.bias], abs=0.05)
    row = planted.planted_feature_means(spark, sf001).first()
    assert row.n == len(pdf) and row.mean == pytest.approx(list(pdf[planted.COORDS].mean()))
    empty = planted.vector_mean(data.where(F.lit(False)), "features").first()
    assert empty.n == 0 and empty.mean is None


def test_estimator_defaults_setters_and_copies(spark, sf001):
    est = LogisticGDRegression()
    assert (est.getMaxIter(), est.getStepSize(), est.getTol(), est.getLabelCol()) == (1000, 0.75, 0.0, "label")
    lin = LinearGDRegression().setLabelCol("y_linear").setMaxIter(10)
    assert (lin.getMaxIter(), lin.getStepSize(), lin.getLabelCol()) == (10, 0.05, "y_linear")
    copied = lin.copy({lin.maxIter: 20, lin.stepSize: 1.0})
    assert (copied.getMaxIter(), copied.getStepSize(), copied.getLabelCol()) == (20, 1.0, "y_linear")
    assert (lin.getMaxIter(), lin.getStepSize()) == (10, 0.05) and copied.uid == lin.uid
    data, _ = _planted(spark, sf001)
    model = copied.fit(data)
    assert model.getMaxIter() == 20 and model.getPredictionCol() == "prediction"
    assert model.copy().weights == model.weights
    with pytest.raises(TypeError):
        model.transform(data.withColumn("features", F.lit(1.0)))


def test_linear_fit_on_many_features_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 200))
    y = x @ rng.normal(size=200) + 1.5
    data = spark.createDataFrame([(Vectors.dense(r), float(v)) for r, v in zip(x, y)], ["features", "label"])
    model = LinearGDRegression(maxIter=40, stepSize=0.2).fit(data.repartition(3))
    assert [*model.weights, model.bias] == pytest.approx(list(_numpy_gd(x, y, 40, 0.2, False)), abs=1e-9)


@pytest.mark.parametrize("estimator", [LinearGDRegression, LogisticGDRegression])
def test_unusable_rows_are_refused(spark, estimator):
    rows = [(Vectors.dense([1.0, 2.0]), 1.0), (Vectors.dense([0.0, 1.0]), 0.0)]
    data = spark.createDataFrame(rows, ["features", "label"])
    ragged = data.union(spark.createDataFrame([(Vectors.dense([1.0]), 1.0)], ["features", "label"]))
    unlabelled = data.withColumn("label", F.when(F.col("label") > 0, F.col("label")))
    for bad in (data.where(F.lit(False)), ragged, unlabelled):
        with pytest.raises(ValueError):
            estimator(maxIter=2).fit(bad)


def test_array_dot_matches_unrolled_dot(spark):
    from sparkwright.functions import dot
    from sparkwright.functions.linalg import array_dot

    df = spark.createDataFrame([(1.0, 2.0, 3.0), (-1.5, 0.0, 4.0)], "a double, b double, c double")
    w = [0.5, -2.0, 1.25]
    got = df.select(array_dot(F.array("a", "b", "c"), w).alias("x"), dot(["a", "b", "c"], w).alias("y")).collect()
    assert [r.x for r in got] == pytest.approx([r.y for r in got])
    assert [r.x for r in got] == pytest.approx([0.25, 4.25])


def test_logistic_steps_share_passes_over_the_rows(spark):
    draw = np.random.default_rng(3)
    x = draw.random((3000, 3)) * [2, 1, 1]
    p = 1 / (1 + np.exp(-(x @ [2.2, -1.8, 0.4] - 0.3)))
    rows = spark.createDataFrame([(Vectors.dense(v), float(q)) for v, q in zip(x, p)], ["features", "label"])
    context = spark.sparkContext
    context.setJobGroup("logistic-steps", "fit")
    try:
        model = LogisticGDRegression(maxIter=600).fit(rows)
        jobs = len(context.statusTracker().getJobIdsForGroup("logistic-steps"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [*model.weights, model.bias] == pytest.approx(list(_numpy_gd(x, p, 600, 0.75, True)), abs=1e-10)
    assert jobs < 100
