"""Full-batch gradient-descent linear and logistic regression as ``pyspark.ml`` estimators.

Both fit ``w~ = (w, bias)`` on ``x~ = (x, 1)`` from a zero start (or given initial weights) with a
fixed step and a fixed number of steps, no feature scaling and no penalty:

* linear:   ``w~ <- w~ - stepSize * mean(x~ (x~ . w~ - y))``
* logistic: ``w~ <- w~ - stepSize * mean(x~ (s(x~ . w~) - p))`` with ``s(z) = 1 / (1 + e^-z)``;
  the label ``p`` may be a fraction (a probability), not only 0/1.

The linear gradient is ``G w~ - c`` with ``G = mean(x~ x~')`` and ``c = mean(x~ y)``. One distributed
aggregation gives ``G`` and ``c``, after which every step is a (d+1)x(d+1) product on the driver: the
same iterates as one pass per step, for the price of one pass. The logistic model takes distributed
aggregations over the input cached as NumPy blocks. With few features, one aggregation gives the gradient
and its derivatives, which serve all steps nearby: as far as every row's ``s(x~ . w~)`` is right to 1e-12.

Models score with column expressions (no Python UDF), persist as parameters plus one Parquet row of
weights, and can be registered as SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement
from math import comb, factorial, prod

import numpy as np
import pyarrow as pa
from numpy.polynomial import Polynomial
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasStepSize, HasTol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasTol):
    initialWeights = Param(
        Params._dummy(),
        "initialWeights",
        "starting weights with the bias last (default: zeros)",
        typeConverter=TypeConverters.toListFloat,
    )

    def _check_features(self, dataset: DataFrame) -> None:
        col = self.getFeaturesCol()
        if col not in dataset.columns:
            raise ValueError(f"features column {col!r} is missing")
        if not isinstance(dataset.schema[col].dataType, VectorUDT):
            raise TypeError(f"features column {col!r} must be a vector, got {dataset.schema[col].dataType}")


def _feature_array(features: str) -> Column:
    return vector_to_array(F.col(features), "float64")


def _check(n: int, nulls: int, shortest: int, longest: int) -> None:
    if not n:
        raise ValueError("cannot fit on empty input")
    if nulls:
        raise ValueError("features and label must not be NULL")
    if shortest != longest:
        raise ValueError("feature vectors differ in length")


def _checked_size(rows: DataFrame) -> tuple[int, int]:
    """Row and feature counts; raises on empty input, NULL or ragged features."""
    n, nulls, shortest, longest = rows.agg(
        F.count(F.lit(1)),
        F.sum(F.col("x").isNull().cast("int") + F.col("y").isNull().cast("int")),
        F.min(F.size("x")),
        F.max(F.size("x")),
    ).first()
    _check(n, nulls, shortest, longest)
    return n, longest


def _gram(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``G = mean(x~ x~')`` and ``c = mean(x~ y)`` in one pass, which also checks the rows.

    Each partition multiplies its rows in blocks and sends one matrix of all sums.
    """
    nothing = (0, 0, (1 << 31) - 1, -1, 0.0)

    def merge(a, b):
        shortest, longest = min(a[2], b[2]), max(a[3], b[3])
        return a[0] + b[0], a[1] + b[1], shortest, longest, a[4] + b[4] if shortest == longest else 0.0

    def add_up(batches):
        total = nothing
        for batch in batches:
            x, y = batch.columns
            nulls = x.null_count + y.null_count
            sizes = x.value_lengths().drop_null().to_numpy()
            shortest, longest = sizes.min(initial=nothing[2]), sizes.max(initial=nothing[3])
            sums = 0.0
            if not nulls and shortest == longest:
                features = x.flatten().to_numpy().reshape(len(y), longest)
                z = np.column_stack([features, np.ones(len(y)), y.to_numpy()])
                sums = z.T @ z
            total = merge(total, (len(y), nulls, int(shortest), int(longest), sums))
        *counts, sums = total
        yield pa.RecordBatch.from_pylist([dict(zip(names, [*counts, np.asarray(sums).tobytes()]))], schema=arrow)

    names = ["n", "nulls", "shortest", "longest", "sums"]
    arrow = pa.schema([*((c, pa.int64()) for c in names[:4]), ("sums", pa.binary())])
    parts = rows.mapInArrow(add_up, "n long, nulls long, shortest long, longest long, sums binary").rdd

    def unpacked(r):
        side = r.longest + 2
        sums = np.frombuffer(r.sums)
        return (*r[:4], sums.reshape(side, side) if len(sums) == side * side else 0.0)

    n, nulls, shortest, longest, sums = parts.map(unpacked).treeAggregate(nothing, merge, merge)
    _check(n, nulls, shortest, longest)
    return sums[:-1, :-1] / n, sums[:-1, -1] / n


def _products(x: np.ndarray, top: int) -> np.ndarray:
    """All products of up to ``top`` rows of ``x``: first 1, then by number of factors (see ``_factors``)."""
    out = np.empty((comb(len(x) + top, top), x.shape[1]))
    out[0] = 1
    before, end = 0, 1
    for factors in range(top):
        start = end
        for i, row in enumerate(x):
            # Products of as many factors among the first i + 1 rows.
            size = comb(factors + i, i)
            np.multiply(out[before : before + size], row, out=out[end : end + size])
            end += size
        before = start
    return out


def _factors(d: int, top: int) -> list[tuple[int, ...]]:
    """The rows multiplied in each product of ``_products``."""
    return [c for n in range(top + 1) for c in sorted(combinations_with_replacement(range(d), n), key=lambda c: c[::-1])]


class _Series:
    """The Taylor series of the logistic gradient in the weights, up to ``degree``.

    Derivatives of ``s`` are polynomials in ``t = s - 1/2``, since ``t' = 1/4 - t^2``. So sums of products of
    features with powers of ``t`` give all terms.
    """

    ERROR = 1e-12

    def __init__(self, d: int, degree: int):
        self.d, self.degree = d, degree
        # The remainder for a row whose x~ . w~ moves by m is at most 2.5 / pi^(degree + 2) * m^(degree + 1).
        self.reach = (self.ERROR * np.pi ** (degree + 2) / 2.5) ** (1 / (degree + 1))
        derivative, self.derivatives = Polynomial([0.5, 1]), np.zeros((degree + 2, degree + 1))
        for k in range(degree + 1):
            self.derivatives[: len(derivative.coef), k] = derivative.coef
            derivative = derivative.deriv() * Polynomial([0.25, 0, -1])
        factors = _factors(d, degree)
        place = {c: n for n, c in enumerate(_factors(d, degree + 1))}
        self.times = np.array([[place[tuple(sorted((*c, i)))] for i in range(d)] + [place[c]] for c in factors])
        self.left = np.arange(degree + 1) - np.array([[len(c)] for c in factors])
        repeats = np.array([[prod(factorial(c.count(i)) for i in set(c))] for c in factors])
        self.share = np.where(self.left < 0, 0, 1 / (repeats * np.array([factorial(n) for n in range(degree + 1)])[self.left]))

    def sums(self, block: np.ndarray, w: np.ndarray) -> np.ndarray:
        """What a block adds to the terms around ``w``."""
        total, rows = 0.0, max(256, (1 << 17) // comb(self.d + self.degree + 1, self.d))
        for at in range(0, block.shape[1], rows):
            x, label = block[:-1, at : at + rows], block[-1, at : at + rows]
            t = np.tanh((w[:-1] @ x + w[-1]) / 2) / 2
            total = total + _products(x, self.degree + 1) @ np.vstack([_products(t[None], self.degree + 1), label]).T
        return total

    def terms(self, sums: np.ndarray, n: int) -> np.ndarray:
        terms = sums[:, :-1] @ self.derivatives
        terms[:, 0] -= sums[:, -1]
        return terms[self.times] / n

    def gradient(self, terms: np.ndarray, move: np.ndarray) -> np.ndarray:
        """The gradient at a distance of ``move`` from where the terms were taken."""
        powers = _products(move[:-1, None], self.degree) * move[-1] ** np.maximum(self.left, 0)
        return np.einsum("fk,fik->i", powers * self.share, terms)


class _Blocks:
    """The input cached as NumPy blocks with a row for each feature and one for the label.

    Every core gets a block once it has enough rows to be worth a task. Large inputs that are spread over all
    cores stay where they are, in several blocks for each partition.
    """

    BLOCK_BYTES = 32 << 20
    ROWS_WORTH_A_TASK = 1_000
    #: Sums that one aggregation may take for each power of a row's score. More features have a series of degree 0.
    MOST_PRODUCTS = 200
    #: Steps like the last one that a series must reach to be worth its price.
    STEPS_WORTH_A_SERIES = 4

    def __init__(self, rows: DataFrame, d: int, n: int):
        block_rows = max(1, self.BLOCK_BYTES // (8 * (d + 1)))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        parts = max(1, min(cores, -(-n // self.ROWS_WORTH_A_TASK)), -(-n // block_rows))
        flat = rows.select(*[F.col("x")[i].cast("double").alias(f"x{i}") for i in range(d)], F.col("y").cast("double"))

        def to_blocks(batches):
            held = []

            def block():
                return pa.RecordBatch.from_arrays([pa.array([np.concatenate(held, axis=1).tobytes()], pa.binary())], ["block"])

            for batch in batches:
                if batch.num_rows:
                    held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                if sum(h.shape[1] for h in held) >= block_rows:
                    yield block()
                    held = []
            if held:
                yield block()

        blocks = flat.mapInArrow(to_blocks, "block binary").rdd if parts > cores else None
        if blocks is None or blocks.getNumPartitions() < cores:
            blocks = flat.repartition(parts).mapInArrow(to_blocks, "block binary").rdd
        self.rdd = blocks.map(lambda r: np.frombuffer(r[0]).reshape(d + 1, -1)).persist(StorageLevel.MEMORY_AND_DISK)
        self.n = n
        self.depth = 2 if blocks.getNumPartitions() > 64 else 1
        self.plain = _Series(d, 0)
        degree = max((k for k in range(3, 8) if comb(d + k + 1, d) <= self.MOST_PRODUCTS), default=0)
        self.series = _Series(d, degree) if d and degree else self.plain
        self.last = self.around = self.terms = None
        extremes = self.rdd.map(lambda b: np.stack([-b[:-1].min(axis=1), b[:-1].max(axis=1)]))
        least, self.most = extremes.treeReduce(np.maximum, depth=self.depth)
        self.least = -least

    def _farthest(self, move: np.ndarray) -> float:
        """The most by which ``x~ . w~`` of any row changes with such a move of the weights."""
        ends = self.least * move[:-1], self.most * move[:-1]
        return max(np.maximum(*ends).sum() + move[-1], -np.minimum(*ends).sum() - move[-1])

    def mean_gradient(self, w: np.ndarray) -> np.ndarray:
        move = np.zeros_like(w) if self.last is None else w - self.last
        step = np.inf if self.last is None else self._farthest(move)
        self.last = w
        if self.terms is None or not self._farthest(w - self.around) <= self.series.reach:
            worth = step * self.STEPS_WORTH_A_SERIES <= self.series.reach
            series = self.series if worth else self.plain
            # A series lies ahead, so that it serves the steps on both sides.
            around = w + move * (0.9 * series.reach / step) if worth and step else w
            terms = series.terms(self.rdd.map(lambda block: series.sums(block, around)).treeReduce(np.add, depth=self.depth), self.n)
            if not worth:
                return series.gradient(terms, np.zeros_like(w))
            self.around, self.terms = around, terms
        return self.series.gradient(self.terms, w - self.around)

    def release(self) -> None:
        self.rdd.unpersist()


def _descend(gradient: Callable, w: np.ndarray, steps: int, step: float, tol: float) -> np.ndarray:
    """``steps`` updates from ``w``; with ``tol > 0``, stop early once no weight moves more than tol."""
    # Divergence shows as non-finite weights, which are checked after every step.
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(steps):
            move = step * gradient(w)
            w = w - move
            if not np.all(np.isfinite(w)):
                raise ArithmeticError("weights became non-finite; lower stepSize")
            if tol > 0 and np.max(np.abs(move)) <= tol:
                break
    return w


class _GDEstimator(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    _logistic = False
    _model_class: type

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setMaxIter(self, value: int):
        return self._set(maxIter=value)

    def setStepSize(self, value: float):
        return self._set(stepSize=value)

    def setInitialWeights(self, value):
        return self._set(initialWeights=value)

    def setTol(self, value: float):
        """Stop early once no weight moves more than ``value`` in a step (0, the default: never)."""
        return self._set(tol=value)

    def _fit(self, dataset: DataFrame):
        self._check_features(dataset)
        features = _feature_array(self.getFeaturesCol())
        rows = dataset.select(features.alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        if self._logistic:
            n, d = _checked_size(rows)
        else:
            g, c = _gram(rows)
            d = len(c) - 1
        if self.isDefined(self.initialWeights) and self.isSet(self.initialWeights):
            w0 = np.array(self.getOrDefault(self.initialWeights), dtype=np.float64)
            if w0.shape != (d + 1,):
                raise ValueError(f"initialWeights needs {d + 1} values (bias last)")
        else:
            w0 = np.zeros(d + 1)
        settings = self.getMaxIter(), self.getStepSize(), self.getTol()
        if self._logistic:
            blocks = _Blocks(rows, d, n)
            try:
                w = _descend(blocks.mean_gradient, w0, *settings)
            finally:
                blocks.release()
        else:
            w = _descend(lambda w: g @ w - c, w0, *settings)
        model = self._model_class(weights=[float(v) for v in w[:d]], bias=float(w[d]))
        return self._copyValues(model)


class _GDModel(Model, _GDParams, MLReadable, MLWritable):
    _logistic = False

    def __init__(self, weights=None, bias: float = 0.0):
        super().__init__()
        self.weights = [float(v) for v in (weights or [])]
        self.bias = float(bias)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def _score(self, x: Column) -> Column:
        z = None
        for i, w in enumerate(self.weights):
            term = x[i] * F.lit(w)
            z = term if z is None else z + term
        z = F.lit(self.bias) if z is None else z + F.lit(self.bias)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) if self._logistic else z

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_features(dataset)
        return dataset.withColumn(self.getPredictionCol(), self._score(_feature_array(self.getFeaturesCol())))

    def register_sql_function(self, spark: SparkSession, name: str) -> str:
        """Register ``name(features ARRAY<DOUBLE>) RETURNS DOUBLE`` computing this model's output.

        The body is plain SQL arithmetic, so queries calling it stay in generated code.
        """
        if not name.replace("_", "").isalnum():
            raise ValueError(f"invalid function name {name!r}")
        z = " + ".join([f"features[{i}] * CAST({w!r} AS DOUBLE)" for i, w in enumerate(self.weights)] + [f"CAST({self.bias!r} AS DOUBLE)"])
        body = f"1.0D / (1.0D + exp(-({z})))" if self._logistic else z
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(features ARRAY<DOUBLE>) RETURNS DOUBLE RETURN {body}"
        )
        return name

    def write(self) -> MLWriter:
        return _GDModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _GDModelReader(cls)


class _GDModelWriter(MLWriter):
    def __init__(self, instance: _GDModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        self.sparkSession.createDataFrame(
            [(self.instance.weights, self.instance.bias)], "weights array<double>, bias double"
        ).write.mode("errorifexists").parquet(f"{path}/data")


class _GDModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model = self.cls(weights=list(row["weights"]), bias=row["bias"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class LinearGDModel(_GDModel):
    """Linear model ``x . w + bias``; the prediction is a double."""

    _logistic = False


class LogisticGDModel(_GDModel):
    """Logistic model ``1 / (1 + e^-(x . w + bias))``: a probability, with no threshold applied."""

    _logistic = True


class LinearGDRegression(_GDEstimator):
    """Gradient-descent linear regression (defaults: 1,500 steps of 0.05)."""

    _logistic = False
    _model_class = LinearGDModel

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        maxIter: int = 1500,
        stepSize: float = 0.05,
        tol: float = 0.0,
        initialWeights=None,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=1500, stepSize=0.05, tol=0.0
        )
        self._set(**self._input_kwargs)


class LogisticGDRegression(_GDEstimator):
    """Gradient-descent logistic regression on 0/1 or fractional labels (defaults: 1,000 steps of 0.75)."""

    _logistic = True
    _model_class = LogisticGDModel

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        maxIter: int = 1000,
        stepSize: float = 0.75,
        tol: float = 0.0,
        initialWeights=None,
    ):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=1000, stepSize=0.75, tol=0.0
        )
        self._set(**self._input_kwargs)
