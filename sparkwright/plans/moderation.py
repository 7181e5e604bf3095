"""Using the comment classifiers: thresholds and a queue for unscored comments, tuning, and fitted weights."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.classification import l2_logistic, long_scores
from sparkwright.operators.evaluation import auc
from sparkwright.operators.prepare import LABELS, UNSCORED, cast_labels
from sparkwright.operators.text import spread, tfidf_pipeline
from sparkwright.functions.parsing import int_literal
from sparkwright.plans.comments import Comments, comments, fit_classifiers, run_classifiers
from sparkwright.workspace import fresh_folder

#: Fits on several executors agree to about twelve digits. Probabilities are rounded below that, so that
#: a rerun flags the same comments.
PROBABILITY_DIGITS = 9
#: Parts of the probability scale that are summed up on their own when thresholds are searched.
SCALE_PARTS = 1_000


def best_f1_thresholds(scores: DataFrame) -> DataFrame:
    """``label`` and ``threshold``: the probability from which flagging gives the highest F1 on labelled scores.

    Every distinct probability is tried; ties go to the larger one. Rows without a ``label_value`` don't
    count. A label without positives has a NULL threshold. Running counts go through the parts of the
    probability scale, so no task has to sort all the scores of a label.
    """
    part = F.floor(F.col("probability") * SCALE_PARTS).alias("part")
    counts = scores.where("label_value IS NOT NULL").groupBy("label", part, "probability").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label_value") == 1).alias("hits")
    )
    parts = counts.groupBy("label", "part").agg(F.sum("n").alias("part_n"), F.sum("hits").alias("part_hits"))
    above = Window.partitionBy("label").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "label", "part", F.coalesce(F.sum("part_n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("part_hits").over(above), F.lit(0)).alias("hits_above"),
        F.sum("part_hits").over(Window.partitionBy("label")).alias("positives"),
    )
    down = Window.partitionBy("label", "part").orderBy(F.desc("probability"))
    flagged = F.col("n_above") + F.sum("n").over(down)
    true_flags = F.col("hits_above") + F.sum("hits").over(down)
    f1 = F.when(F.col("positives") > 0, 2 * true_flags / (flagged + F.col("positives")))
    tried = counts.join(parts, ["label", "part"]).select("label", f1.alias("f1"), "probability")
    best = tried.groupBy("label").agg(F.max(F.struct("f1", "probability")).alias("best"))
    return best.select("label", F.when(F.col("best.f1").isNotNull(), F.col("best.probability")).alias("threshold"))


def moderation_queue(spark: SparkSession, data: Comments, featurizer_name: str = "word2vec_200") -> DataFrame:
    """``id``, ``label``, ``probability``, ``threshold`` and ``flagged`` for all test comments nobody has scored.

    Models learn from the training comments alone, and thresholds from the scored test comments.
    """
    run = run_classifiers(spark, data, featurizer_name)
    rounded = F.round("probability", PROBABILITY_DIGITS)
    try:
        thresholds = best_f1_thresholds(run.long_scores.withColumn("probability", rounded)).collect()
    finally:
        run.release()
    threshold = F.create_map(*[F.lit(v) for label in LABELS for v in (label, None)]).cast("map<string,double>")
    if thresholds:
        threshold = F.create_map(*[v for r in thresholds for v in (F.lit(r.label), F.lit(r.threshold).cast("double"))])
    scored = data.labels.where(int_literal("toxic") != F.lit(UNSCORED)).select("id")
    unscored = spread(data.test, spark.sparkContext.defaultParallelism).join(scored, "id", "left_anti")
    judged = long_scores(run.classifiers.transform(run.features.transform(unscored)), LABELS, labelled=False)
    return judged.select("id", "label", rounded.alias("probability"), threshold[F.col("label")].alias("threshold")).withColumn(
        "flagged", F.coalesce(F.col("probability") >= F.col("threshold"), F.lit(False))
    )


def comment_moderation_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the test comments nobody has scored, with word-vector classifiers."""
    return moderation_queue(spark, comments(spark, tables_dir))


def tune_classifier(
    spark: SparkSession,
    data: Comments,
    label: str = "toxic",
    buckets: tuple[int, ...] = (1_000, 10_000, 100_000),
    penalties: tuple[float, ...] = (0.3, 0.03, 0.003),
    folds: int = 5,
    model_dir: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Choose bucket count and penalty by validation on the training comments; evaluate the choice once.

    A comment's id decides its fold, so all settings share the folds. Document frequencies and model come
    from the other folds only. The chosen setting is fitted on all training comments and saved, features
    included, as one model under ``model_dir`` (which must not exist; default: a new folder).
    """
    cores = spark.sparkContext.defaultParallelism
    train = spread(cast_labels(data.train, [label]).where(F.col(label).isNotNull()), cores)
    fold = F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold")
    validated: dict[tuple[int, float], list[float]] = {setting: [] for setting in product(buckets, penalties)}

    for n in buckets:
        *counting, idf = tfidf_pipeline(n).getStages()
        counted = PipelineModel(stages=counting).transform(train).select(fold, "tf", label).persist(StorageLevel.MEMORY_AND_DISK)
        counted.count()

        def validate(held: int) -> list[tuple[float, float | None]]:
            others = counted.where(F.col("fold") != held)
            weights = idf.fit(others)
            rows = weights.transform(others).select("features", F.col(label).cast("double").alias(label))
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            own = weights.transform(counted.where(F.col("fold") == held)).select("features", label)
            found = []
            for penalty in penalties:
                scored = l2_logistic(label, reg_param=penalty).fit(rows).transform(own)
                raw = vector_to_array(f"raw_{label}_pred")[1].alias("raw")
                found.append((penalty, auc(scored.select(raw, label), "raw", label)))
            rows.unpersist()
            return found

        used = [r.fold for r in counted.select("fold").distinct().orderBy("fold").collect()]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
            for found in pool.map(validate, used if len(used) > 1 else []):
                for penalty, value in found:
                    if value is not None:
                        validated[n, penalty].append(value)
        counted.unpersist()

    means = {setting: round(sum(v) / len(v), 12) if v else None for setting, v in validated.items()}
    best = min(means, key=lambda s: (means[s] is None, -(means[s] or 0), s[0], -s[1]))
    winner = tfidf_pipeline(best[0])
    winner.setStages([*winner.getStages(), l2_logistic(label, reg_param=best[1])])
    model = winner.fit(train.withColumn(label, F.col(label).cast("double")))
    model.write().save(model_dir or fresh_folder(spark, f"tuned-{label}-model"))
    raw = vector_to_array(f"raw_{label}_pred")[1].alias("raw")
    held_out = auc(model.transform(data.scored.select("comment_text", label)).select(raw, label), "raw", label)
    rows = [(*s, mean, s == best, held_out if s == best else None) for s, mean in means.items()]
    return spark.createDataFrame(rows, "num_buckets int, penalty double, mean_auc double, selected boolean, heldout_auc double")


def toxic_classifier_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine settings of the toxic classifier with their validated AUC, and the held-out AUC of the best."""
    return tune_classifier(spark, comments(spark, tables_dir))


def toxic_classifier_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label``, ``bucket`` and ``weight`` of the six classifiers, fitted to their optimum.

    The intercept is bucket -1. It is infinite, and all weights are 0, where all comments have the same label.
    """
    _, classifiers = fit_classifiers(comments(spark, tables_dir).train, "tfidf_1000", max_iter=1_000, tol=1e-10)
    rows = [
        (label, bucket, float(weight))
        for label, model in zip(LABELS, classifiers.stages)
        for bucket, weight in enumerate([model.intercept, *model.coefficients.toArray()], start=-1)
    ]
    return spark.createDataFrame(rows, "label string, bucket int, weight double")
