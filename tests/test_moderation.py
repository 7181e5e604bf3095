"""Thresholds, the queue of unscored comments, tuning and fitted weights. Scores and comments here are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sparkwright.operators.prepare import LABELS
from sparkwright.plans import comments as C
from sparkwright.plans import moderation as M
from tests.conftest import rows_of


def test_thresholds_match_brute_force(spark):
    draw = random.Random(3)
    rows = [(label, draw.randint(0, 30) / 30, draw.choice([0, 0, 1, None])) for label in "abcdefgh" for _ in range(draw.randint(1, 40))]
    rows += [("none", 0.5, 0), ("tie", 0.9, 1), ("tie", 0.5, 0), ("tie", 0.4, 0), ("tie", 0.3, 1)]
    expected = {}
    for label in {r[0] for r in rows}:
        known = [(p, y) for name, p, y in rows if name == label and y is not None]
        f1 = {t: 2 * sum(y for p, y in known if p >= t) / (sum(p >= t for p, _ in known) + sum(y for _, y in known)) for t, _ in known if any(y for _, y in known)}
        if known:
            expected[label] = max(f1, key=lambda t: (f1[t], t)) if f1 else None
    got = M.best_f1_thresholds(spark.createDataFrame(rows, "label string, probability double, label_value int"))
    assert {r.label: r.threshold for r in got.collect()} == expected
    assert expected["none"] is None and expected["tie"] == 0.9


def test_queue_holds_every_comment_that_nobody_scored(spark, sf0001):
    data = C.comments(spark, sf0001)
    queue = M.moderation_queue(spark, data, "word2vec_20").cache()
    scored = {r.id for r in data.scored.collect()}
    waiting = {r.id for r in data.test.collect()} - scored
    assert scored and sorted((r.id, r.label) for r in queue.collect()) == sorted((i, c) for i in waiting for c in LABELS)
    assert all(r.flagged == (r.threshold is not None and r.probability >= r.threshold) for r in queue.collect())
    assert rows_of(M.moderation_queue(spark, data, "word2vec_20"), 9) == rows_of(queue, 9)


def test_tuning_selects_one_setting_and_repeats(spark, sf001, scratch_dir):
    data, settings = C.comments(spark, sf001), {"buckets": (50, 1_000), "penalties": (0.3, 0.03), "folds": 3}
    first = M.tune_classifier(spark, data, model_dir=f"{scratch_dir}/model", **settings).collect()
    assert len(first) == 4
    [best] = [r for r in first if r.selected]
    assert best.mean_auc == max(r.mean_auc for r in first) and 0 <= best.heldout_auc <= 1
    assert all(r.heldout_auc is None for r in first if not r.selected)
    assert rows_of(spark.createDataFrame(first)) == rows_of(M.tune_classifier(spark, data, **settings))


def test_tuning_without_positives_has_no_figures(spark, sf0001):
    data = C.comments(spark, sf0001)
    plain = C.Comments(data.train.withColumn("toxic", F.lit("0")), data.test, data.labels)
    rows = M.tune_classifier(spark, plain, buckets=(50, 20), penalties=(0.03, 0.3), folds=2).collect()
    assert [(r.num_buckets, r.penalty) for r in rows if r.selected] == [(20, 0.3)]
    assert all(r.mean_auc is None for r in rows)


def test_weights_reach_the_least_objective(spark, sf0001, scratch_dir):
    train = C.comments(spark, sf0001).train.withColumn("threat", F.lit("0")).withColumn("insult", F.lit("1"))
    train.write.parquet(f"{scratch_dir}/comments_train.parquet")
    for name in ("comments_test", "comment_labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    weights = {}
    for r in M.toxic_classifier_weights(spark, scratch_dir).collect():
        weights.setdefault(r.label, np.zeros(1001))[r.bucket] = r.weight
    assert weights["threat"][-1] == -np.inf and weights["insult"][-1] == np.inf
    assert not weights["threat"][:-1].any() and not weights["insult"][:-1].any()
    ids = {r.id: n for n, r in enumerate(train.collect())}
    x = np.zeros((len(ids), 1000))
    for r in C.comment_tfidf_vectors(spark, scratch_dir).collect():
        x[ids[r.id], r.bucket] = r.value
    spread = x.std(axis=0, ddof=1)
    x = np.column_stack([np.divide(x, spread, out=np.zeros_like(x), where=spread > 0), np.ones(len(ids))])
    y = np.array([int(r.toxic) for r in train.collect()])
    penalty = np.append(np.full(1000, 0.3), 0)

    def objective(w):
        return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)).mean() + (penalty * w * w).sum() / 2

    best = np.zeros(1001)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ best))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(penalty)
        best -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + penalty * best)
    found = weights["toxic"] * np.append(spread, 1)
    assert objective(best) <= objective(found) * (1 + 1e-12) and objective(found) <= objective(best) * 1.0001
