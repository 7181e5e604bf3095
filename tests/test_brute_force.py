"""Queries with learned or hashed output, checked against brute-force Python and NumPy versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.operators.prepare import LABELS
from sparkwright.plans import comments as C
from sparkwright.plans import concrete
from tests.test_text_and_eval import murmur3_bucket

STOP = {"http", "https", "amp", "rt", "t", "c", "the"}


def _filtered(text):
    if text is None:
        return []
    return [w for w in re.split(r"[^a-z0-9_]", text.lower()) if w and w not in STOP]


@pytest.fixture(scope="module")
def train_docs(spark, sf001):
    return {r.id: _filtered(r.comment_text) for r in C.comments(spark, sf001).train.collect()}


def test_term_counts_idf_and_tfidf(spark, sf001, train_docs):
    expected = {}
    for doc_id, words in train_docs.items():
        for b, cnt in Counter(murmur3_bucket(w, 1000) for w in words).items():
            expected[(doc_id, b)] = float(cnt)
    got = {(r.id, r.bucket): r["count"] for r in C.comment_hashed_term_counts(spark, sf001).collect()}
    assert got == expected
    m = len(train_docs)
    df = Counter(b for (_, b) in expected)
    idf = {b: (math.log((m + 1) / (df.get(b, 0) + 1)) if df.get(b, 0) >= 5 else 0.0) for b in range(1000)}
    weights = {r.bucket: (r.doc_freq, r.idf) for r in C.comment_idf_weights(spark, sf001).collect()}
    assert {b: w[0] for b, w in weights.items()} == {b: df.get(b, 0) for b in range(1000)}
    assert all(weights[b][1] == pytest.approx(idf[b]) for b in range(1000))
    tfidf = {(r.id, r.bucket): r.value for r in C.comment_tfidf_vectors(spark, sf001).collect()}
    assert set(tfidf) == set(expected)
    assert all(tfidf[k] == pytest.approx(expected[k] * idf[k[1]]) for k in expected)


def test_word_vectors_vocabulary_and_document_average(spark, sf001, train_docs):
    counts = Counter(w for words in train_docs.values() for w in words)
    vocab = {r.word: r for r in C.comment_word2vec_vocabulary(spark, sf001).collect()}
    assert {w: r["count"] for w, r in vocab.items()} == {w: c for w, c in counts.items() if c >= 5}
    assert all(len(r.vector) == 200 and all(math.isfinite(v) for v in r.vector) for r in vocab.values())
    docs = {r.id: r.features for r in C.comment_document_vectors(spark, sf001).collect()}
    scored = {r.id: _filtered(r.comment_text) for r in C.comments(spark, sf001).scored.collect()}
    assert set(docs) == set(scored)
    for doc_id, words in list(scored.items())[:50]:
        known = [np.array(vocab[w].vector) for w in words if w in vocab]
        want = np.sum(known, axis=0) / len(words) if known else np.zeros(200)
        assert np.allclose(docs[doc_id], want, atol=1e-6)


def test_ols_weights_and_job_against_numpy(spark, sf001, scratch_dir):
    pdf = concrete.mixes(spark, sf001).toPandas().dropna(subset=concrete.FEATURES + [concrete.LABEL]).sort_values("row_no")
    x, y = pdf[concrete.FEATURES].to_numpy(), pdf[concrete.LABEL].to_numpy()
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    got = dict(concrete.concrete_ols_weights(spark, sf001).collect())
    assert [got[f] for f in concrete.FEATURES] == pytest.approx(list(w), rel=1e-6, abs=1e-9)
    metrics = dict(concrete.concrete_strength_regression_job(spark, sf001, output=f"{scratch_dir}/job").collect())
    assert metrics["train_mae"] == pytest.approx(np.abs(y - x @ w).mean(), rel=1e-9)
    assert sorted(metrics) == ["fold_1_mae", "fold_2_mae", "fold_3_mae", "fold_4_mae", "fold_5_mae", "train_mae"]
    hold = concrete.holdout(spark, sf001).toPandas().sort_values("row_no")
    lines = [float(r.value) for r in spark.read.text(f"{scratch_dir}/job/predictions").collect()]
    written = sorted(lines)
    assert written == pytest.approx(sorted(hold[concrete.FEATURES].to_numpy() @ w), rel=1e-9)
    back = concrete.predictions_csv_write(spark, sf001, f"{scratch_dir}/p").orderBy("line_no").collect()
    assert [r.prediction for r in back] == pytest.approx(list(hold[concrete.FEATURES].to_numpy() @ w), rel=1e-9)
    assert [r.line_no for r in back] == list(range(1, len(hold) + 1))


def test_classifier_scores_agree_and_summary(spark, sf001):
    scores = C.multilabel_comment_scores(spark, sf001).collect()
    assert len(scores) == 6 * C.comments(spark, sf001).scored.count()
    for r in scores:
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.raw_score)))
        assert r.prediction == (1 if r.probability > 0.5 else 0)
    summary = {r.label: r for r in C.prediction_summary_job(spark, sf001).collect()}
    for label in LABELS:
        preds = [r.prediction for r in scores if r.label == label]
        assert summary[label]["count"] == len(preds)
        assert summary[label].mean == pytest.approx(sum(preds) / len(preds))


def test_classifier_learns_a_planted_marker(spark, sf001):
    data = C.comments(spark, sf001)
    # Made-up marker word appended to every toxic comment, so the label becomes learnable.
    marked = lambda df, labels: df.join(labels.select("id", "toxic"), "id").select(
        "id",
        F.when(F.col("toxic") == "1", F.concat_ws(" ", F.coalesce("comment_text", F.lit("")), F.lit("zqxmarker")))
        .otherwise(F.col("comment_text"))
        .alias("comment_text"),
    )
    train = marked(data.train.drop("toxic"), data.train).join(data.train.drop("comment_text"), "id")
    test = marked(data.test, data.labels)
    report = {r.label: r for r in C.classifier_job(spark, C.Comments(train, test, data.labels), "tfidf_1000").collect()}
    assert report["toxic"].auc > 0.95
    for r in report.values():
        assert r.auc is None or 0.0 <= r.auc <= 1.0
