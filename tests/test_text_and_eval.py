"""Text features and evaluation against small hand-worked cases and brute force."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F
from sparkwright.operators.text import token_buckets, token_stages, word2vec_pipeline, fit_features


def murmur3_bucket(token: str, m: int) -> int:
    """Plain MurmurHash3 x86 32-bit with seed 42 over UTF-8 bytes, then a non-negative modulo."""
    data = token.encode("utf-8")
    h = 42
    c1, c2 = 0xCC9E2D51, 0x1B873593
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF
    for i in range(0, len(data) // 4 * 4, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[len(data) // 4 * 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h >= 1 << 31 else h
    return signed % m


def test_token_buckets_known_values_and_brute_force(spark):
    tokens = ["a", "abcd", "hello", "don", "x" * 37, "café", "日本"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r.token: r.b for r in token_buckets(df, "token", 1000, "b").collect()}
    assert got["a"] == 467 and got["abcd"] == 100 and got["hello"] == 889
    assert got == {t: murmur3_bucket(t, 1000) for t in tokens}


def test_tokens_and_stop_words(spark):
    # Made-up comment text for the test.
    df = spark.createDataFrame([("1", "Don't HTTP://t.co 42"), ("2", None), ("3", "Ça va, Привет THE end")], "id string, comment_text string")
    out = {r.id: (r.tokens, r.filtered) for r in PipelineModel(stages=token_stages()).transform(df).collect()}
    assert out["1"] == (["don", "t", "http", "t", "co", "42"], ["don", "co", "42"])
    assert out["2"] == ([], [])
    assert out["3"][0] == ["a", "va", "the", "end"] and out["3"][1] == ["a", "va", "end"]


def test_idf_minimum_document_frequency(spark):
    # Three documents: 'a' in 3, 'b' in 2, 'c' in 1; minimum document frequency 2.
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["a"],)], "w array<string>")
    tf = HashingTF(inputCol="w", outputCol="tf", numFeatures=1000).transform(df)
    idf = IDF(inputCol="tf", outputCol="x", minDocFreq=2).fit(tf).idf.toArray()
    buckets = {t: murmur3_bucket(t, 1000) for t in "abc"}
    assert idf[buckets["a"]] == pytest.approx(0.0)
    assert idf[buckets["b"]] == pytest.approx(math.log(4 / 3))
    assert idf[buckets["c"]] == 0.0


def test_document_vector_divides_by_all_tokens(spark):
    rows = [(str(i), "known " * 3) for i in range(5)] + [("q", "known unknownword")]
    df = spark.createDataFrame(rows, "id string, comment_text string")
    model, _, tokens = fit_features(word2vec_pipeline(vector_size=4, min_count=5), df)
    tokens.unpersist()
    vectors = {r.word: r.vector.toArray() for r in model.stages[-1].getVectors().collect()}
    assert set(vectors) == {"known"}
    doc = model.transform(df.where(F.col("id") == "q")).first().features.toArray()
    assert doc == pytest.approx(vectors["known"] / 2)


def test_token_hash_buckets_query_matches_brute_force(spark, sf001):
    from sparkwright.plans.comments import token_hash_buckets

    rows = token_hash_buckets(spark, sf001).collect()
    assert len(rows) == len({r.token for r in rows})
    for r in rows:
        assert (r.bucket_100, r.bucket_1000) == (murmur3_bucket(r.token, 100), murmur3_bucket(r.token, 1000))


def test_word_vectors_repeat_with_the_fixed_seed(spark, sf0001):
    from sparkwright.plans.comments import comments

    train = comments(spark, sf0001).train
    runs = []
    for _ in range(2):
        model, _, tokens = fit_features(word2vec_pipeline(vector_size=16, min_count=2), train)
        tokens.unpersist()
        runs.append({r.word: list(r.vector) for r in model.stages[-1].getVectors().collect()})
    assert runs[0] and runs[0] == runs[1]
