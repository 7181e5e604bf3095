"""Sharding along a curve and the audit of filters, against plain versions. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import permutations, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import filter_audit, hilbert_shards, jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    names = ["".join(draw.choices("abcXYé", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(names[: draw.randint(20, 300)], k=draw.randint(150, 260))) + draw.choice(["", "", "$"]) for _ in range(150)]
    texts = [t if n % 3 else t.lower() for n, t in enumerate(texts)]
    texts += [texts[0], texts[0], texts[5], None, "", "", "\x0b\x1c ", "é" * 99, "Word " * 30_000]
    table = [(n * 3, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", "", None]), len(t or ""), "clash") for n, t in enumerate(texts)]
    return [*table, table[7], (None, texts[1], None, "b", None, None)]


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dimensions, bits):
    grid = np.array(list(product(range(1 << bits), repeat=dimensions)))
    place = hilbert_shards.hilbert_index(grid, bits)
    assert sorted(place) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_every_document_once(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hilbert_shards.assign_shards(docs, 7).collect()
    raw = [(-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i, len(t) + 8, crc32(t)) for i, t in raw)
    shards = [sorted(r.slot for r in got if r.shard == n) for n in range(7)]
    assert all(s == list(range(len(s))) for s in shards) and max(map(len, shards)) - min(map(len, shards)) <= 1
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.place for r in ordered] == sorted(r.place for r in got)
    assert hilbert_shards.assign_shards(docs.limit(0), 7).count() == 0
    assert sorted(r.shard for r in hilbert_shards.assign_shards(docs.limit(2), 7).collect()) == [0, 3]


def test_written_shards_can_be_skipped_by_each_column(spark, scratch_dir):
    grid = spark.range(4096).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.concat(F.lit("s"), F.lpad(F.pmod(F.hash("id"), F.lit(64)).cast("string"), 2, "0")).alias("source"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("n_chars"), F.lit(1).alias("shard"),
    )
    hilbert_shards.write_shards(grid, f"{scratch_dir}/shards", 16, ("source", "n_chars"))
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(stored.select(grid.columns).collect()) == sorted(grid.collect())
    spans = stored.groupBy("_shard").agg(F.min("source"), F.max("source"), F.min("n_chars"), F.max("n_chars")).collect()
    assert len(spans) == 16
    for value, low, high in (("s20", 1, 2), ("s50", 1, 2), (100, 3, 4), (700, 3, 4)):
        assert sum(r[low] <= value <= r[high] for r in spans) <= 8


def plain_audit(rows, labels):
    fails, first = [], {}
    for i, t, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        first.setdefault(t or "", i)
    for i, t, _, part, *_ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        own = ["A"] * (len(words) < 200) + ["B"] * (100 * len(set(words)) < 50 * len(words))
        own += ["C"] * (100 * len(re.findall("[A-Z]", t)) > 2 * len(t)) + ["D"] * bool(re.search(r"[#$%&*|]", t)) + ["E"] * (first[t] != i)
        fails.append((part or "", set(own), labels.get(i, (None, None))))
    out = {}
    for part in {f[0] for f in fails}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(f, label) for p, f, label in fails if p == part]
            gone = []
            for step, letter in enumerate(order, 1):
                now = [d for d in left if letter in d[0]]
                redundant = sum(letter in f for f, _ in gone)
                left, gone = [d for d in left if letter not in d[0]], gone + now
                total[letter] += len(now)
                alone = sum(f == {letter} for p, f, _ in fails if p == part)
                out[part, "".join(order), step] = [len(left), len(now), redundant, alone, sum(q == 1 for _, (q, _) in now), sum(x == 1 for _, (_, x) in now)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def audited(df):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in df.collect()}


def test_audit_matches_every_order_played_through(spark, rows):
    labels = {n: (n % 2, n % 5 == 0) for n in range(0, 400, 2)} | {3: (None, 1)}
    known = spark.createDataFrame([(i, q, int(x), "clash") for i, (q, x) in labels.items()] + [(3, None, 1, "clash"), (None, 1, 1, None)], "doc_id long, quality int, toxic int, part string")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = filter_audit.audit_filters(filter_audit.judge_documents(docs), known)
    expected = plain_audit(rows, labels)
    assert got.count() == len(expected) == 3 * 600
    assert audited(got) == expected
    assert filter_audit.audit_filters(filter_audit.judge_documents(docs.limit(0)), known).count() == 0


def test_shapley_values_are_the_mean_over_all_orders():
    draw = random.Random(4)
    for players in (1, 2, 3, 5):
        worth = [draw.randint(0, 99) for _ in range(1 << players)]
        gains = [Fraction(0)] * players
        orders = list(permutations(range(players)))
        for order in orders:
            team = 0
            for i in order:
                gains[i] += worth[team | 1 << i] - worth[team]
                team |= 1 << i
        assert filter_audit.shapley_values(worth, players) == [g / len(orders) for g in gains]


def test_jobs_on_the_table(spark, sf0001):
    docs = [tuple(r) for r in jobs.documents(spark, sf0001).select("doc_id", "text", "lang", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert audited(jobs.filter_interactions(spark, sf0001)) == plain_audit(docs, labels)
    shards = jobs.document_shards(spark, sf0001).collect()
    assert {r.shard for r in shards} == set(range(24)) and len(shards) == len(docs)
