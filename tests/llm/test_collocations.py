"""Phrase mining against a plain count of all phrases. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparkwright.llm import collocations, jobs

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, top=2000):
    """``COLUMNS`` by counting every phrase of one to three words."""
    counts = {}
    for _, lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= 10]
        covered = {part for p in frequent if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[part]}
        best = []
        for p in frequent:
            if p not in covered:
                cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    names = ["".join(draw.choices("abcdeÉß", k=draw.randint(1, 4))) for _ in range(40)]
    marks = [" "] * 20 + ["  ", "\t", ", ", ".", "\n", "\x0b", "! ", "\x00"]
    texts = ["".join(w + draw.choice(marks) for w in draw.choices(names, range(1, 41), k=draw.randint(0, 600))) for _ in range(150)]
    texts += [None, "", " \n", "one", "New York City, new YORK city. " * 30, "word " * 5000, texts[0], texts[0]]
    table = [(n, draw.choice(["en", "de", None, "und", ""]), t) for n, t in enumerate(texts)]
    return [*table, table[3], (None, "en", texts[4])]


def mined(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, lang string, text string, phrase string, n int")
    return collocations.mine_collocations(docs.repartition(3), **settings)


@pytest.mark.parametrize("bits,block", [(26, 4 << 20), (26, 500), (4, 2000)])
def test_matches_a_plain_count(spark, rows, monkeypatch, bits, block):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations.phrase_counts, "__defaults__", (3, 10, block))
    expected = plain_collocations(rows)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in mined(spark, rows).select(*COLUMNS).collect()) == expected
    assert sorted(tuple(r) for r in mined(spark, rows, top=3).select(*COLUMNS).collect()) == plain_collocations(rows, 3)


def test_equal_fingerprints_do_not_change_counts(rows):
    salts = collocations.np.zeros(len(rows), collocations.np.uint64)
    block = collocations.Texts(
        collocations.np.arange(len(rows)), collocations.pa.array(["en"] * len(rows)), collocations.read_block([t or "" for _, _, t in rows], salts)
    )
    runs = block.words.runs(2)
    counted = {}
    for prints in (block.words.fingerprints(runs, 2), block.words.fingerprints(runs, 2) % collocations.np.uint64(7)):
        found = Counter()
        for r in collocations._counts(block, runs, prints, 2).to_pylist():
            found[r["phrase"]] += r["n"]
        counted[len(set(prints))] = found
    assert len(counted) == 2 and counted[7] == max(counted.items())[1]


def test_first_document_and_empty_table(spark):
    phrase = mined(spark, [(9, "en", "big cat. " * 6), (4, "en", "Big cat! " * 6), (7, "en", "big cat")]).where("phrase = 'big cat'").first()
    assert phrase.first_doc == 4 and phrase.a == 13
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.mine_collocations(empty).count() == 0


def test_job_matches_a_plain_count(spark, sf0001):
    docs = [tuple(r) for r in jobs.documents(spark, sf0001).select("doc_id", "lang", "text").collect()]
    got = jobs.document_collocations(spark, sf0001)
    assert got.columns[:8] == COLUMNS
    assert sorted(tuple(r)[:8] for r in got.collect()) == plain_collocations(docs)
