"""Corpus operators on small tables with odd rows, against plain Python. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkwright.llm import boundary_bpe, edit_fingerprints, jobs, language_id, license_scan, maxent_lm, near_copies
from sparkwright.llm import packing, quality_rules, ranged_ans, repeat_removal, token_ids
from sparkwright.llm.vocabulary import vocabulary_text

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    names = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(300)]
    prose = [" ".join(draw.choices(names, k=draw.randint(60, 200))) for _ in range(25)]
    texts = [*prose, prose[0], prose[1] + " the end", prose[2].upper(), "x" + prose[3][40:] + prose[4][:200], None, "", " \n ",
             "one two", "é" * 60, "word " * 3000, "a\n" * 40, "Released under the MIT License."]
    table = [(n, t, "en" if n % 2 else None, "clash", "clash") for n, t in enumerate(texts)]
    return [*table, table[5], (None, prose[6], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_no_rows(empty):
    vocabulary = vocabulary_text(jobs.TOKENIZER)
    model = language_id.fit_language_model(empty)
    for found in [
        repeat_removal.remove_repeats(empty), quality_rules.judge_quality(empty), packing.pack_best_fit(empty, vocabulary),
        near_copies.link_near_copies(empty), boundary_bpe.encode_and_decode(empty, vocabulary_text(jobs.RANKS)),
        edit_fingerprints.fingerprint_documents(empty), license_scan.scan_licenses(empty),
        language_id.identify_languages(empty, model), maxent_lm.score_texts(empty, F.lit(False), updates=1),
    ]:
        assert found.count() == 0


def test_repeated_passages_are_removed(docs, rows, monkeypatch):
    monkeypatch.setattr(repeat_removal.document_ranges, "__defaults__", (5000,))
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeat_removal.remove_repeats(docs, "lang").collect())
    seen: dict[bytes, int] = {}
    keyed = sorted((-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows)
    for i, t in keyed:
        for at in range(len(t) - 49):
            seen.setdefault(t[at : at + 50], i)
    expected = []
    for i, t in keyed:
        gone = set()
        for at in range(len(t) - 49):
            if seen[t[at : at + 50]] < i:
                gone.update(range(at, at + 50))
        left = bytes(b for at, b in enumerate(t) if at not in gone)
        expected.append((i or -1, len(t), len(gone), hashlib.sha256(left).hexdigest()))
    assert got == sorted(expected)


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, "kept").collect()[::-1]}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
        again = {w for w in windows if windows.count(w) > 1} if len(words) < 500 else set(windows)
        covered = {n + k for n, w in enumerate(windows) if w in again for k in range(3)}
        r = found[i]
        assert (r[1], r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_near_copies_are_grouped(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets.setdefault(i, set()).update(tuple(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words)
    group = {i: i for i in sets}
    order = sorted(sets, key=lambda i: -1 if i is None else i)
    for a in order:
        for b in order:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), key=lambda i: -1 if i is None else i)[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_copies.link_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_packing_keeps_every_token(docs, rows):
    found = packing.pack_best_fit(docs, vocabulary_text(jobs.TOKENIZER), capacity=100).collect()
    used: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        assert sum(n for _, n in pieces) <= 100 and sum(n for _, n in sorted(pieces)[:-1]) == max(pieces)[0]
    sizes = token_ids.token_table(docs, vocabulary_text(jobs.TOKENIZER)).select(F.sum(F.octet_length("ids") / 2)).first()[0]
    assert sum(r.length for r in found) == sizes


def test_packing_needs_one_python_worker_for_each_task(docs):
    pieces = packing.cut_pieces(docs, vocabulary_text(jobs.TOKENIZER), 100)
    assert pieces._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_token_files_keep_order_and_content(spark, docs, scratch_dir):
    tokens = token_ids.token_table(ranged_ans.in_order(docs), vocabulary_text(jobs.TOKENIZER))
    ranged_ans.write_token_files(tokens, f"{scratch_dir}/files")
    found = sorted(ranged_ans.read_token_digests(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    assert sum(r.n_tokens for r in found) == sum(len(r.ids) // 2 for r in tokens.collect())


def test_fingerprints_use_the_next_document(docs, rows):
    found = {(r.doc_id, r.edited_sha256) for r in edit_fingerprints.fingerprint_documents(docs).collect()}
    texts = sorted((-1 if i is None else i, t or "") for i, t, *_ in rows)
    expected = set()
    for (i, a), (_, b) in zip(texts, texts[1:] + texts[:1]):
        edited = a[: len(a) - len(a) // 4] + b[: len(a) // 4]
        expected.add((None if i < 0 else i, hashlib.sha256(edited.encode()).hexdigest()))
    assert found == expected


def test_licences_languages_and_round_trip(docs, rows):
    notices = license_scan.scan_licenses(docs).collect()
    assert [(r.license, r.coverage, r.matched_text) for r in notices] == [("MIT line", 1.0, "Released under the MIT License")]
    texts = {(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}
    decoded = boundary_bpe.encode_and_decode(docs, vocabulary_text(jobs.RANKS)).collect()
    assert {(r.doc_id, r.decoded_sha256) for r in decoded} == texts
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs), F.col("lang")).collect()
    assert {r.lang_pred for r in found} == {"en", "und"} and len(found) == len(rows)


def test_every_language_is_learned_from_distinct_texts(spark, monkeypatch):
    """Many copies of few texts neither hide a language nor fill its sample."""
    draw = random.Random(5)
    made_up = [" ".join(draw.choices(["der", "und", "nicht", "ist"], k=30)) for _ in range(5)]
    others = [" ".join(draw.choices(["the", "and", "not", "is"], k=30)) for _ in range(60)]
    table = spark.createDataFrame([(t, "de") for t in made_up * 400] + [(t, "en") for t in others], "text string, lang string")
    learned = []
    monkeypatch.setattr(language_id, "learn_languages", lambda x, languages: learned.extend(languages))
    language_id.fit_language_model(table.repartition(3), per_language=20)
    assert (learned.count("de"), learned.count("en")) == (5, 20)


def test_texts_in_no_known_language_go(spark):
    """Clean texts stay, while a language without labelled texts and random letters go."""
    draw = random.Random(7)
    words = {
        "de": "der die und nicht ist eine auch werden zwischen schon durch haben wieder immer".split(),
        "en": "the and not with this have which from would there their about other should".split(),
        "es": "el los para como pero más está cuando también porque desde nosotros siempre ella".split(),
        "fr": "le les dans pour mais plus avec cette nous vous être toujours depuis quand".split(),
        None: "ja ei hän mutta kun niin oli olla myös kanssa jälkeen yhdessä kuitenkin täällä".split(),
    }
    table = [(" ".join(draw.choices(own, k=80)), lang) for lang, own in words.items() for _ in range(30)]
    table += [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=500)), None) for _ in range(10)]
    docs = spark.createDataFrame([(n, t, lang, "made up", len(t)) for n, (t, lang) in enumerate(table)], corpus_pipeline.COLUMNS)
    kept = {r.doc_id for r in corpus_pipeline.language(spark, docs, "").collect()}
    assert kept == {n for n, (_, lang) in enumerate(table) if lang}


def test_a_copy_with_an_added_block_goes(spark):
    draw = random.Random(3)
    made_up = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(900)]
    texts = [" ".join(made_up[:400]), " ".join(made_up[:488]), " ".join(made_up[500:])]
    docs = spark.createDataFrame([(n, t, "en", "made up", len(t)) for n, t in enumerate(texts)], corpus_pipeline.COLUMNS)
    assert 0.80 < (400 - 4) / (488 - 4) < 0.85
    assert {r.doc_id for r in corpus_pipeline.near_copy_removal(spark, docs, "").collect()} == {0, 2}


def test_held_out_documents(spark, sf0001):
    """On prose the language is found and the model beats word frequencies."""
    languages = jobs.document_languages(spark, sf0001).join(jobs.documents(spark, sf0001).select("doc_id", "lang"), "doc_id")
    held = languages.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.95
    scores = jobs.document_likelihood(spark, sf0001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_language_model_tells_preceding_words_apart(spark):
    # Made-up words with equal endings, so that only the word before tells which one follows.
    draw = random.Random(5)
    follows = {"bato": "kilu", "deto": "mare", "gito": "sopy", "hoto": "vuni"}
    texts = [" ".join(f"{w} {follows[w]}" for w in draw.choices([*follows], k=40)) for _ in range(60)]
    shuffled = [" ".join(f"{w} {draw.choice([*follows.values()])}" for w in draw.choices([*follows], k=40)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts + shuffled)], "doc_id long, text string")
    found = maxent_lm.score_texts(docs, F.col("doc_id") % 80 >= 50).where("held_out")
    score = {r[0]: r[1] for r in found.groupBy(F.col("doc_id") < 60).agg(F.avg(F.col("score") / F.col("n_tokens"))).collect()}
    assert score[True] > score[False] + 0.3
