"""The NumPy parts of the corpus operators against plain versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparkwright.llm import boundary_bpe, edit_fingerprints, language_id, license_scan, packing, ranged_ans
from sparkwright.llm import repeat_removal, suffix_repeats, token_ids
from sparkwright.llm.license_templates import LICENSE_TEMPLATES
from sparkwright.llm.vocabulary import vocabulary_text

ODD_TEXTS = [
    "", " ", "  a", "a  b", "a\n \n b  ", "it's we'll 'Re ' s", "a  b", "中文 字 x  y", "<|endoftext|> a", "\x1c a \x1c",
    "a  b", "1234 5 ½ ²", "\x85 x", "😀 😀😀 a", "x\r\n y", "aaaa" * 500, "ab " * 3000,
]


def test_repeats_cover_what_an_earlier_text_has():
    draw = random.Random(5)
    for trial in range(300):
        base = bytes(draw.choices(b"ab" if trial % 2 else b"abcdef", k=60))
        texts = []
        for _ in range(draw.randint(1, 6)):
            parts = [base[i : i + draw.randint(0, 30)] + bytes(draw.choices(b"xy\0", k=2)) for i in draw.sample(range(50), 3)]
            texts.append(b"".join(parts[: draw.randint(0, 3)]))
        turn, least = np.array([draw.randint(0, 4) for _ in texts]), draw.choice([3, 5, 9])
        expected: list[bool] = []
        for text, own in zip(texts, turn):
            marks = [False] * len(text)
            for at in range(len(text) - least + 1):
                if any(t < own and text[at : at + least] in other for t, other in zip(turn, texts)):
                    marks[at : at + least] = [True] * least
            expected += marks
        assert suffix_repeats.covered_by_earlier(texts, turn, least).tolist() == expected


def test_stretches_of_a_range_need_little_memory():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzäж", k=draw.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(draw.choices(words, k=400)) for _ in range(1500)]
    table = pa.table({"doc_id": list(range(len(texts)))[::-1], "text": texts})
    tracemalloc.start()
    letters, ends, _ = repeat_removal.joined_documents(table)
    found = repeat_removal.find_stretches(letters, ends, 7)
    distinct = repeat_removal.distinct_stretches(found, 7)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert letters.tobytes() == "".join(texts[::-1]).encode() and ends[0] == len(texts[-1].encode())
    assert len(distinct.which) == len(found.key) > len(letters) / 20
    assert peak < 8 * len(letters)


def test_maximal_repeats_have_all_their_occurrences():
    texts = [b"xabcabcy", b"zabcq"]
    joined, _, left, before = suffix_repeats.join_texts(texts)
    suffixes = suffix_repeats.suffix_array(joined, left)
    found = suffix_repeats.maximal_repeats(suffixes, before, 3)
    groups = {
        joined[suffixes.order[a] :][:n].tobytes(): sorted(suffixes.order[a:b].tolist())
        for a, b, n in zip(found.firsts, found.lasts, found.lengths)
    }
    assert groups == {b"abc": [1, 4, 9]}


def test_best_fit_matches_one_document_at_a_time():
    draw = random.Random(7)
    for _ in range(100):
        capacity = draw.choice([5, 10, 64])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(0, 150))), reverse=True)
        gaps: list[int] = []
        for length in lengths:
            fits = [g for g in gaps if g >= length]
            gap = min(fits) if fits else capacity
            if fits:
                gaps.remove(gap)
            gaps.append(gap - length)
        runs = packing.best_fit_runs(dict(Counter(lengths)), capacity)
        sequences: dict[int, list[tuple[int, int]]] = {}
        for rank, length in enumerate(lengths):
            first, sequence, offset = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1]
            sequences.setdefault(sequence + rank - first, []).append((offset, length))
        assert len(sequences) == len(gaps)
        for placed in sequences.values():
            end = 0
            for offset, length in sorted(placed):
                assert offset == end
                end += length
            assert end <= capacity


def test_segments_round_trip_and_damage_is_noticed():
    sizes = [1, 5, 70_000, 3, 64]
    draw = np.random.default_rng(1)
    packed = [(draw.zipf(1.3, n) % 50_000).astype("<u2").tobytes() for n in sizes]
    segment = ranged_ans.encode_segment([1, 2, 3, None, 5], packed)
    assert ranged_ans.decode_segment(segment).tobytes() == b"".join(packed)
    segment["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        ranged_ans.decode_segment(segment)


def test_token_ids_are_those_of_the_library():
    encoder = token_ids.TokenIds(vocabulary_text("byte_bpe_50k.json"))
    for text in [*ODD_TEXTS, "Of the thing, the thing."]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == expected


def test_joined_halves_have_the_ids_of_the_whole():
    encoder = boundary_bpe.TreeEncoder(vocabulary_text("byte_bpe_multi_50k.tiktoken"), leaf_chars=3)
    draw = random.Random(3)
    parts = ["a", "b", " ", " ", "\n", "'", "re", "s", "1", "é", "!", "😀", "The", "\r", "\x1c"]
    for text in [*ODD_TEXTS, *("".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1000))]:
        ids = encoder.encode(text)
        assert ids == encoder.leaf.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_fingerprints_follow_the_shared_text():
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh ", k=4000)) for _ in range(3)]
    near = texts[0][:3600] + texts[1][:400]
    a, b, c, again, empty = edit_fingerprints.fingerprints([texts[0], near, texts[2], texts[0], ""])[:, None]
    assert (a == again).all() and not empty.any()
    assert edit_fingerprints.likeness(a, b)[0] > 0.75
    assert edit_fingerprints.likeness(a, c)[0] < 0.1
    assert edit_fingerprints.likeness(empty, empty)[0] == 1


def test_notices_are_found_with_small_changes():
    index = license_scan.index_templates({"short": "Released under the MIT License", "long": "one two three four five six seven"})
    words = "so one two 3 four five six seven on".split()
    count, first, last = license_scan.align(index[1].words, words, 1, 2)
    assert (count, first, last) == (6, 1, 7)
    with pytest.raises(ValueError, match="three|3"):
        license_scan.index_templates({"tiny": "MIT"})


def test_a_long_licence_with_scattered_changes_is_found_quickly(tmp_path):
    """A licence of 1,600 words, made up for the test, of which every sixth is missing or replaced."""
    draw = random.Random(8)
    names = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(300)]
    licence, prose = draw.choices(names, k=1600), draw.choices(names, k=3000)
    (tmp_path / "long.txt").write_text(" ".join(licence))
    index = license_scan.index_templates(license_scan.read_templates(str(tmp_path)))
    changed = [w if n % 6 else draw.choice(["", "new"]) for n, w in enumerate(licence)]
    text = " ".join([*prose[:1000], "START", *changed[1:], "END", *prose[1000:]])
    began = time.process_time()
    [(name, coverage, _, start, end, _)] = license_scan.scan_text(text, license_scan.find_candidates([text], index)[0], index)
    assert time.process_time() - began < 1
    assert name == "long" and 0.83 < coverage < 0.86
    assert abs(start - text.index("START") - 6) < 60 and abs(end - text.index("END")) < 60


def test_notices_with_missing_words_are_found():
    """Whatever run of words is left out or replaced, as long as four fifths of the template remain."""
    index = license_scan.index_templates(LICENSE_TEMPLATES)
    for template in index:
        for gone in {1, len(template.words) - template.needed}:
            for at in range(len(template.words) - gone + 1):
                for instead in ([], ["other"] * gone):
                    left = template.words[:at] + instead + template.words[at + gone :]
                    text = " ".join(["some", "text", *left, "more"])
                    found = license_scan.scan_text(text, license_scan.find_candidates([text], index).get(0, []), index)
                    assert max((m[1] for m in found), default=0) >= 1 - gone / len(template.words) - 1e-9, text


def test_a_model_without_labels_knows_no_language():
    model = language_id.learn_languages(np.zeros((0, language_id.BUCKETS), np.float32), np.array([], dtype=str))
    assert model.families == {} and os.environ["TOKENIZER_DIR"]
