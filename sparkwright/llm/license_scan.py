"""Licence notices in documents: winnowed fingerprints find candidates, banded alignment measures them.

A template's runs of a few words are hashed, and winnowing keeps the smallest hash of each window. An inverted index
leads from these fingerprints to templates and places. Run and window are as long as a notice allows that
lacks as many words as it may, wherever these are, so every notice shares a fingerprint with its template. Each
shared one proposes where the template would start. Where enough of its words stand around, an alignment in a band
around that start counts those that occur in order. It takes one NumPy step for each word of the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.license_templates import LICENSE_TEMPLATES
from sparkwright.llm.words import PLAIN, hashed_words, mixed

LEAST_WORDS = 3
#: Letters and digits of ASCII, and everything beyond it.
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
WORDS_ONLY = bytes(PLAIN[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

MATCH_SCHEMA = (
    "doc_id long, license string, coverage double, matched_words int, start int, end int, matched_text string"
)


class Template(NamedTuple):
    """``needed`` words make a notice. Runs of ``run`` words have fingerprints, of which ``kept`` maps the winnowed ones
    to their places. ``band`` is how far words may be moved by others that are missing or added."""

    name: str
    words: list[str]
    hashes: np.ndarray
    needed: int
    run: int
    kept: dict[int, list[int]]
    band: int


def read_templates(folder: str) -> dict[str, str]:
    """The texts of all ``.txt`` files of a folder on Spark's driver, by file name, to look for besides or instead of
    ``LICENSE_TEMPLATES``."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("*.txt"))}


def run_hashes(hashes: np.ndarray, run: int) -> np.ndarray:
    """A fingerprint for each run of ``run`` words."""
    total = np.zeros(max(len(hashes) - run + 1, 0), np.uint64)
    for n in range(run):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[n : n + len(total)]
    return mixed(total)


def winnow(prints: np.ndarray, window: int) -> list[int]:
    """The places of the smallest fingerprint of each window, the last of equal ones."""
    starts = range(max(len(prints) - window + 1, 0))
    return sorted({n + window - 1 - int(np.argmin(prints[n : n + window][::-1])) for n in starts})


def index_templates(templates: dict[str, str], least: float = 0.8) -> list[Template]:
    """Templates need three words at least."""
    index = []
    for name, text in templates.items():
        words = [w.lower() for w in WORD.findall(text)]
        if len(words) < LEAST_WORDS:
            raise ValueError(f"a licence template needs {LEAST_WORDS} words or more: {text!r}")
        needed = next(n for n in range(1, len(words) + 1) if n >= least * len(words))
        missing = len(words) - needed
        # However the missing words are spread, so many others stay next to each other.
        together = -(-needed // (missing + 1))
        window = 2 if together > 2 else 1
        hashes = hashed_words([text.lower()], WORDS_ONLY).hashes
        prints = run_hashes(hashes, together - window + 1)
        kept: dict[int, list[int]] = {}
        for place in winnow(prints, window):
            kept.setdefault(int(prints[place]), []).append(place)
        index.append(Template(name, words, hashes, needed, together - window + 1, kept, max(2, len(words) // 10, missing)))
    return index


def find_candidates(texts: list[str], index: list[Template]) -> dict[int, list[tuple[int, int]]]:
    """For the number of each text with candidates, the templates and the words at which they would start."""
    hashes, ends, _ = hashed_words([t.lower() for t in texts], WORDS_ONLY)
    starts = np.append(0, ends[:-1])
    inverted: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for number, template in enumerate(index):
        for key, places in template.kept.items():
            inverted.setdefault(template.run, {}).setdefault(key, []).extend((number, place) for place in places)
    proposed: dict[int, list[tuple[int, int]]] = {}
    for run, postings in inverted.items():
        prints = run_hashes(hashes, run)
        # Runs that cross into the next text do no harm: too few words of a template stand around them.
        for at in np.flatnonzero(np.isin(prints, np.array(list(postings), np.uint64))).tolist():
            for number, place in postings[int(prints[at])]:
                proposed.setdefault(number, []).append((at, at - place))
    found: dict[int, list[tuple[int, int]]] = {}
    for number, pairs in proposed.items():
        template = index[number]
        inside = np.flatnonzero(np.isin(hashes, template.hashes))
        at, first = np.array(pairs).T
        text = np.searchsorted(ends, at, side="right")
        low = np.maximum(first - template.band, starts[text])
        high = np.minimum(first + len(template.words) + template.band, ends[text])
        enough = np.searchsorted(inside, high) - np.searchsorted(inside, low) >= template.needed
        for n, start in zip(text[enough].tolist(), (first - starts[text])[enough].tolist()):
            found.setdefault(n, []).append((number, start))
    return found


#: What a matching word is worth where a notice begins and ends, when each word too many or missing costs 1.
MATCH = 4


def _around(length: int, words: np.ndarray, start: int, band: int) -> np.ndarray:
    """The words in the band around ``start``. Places outside the document match nothing."""
    around = np.full(length + 2 * band, -1)
    low, high = max(start - band, 0), min(start + length + band, len(words))
    if low < high:
        around[low - start + band : high - start + band] = words[low:high]
    return around


def _reach(template: np.ndarray, words: np.ndarray, start: int, band: int) -> tuple[int, int]:
    """How many template words occur in order near ``start``, and the first word by which that many have."""
    around = _around(len(template), words, start, band)
    # One place for each shift against the template.
    best = np.zeros(2 * band + 1, np.int64)
    for n, wanted in enumerate(template):
        # Either the template's word is missing, or it matches, or a word of the document is one too many.
        missing = np.append(best[1:], best[-1])
        best = np.maximum.accumulate(np.maximum(missing, best + (around[n : n + 2 * band + 1] == wanted)))
    return int(best[-1]), start + len(template) - 1 - band + int(np.argmax(best == best[-1]))


def _densest_end(template: np.ndarray, words: np.ndarray, start: int, band: int) -> int:
    """Where the stretch ends that matches best, when words too many and missing ones have a cost."""
    around = _around(len(template), words, start, band)
    cost = np.arange(2 * band + 1)
    best, top, end = np.zeros(2 * band + 1, np.int64), 0, start
    for n, wanted in enumerate(template):
        missing = np.append(best[1:], 0) - 1
        matched = np.where(around[n : n + 2 * band + 1] == wanted, best + MATCH, 0)
        best = np.maximum.accumulate(np.maximum(missing, matched) + cost) - cost
        place = int(np.argmax(best))
        if best[place] > top:
            top, end = int(best[place]), start + n - band + place
    return end


def align(template: list[str], words: list[str], start: int, band: int) -> tuple[int, int, int]:
    """How many template words occur in order near ``start``, and the first and last word that match."""
    codes = {w: n for n, w in enumerate(dict.fromkeys(template))}
    wanted, there = np.array([codes[w] for w in template]), np.array([codes.get(w, -1) for w in words])
    count, last = _reach(wanted, there, start, band)
    if not count:
        return 0, 0, -1
    # The last row of the band can begin after the last match.
    last = min(last, len(there) - 1)
    while there[last] < 0:
        last -= 1
    # The same from the end backwards gives the first word.
    _, back = _reach(wanted[::-1], there[last::-1], last - len(template) + 1 - start, band)
    first = max(last - back, 0)
    while there[first] < 0:
        first += 1
    return count, first, last


def densest_stretch(template: list[str], words: list[str], start: int, band: int) -> tuple[int, int]:
    """The first and last word of a notice near ``start``, without single words of it that stand far off."""
    codes = {w: n for n, w in enumerate(dict.fromkeys(template))}
    wanted, there = np.array([codes[w] for w in template]), np.array([codes.get(w, -1) for w in words])
    last = _densest_end(wanted, there, start, band)
    return last - _densest_end(wanted[::-1], there[last::-1], last - len(template) + 1 - start, band), last


def scan_text(text: str, hits: list[tuple[int, int]], index: list[Template]) -> list[tuple]:
    """Matches of one text. ``hits`` are templates and the words at which they would start."""
    spots = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spots]
    found = []
    done: dict[int, int] = {}
    for number, start in sorted(set(hits)):
        template = index[number]
        if start <= done.get(number, start - 1):
            continue
        # Twice the band covers that of all starts up to one band further on.
        done[number] = start + template.band
        count, first, last = align(template.words, words, start, 2 * template.band)
        if count >= template.needed:
            low, high = densest_stretch(template.words, words, start, 2 * template.band)
            within, *ends = align(template.words, words[low : high + 1], start - low, 2 * template.band)
            if within >= template.needed:
                count, first, last = within, low + ends[0], low + ends[1]
            a, b = spots[first][0], spots[last][1]
            found.append((template.name, count / len(template.words), count, a, b, text[a:b]))
    # Of notices that overlap, the one with the best coverage stands, and the shortest of equal ones.
    chosen: list[tuple] = []
    for match in sorted(found, key=lambda m: (-m[1], -m[2], m[4] - m[3], m[3])):
        if all(match[4] <= other[3] or other[4] <= match[3] for other in chosen):
            chosen.append(match)
    return sorted(chosen, key=lambda m: m[3])


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = LICENSE_TEMPLATES, least_coverage: float = 0.8
) -> DataFrame:
    """Every place where a document has ``least_coverage`` of a template's words, in order.

    Words may be added in between, on balance as many as may be missing, a tenth of the template or two.
    Where several templates fit, the one that is covered best is reported.

    Returns ``doc_id``, ``license``, ``coverage`` (share of the template), ``matched_words``, ``start`` and
    ``end`` (characters) and ``matched_text``. Documents without a notice, and null texts, have no row.
    """
    index = index_templates(templates, least_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(1).to_pylist()
                for n, hits in find_candidates(texts, index).items():
                    rows += [(part.column(0)[n].as_py(), *m) for m in scan_text(texts[n], hits, index)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            names = [c.split()[0] for c in MATCH_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, MATCH_SCHEMA)
