"""Language identification in two steps: the language family first, then the language within it.

Close relatives are hard to tell apart next to unrelated languages, so each step has one-versus-one
linear support vector machines of its own. Features are the relative frequencies of letter trigrams
(as UTF-8 bytes, lower-cased), hashed. Scoring looks up and adds the weights of a whole text's trigrams.

The classifiers always name one of the languages they know. How well a text fits the named language is
measured apart, by how much likelier its trigrams are there than by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Languages without a family here form one of their own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNKNOWN = "und"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: The classifiers learn from at most so many distinct texts of each language.
SAMPLE_PER_LANGUAGE = 300

#: ASCII characters that are no letters count as spaces.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


class Decision(NamedTuple):
    """A classifier that tells two families or two languages apart. Positive values speak for ``first``."""

    first: str
    second: str


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    decisions: list[Decision]
    weights: np.ndarray  # a row per bucket, a column per decision
    bias: np.ndarray
    likelihood: np.ndarray  # a row per language in alphabetical order, a column per bucket: log2, 0 is chance


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all trigrams of the texts, and where each text starts."""
    # Two spaces part the texts, so no trigram has letters of two of them.
    raw = [b" " + t.encode().translate(LETTERS_ONLY) + b" " for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    letters = np.frombuffer(b"".join(raw) + b"  ", np.uint8).astype(np.uint32)
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
    mixed += letters[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS), ends - [len(r) for r in raw]


def features(texts: list[str]) -> np.ndarray:
    """Relative frequencies of the trigram buckets, a row per text."""
    buckets, starts = _trigrams(texts)
    lengths = np.diff(np.append(starts, len(buckets)))
    row = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount(row * BUCKETS + buckets, minlength=len(texts) * BUCKETS)
    return (counts.reshape(len(texts), BUCKETS) / lengths[:, None]).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps.

    Both classes weigh the same, whatever their sizes.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    rate = 0.5 / (float((share * (x * x).sum(axis=1)).sum()) + 1 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    b = ahead_b = 0.0
    for step in range(steps):
        slack = share * sign * np.maximum(0, 1 - sign * (x @ ahead + ahead_b))
        new, new_b = ahead + rate * 2 * (slack @ x - penalty * ahead), ahead_b + rate * 2 * float(slack.sum())
        push = step / (step + 3)
        ahead, ahead_b = new + push * (new - w), new_b + push * (new_b - b)
        w, b = new, new_b
    return w, b


def learn_languages(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    known = sorted(map(str, set(languages)))
    families: dict[str, list[str]] = {}
    for language in known:
        families.setdefault(family_of(language), []).append(language)
    family = np.array([family_of(language) for language in languages], dtype=str)
    pairs = [(Decision(*p), family) for p in combinations(sorted(families), 2)]
    pairs += [(Decision(*p), languages) for members in families.values() for p in combinations(members, 2)]
    # Rare trigrams count as much as frequent ones once all have a like spread.
    scale = 1 / (x.std(axis=0) + 1e-4) / np.sqrt(BUCKETS) if len(x) else np.ones(BUCKETS)
    weights, bias = np.zeros((BUCKETS, len(pairs)), np.float32), np.zeros(len(pairs))
    for n, ((first, second), label) in enumerate(pairs):
        rows = (label == first) | (label == second)
        w, bias[n] = fit_svm((x[rows] * scale).astype(np.float32), label[rows] == first)
        weights[:, n] = w * scale
    # Chance counts as one more text, so what few texts lack is no proof against a language.
    seen = [(x[languages == n].sum(axis=0) + 1 / BUCKETS) / ((languages == n).sum() + 1) for n in known]
    likelihood = np.log2(np.array(seen, np.float32).reshape(-1, BUCKETS) * BUCKETS)
    return LanguageModel(families, [d for d, _ in pairs], weights, bias, likelihood)


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents with ``text`` and ``lang``: ``per_language`` distinct texts of each language, or all.

    These are the texts with the smallest hashes, so the sample doesn't depend on how the table is stored
    or how often a text occurs. Whole texts are used. Rows with a null or empty text or language are left out.
    """
    place = F.shiftrightunsigned(F.xxhash64("text"), 1)
    # Steps of a logarithmic scale: the few lowest hold the smallest hashes, whatever the number of texts.
    step = F.floor(F.log2(place + F.lit(1)) * 16).cast("int")
    labelled = labelled.where("length(text) > 0 AND length(lang) > 0")
    labelled = labelled.select("lang", place.alias("place"), step.alias("step"), "text")
    steps = labelled.select("lang", "place", "step").distinct().groupBy("lang", "step").count()
    last: dict[str, int] = {}
    taken: dict[str, int] = {}
    for r in sorted(steps.collect(), key=lambda r: r["step"]):
        if taken.get(r["lang"], 0) < per_language:
            taken[r["lang"]] = taken.get(r["lang"], 0) + r["count"]
            last[r["lang"]] = r["step"]
    if not last:
        return learn_languages(np.zeros((0, BUCKETS), np.float32), np.array([], dtype=str))
    drawn = F.col("step") <= F.create_map(*(F.lit(v) for pair in last.items() for v in pair))[F.col("lang")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few rows at a time, as each is a dense row of all buckets.
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                x = pa.array([row.tobytes() for row in features(part.column(2).to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], x], ["lang", "place", "features"])

    texts = labelled.where(drawn).groupBy("lang", "place").agg(F.lower(F.min("text")).alias("text"))
    rows = sorted(texts.mapInArrow(measure, "lang string, place long, features binary").collect(), key=lambda r: r[:2])
    chosen = [r for _, own in groupby(rows, key=lambda r: r["lang"]) for r in islice(own, per_language)]
    x = np.frombuffer(b"".join(r["features"] for r in chosen), np.float32).reshape(-1, BUCKETS)
    return learn_languages(x, np.array([r["lang"] for r in chosen], dtype=str))


def _winner(names: list[str], values: dict[Decision, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of the name that wins most of its duels, and how sure the closest one of these was."""
    votes, closest = np.zeros((len(names), n)), np.full((len(names), n), np.inf)
    for (a, first), (b, second) in combinations(enumerate(names), 2):
        value = values[Decision(first, second)]
        votes[a] += value > 0
        votes[b] += value <= 0
        closest[a], closest[b] = np.minimum(closest[a], value), np.minimum(closest[b], -value)
    best = np.argmax(votes + np.tanh(np.nan_to_num(closest, posinf=0.0)) / 4, axis=0)
    margin = np.clip(closest[best, np.arange(n)], -30, 30)
    return best, np.where(np.isinf(closest[best, np.arange(n)]), 1.0, 1 / (1 + np.exp(-3 * margin)))


def predict(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and fit of lower-cased texts."""
    buckets, starts = _trigrams(texts)
    lengths = np.diff(np.append(starts, len(buckets)))
    values = {
        d: np.add.reduceat(model.weights[:, n][buckets], starts, dtype=np.float64) / lengths + model.bias[n]
        for n, d in enumerate(model.decisions)
    }
    names = sorted(model.families)
    family, score = _winner(names, values, len(texts))
    language = np.full(len(texts), UNKNOWN, dtype=object)
    for n, name in enumerate(names):
        member, sure = _winner(model.families[name], values, len(texts))
        here = family == n
        language[here] = np.array(model.families[name], dtype=object)[member[here]]
        score = np.where(here, score * sure, score)
    row = np.searchsorted(sorted(sum(model.families.values(), [])), language.astype(str)).astype(np.uint32)
    each = model.likelihood.ravel()[buckets + np.repeat(row * np.uint32(BUCKETS), lengths)]
    return language, score, np.add.reduceat(each, starts, dtype=np.float64) / lengths


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``fit`` of every document.

    ``score`` tells how sure the choice among the known languages is. ``fit`` tells whether the text is in
    that language at all: the mean log2 of how much likelier its trigrams are there than by chance.
    Texts that are null or have no letter get ``und`` and 0, as do all texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(part.num_columns - 1).to_pylist()
                language, (score, fit) = np.full(len(texts), UNKNOWN, dtype=object), np.zeros((2, len(texts)))
                full = [n for n, t in enumerate(texts) if t is not None]
                if full and shared.value.families:
                    language[full], score[full], fit[full] = predict(shared.value, [texts[n] for n in full])
                columns = [*part.columns[:-1], pa.array(language, pa.string()), pa.array(score), pa.array(fit)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], "lang_pred", "score", "fit"])

    text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("_text")
    rows = docs.select("doc_id", *keep, text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(classify, f"{schema}, lang_pred string, score double, fit double")
