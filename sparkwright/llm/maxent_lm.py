"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times that of the word
within its class. Classes are hashes of word endings. A log-linear model gives the class probability
from hashed features of the words before: the last one (bigram), the second last alone (skip) and both
(trigram). The classes of both are a further feature, for words that training texts seldom have. Gradient
updates train it; every update is a Spark job over all training texts. Within a class, words have their
add-one relative frequency over the whole corpus.

The word counts travel between ranges of documents and the owners of hash intervals. A range sends
each distinct word once, however often it occurs, and gets the corpus count back. So neither a common
word nor a large document makes a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ranges import document_ranges, key_and_text, original_id
from sparkwright.llm.words import hashed_words, mixed
from sparkwright.workspace import fresh_folder

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
#: The end of a text counts as a word, alone in its class.
END = np.uint64(0)
#: The features by class, bigram, skip and trigram features, in the order in which updates fit them.
KINDS = 4
UPDATES = 4
#: Hashed features of a kind: one for so many training tokens, between these bounds.
TOKENS_PER_FEATURE, FEWEST, MOST = 1 << 13, 1 << 12, 1 << 16
#: Text of which one piece of a gradient is made, and histories whose probabilities are held at a time.
PIECE_BYTES, HISTORIES = 4 << 20, 1 << 12
#: Features whose sums travel together.
BLOCK = 1 << 10

COUNT_SCHEMA = "kind string, range int, bucket int, data binary, tokens long, words long"


class ClassModel(NamedTuple):
    """Weights of the classes: ``bias`` for any token, ``features`` by kind and hash of the words before."""

    bias: np.ndarray
    features: np.ndarray

    def likelihoods(self, history: dict[int, np.ndarray]) -> np.ndarray:
        """Positive numbers in proportion to the probability of each class, after features given by kind."""
        [size] = {len(places) for places in history.values()}
        score = np.tile(self.bias, (size, 1))
        for kind, places in history.items():
            score += np.take(self.features[kind], places, axis=0, mode="clip")
        # Within what single precision holds.
        return np.exp(np.clip(score, -80, 80, out=score), out=score)

    def log_probability(self, history: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of class ``own`` after every history."""
        found, one = np.empty(len(own)), np.ones(CLASSES, np.float32)
        for at in range(0, len(own), HISTORIES):
            likely = self.likelihoods(dict(enumerate(history[:, at : at + HISTORIES])))
            found[at : at + HISTORIES] = np.log(likely[np.arange(len(likely)), own[at : at + HISTORIES]] / (likely @ one))
        return found


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A key for every token with its class in the lowest bits, and where each text's tokens end."""
    hashes, ends, tails = hashed_words(texts)
    classes = mixed(tails.astype(np.uint64)) % np.uint64(CLASSES - 1) + np.uint64(1)
    keys = (hashes & ~np.uint64(CLASSES - 1)) | classes
    return np.insert(keys, ends, END), ends + np.arange(1, len(ends) + 1)


def histories(keys: np.ndarray, ends: np.ndarray, features: int) -> np.ndarray:
    """For every token the features of the words before it: both classes, then the hashed last word, the
    second last, and both words.

    Words are told apart by their whole hash. Before a text stand ends.
    """
    before, second = np.roll(keys, 1), np.roll(keys, 2)
    starts = np.concatenate([[0], ends[:-1]])
    before[starts] = second[starts] = END
    second[np.minimum(starts + 1, len(keys) - 1)] = END
    classes = (_own_class(second) << CLASS_BITS) | _own_class(before)
    both = mixed(before) + np.uint64(3) * second
    hashed = np.stack([mixed(before), mixed(~second), mixed(both)]) % np.uint64(features)
    return np.vstack([classes, hashed.astype(np.int64)])


def _own_class(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CLASSES - 1)).astype(np.int64)


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's interval of hashes starts among sorted keys."""
    steps = np.array([(n << 64) // buckets for n in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, steps), len(keys))


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * 6
    names = [c.split()[0] for c in COUNT_SCHEMA.split(", ")]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def gather_counts(placed: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts for the words of every range, and the totals of every class."""

    def send(table: pa.Table) -> pa.Table:
        texts, training = table["text"].to_pylist(), table["training"].to_numpy()
        keys, ends = word_keys(texts)
        learned = np.repeat(training, np.diff(ends, prepend=0))
        distinct, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which[learned], minlength=len(distinct)).astype("<u4")
        edges, number = _bucket_edges(distinct, buckets), table["range"][0].as_py()
        return _rows([
            ("word", number, b, distinct[i:j].tobytes() + counts[i:j].tobytes(), None, None)
            for b, (i, j) in enumerate(zip(edges, edges[1:]))
            if i < j
        ])

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [len(r["data"]) // 12 for r in rows]
        keys = np.concatenate([np.frombuffer(r["data"], "<u8", n) for r, n in zip(rows, sizes)])
        counts = np.concatenate([np.frombuffer(r["data"], "<u4", n, 8 * n) for r, n in zip(rows, sizes)])
        distinct, which = np.unique(keys, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, which, counts.astype(np.int64))
        answers = np.split(total[which], np.cumsum(sizes)[:-1])
        classes = (distinct & np.uint64(CLASSES - 1)).astype(np.int64)
        tokens = np.bincount(classes, total, CLASSES)
        words = np.bincount(classes[total > 0], minlength=CLASSES)
        return _rows(
            [("word", r["range"], r["bucket"], a.astype("<i8").tobytes(), None, None) for r, a in zip(rows, answers)]
            + [("total", None, c, None, int(tokens[c]), int(words[c])) for c in np.flatnonzero(tokens)]
        )

    sent = placed.groupBy("range").applyInArrow(send, COUNT_SCHEMA)
    return sent.groupBy("kind", "bucket").applyInArrow(count, COUNT_SCHEMA)


def _pieces(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about PIECE_BYTES."""
    number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // PIECE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if start < end:
            yield texts.slice(start, end - start).to_pylist()


def class_counts(model: ClassModel, kind: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each feature of a kind: as seen in the texts, and as the model expects."""
    features = model.features.shape[1]
    keys, ends = word_keys(texts)
    history = histories(keys, ends, features)
    seen = np.bincount(history[kind] * CLASSES + _own_class(keys), minlength=features * CLASSES)
    # Only features with weights count. Equal histories are one row; those with the same feature of this kind
    # stand together.
    kinds = [kind, *(k for k in range(KINDS) if k != kind and model.features[k].any())]
    shifts = np.arange(16 * len(kinds) - 16, -1, -16).astype(np.uint64)
    packed = np.zeros(len(keys), np.uint64)
    for k, shift in zip(kinds, shifts):
        packed |= history[k].astype(np.uint64) << shift
    packed.sort()
    firsts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    distinct, times = packed[firsts], np.diff(firsts, append=len(packed)).astype(np.float32)
    expected, one = np.zeros((features, CLASSES)), np.ones(CLASSES, np.float32)
    for at in range(0, len(distinct), HISTORIES):
        some = distinct[at : at + HISTORIES]
        places = {k: ((some >> shift) & np.uint64(MOST - 1)).astype(np.int64) for k, shift in zip(kinds, shifts)}
        likely = model.likelihoods(places)
        likely *= (times[at : at + HISTORIES] / (likely @ one))[:, None]
        starts = np.flatnonzero(np.diff(places[kind], prepend=-1))
        expected[places[kind][starts]] += np.add.reduceat(likely, starts)
    return seen.reshape(features, CLASSES), expected


def train_classes(texts: DataFrame, tokens: np.ndarray, updates: int = UPDATES) -> ClassModel:
    """Fit the class model to a column of texts by gradient updates. ``tokens`` counts those of each class.

    Each update fits the features of one kind, of which every token has one. Adding the log ratio of seen and
    expected counts to their weights is then a full step of iterative scaling.
    """
    features = min(MOST, max(FEWEST, 1 << int(tokens.sum() // TOKENS_PER_FEATURE).bit_length()))
    bias = np.log((tokens + 1) / (tokens + 1).sum()).astype(np.float32)
    model = ClassModel(bias, np.zeros((KINDS, features, CLASSES), np.float32))
    schema = "block int, seen binary, expected binary"

    def sums(block: int, seen: np.ndarray, expected: np.ndarray) -> dict:
        return {"block": block, "seen": seen.astype("<f4").tobytes(), "expected": expected.astype("<f4").tobytes()}

    def add_up(table: pa.Table) -> pa.Table:
        seen, expected = (sum(np.frombuffer(b.as_py(), "<f4").astype(float) for b in table[c]) for c in ("seen", "expected"))
        return pa.Table.from_pylist([sums(table["block"][0].as_py(), seen, expected)], arrow)

    arrow = pa.schema([("block", pa.int32()), ("seen", pa.binary()), ("expected", pa.binary())])
    for update in range(updates):
        shared, kind = texts.sparkSession.sparkContext.broadcast(model), update % KINDS

        def count(batches):
            seen, expected = np.zeros((2, features, CLASSES))
            for batch in batches:
                for piece in _pieces(batch.column(0)):
                    more = class_counts(shared.value, kind, piece)
                    seen += more[0]
                    expected += more[1]
            for at in range(0, features, BLOCK):
                if seen[at : at + BLOCK].any():
                    row = sums(at // BLOCK, seen[at : at + BLOCK], expected[at : at + BLOCK])
                    yield pa.RecordBatch.from_pylist([row], arrow)

        weights = model.features.copy()
        # What comes back is two numbers for each feature and class, whatever the corpus.
        for r in texts.mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema).collect():
            seen, expected = (np.frombuffer(b, "<f4").reshape(-1, CLASSES) for b in (r.seen, r.expected))
            # One more on both sides holds rare features back.
            weights[kind, r.block * BLOCK : (r.block + 1) * BLOCK] += np.log((seen + 1) / (expected + 1))
        shared.unpersist()
        model = ClassModel(bias, weights)
    return model


def score_texts(docs: DataFrame, held_out: Column, updates: int = UPDATES) -> DataFrame:
    """Learn from the documents that are not held out, and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (add-one unigram) and ``score`` (the model),
    both as log10 probabilities of the whole text. Null texts count as empty: one end.
    """
    spark = docs.sparkSession
    keyed = key_and_text(docs)
    ranges = document_ranges(keyed)
    held = F.coalesce(held_out, F.lit(False))
    placed = key_and_text(docs).withColumn("range", ranges.of(F.col("doc_id"))).withColumn("training", ~held)
    folder = fresh_folder(spark, "word-counts")
    gather_counts(placed, ranges.count).write.parquet(folder)
    counts = spark.read.schema(COUNT_SCHEMA).parquet(folder)

    tokens, words = np.zeros((2, CLASSES), np.int64)
    totals = counts.where("kind = 'total'").groupBy("bucket").agg(F.sum("tokens").alias("t"), F.sum("words").alias("w"))
    for r in totals.collect():
        tokens[r["bucket"]], words[r["bucket"]] = r["t"], r["w"]
    n_train, n_words = int(tokens.sum()), int(words.sum())
    log_rest = np.log10(tokens + words + 1)
    model = spark.sparkContext.broadcast(train_classes(placed.where("training").select("text"), tokens, updates))

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        keys, ends = word_keys(table["text"].to_pylist())
        found = found.sort_by("bucket")
        count = np.frombuffer(b"".join(found["data"].to_pylist()), "<i8")
        _, which = np.unique(keys, return_inverse=True)
        seen = count[which]
        own = _own_class(keys)
        log_class = model.value.log_probability(histories(keys, ends, model.value.features.shape[1]), own) / np.log(10)
        starts = np.concatenate([[0], ends[:-1]])
        log_seen = np.log10(seen + 1.0)
        size = np.diff(ends, prepend=0)
        base = np.add.reduceat(log_seen, starts) - size * np.log10(n_train + n_words + 1)
        full = np.add.reduceat(log_class + log_seen - log_rest[own], starts)
        known = np.add.reduceat((seen > 0).astype(np.int64), starts)
        held = np.logical_not(table["training"].to_numpy())
        return pa.Table.from_arrays(
            [table["doc_id"], *map(pa.array, [held, size, known, np.full(len(ends), n_train), base, full])], names
        )

    scored = placed.groupBy("range").cogroup(counts.where("kind = 'word'").groupBy("range")).applyInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumn("doc_id", original_id(F.col("doc_id")))
