"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds a ratio of a document's counts. The counts are built-in expressions too, so the
verdict is part of the scan's projection, without user functions, shuffles or further passes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Keep documents with ``least <= count / per <= most``. A ratio without a divisor is 0."""

    name: str
    count: str
    per: str
    least: float
    most: float


#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is it that for with as was be by on this are from or an at "
    "der die das und ist nicht mit von den zu ein im auf als dem "
    "le la les de des et un une est pour que dans sur par du au qui "
    "el los las en y una por con se del al es"
).split()

#: Ratios of the counts below. The bounds follow common filters for web text.
RULES = (
    Rule("mean_word_chars", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.4),
    Rule("repeated_word_ratio", "n_repeat_words", "n_words", 0.0, 0.5),
)
LEAST_WORDS = 50

SPACES = " \t\n\x0b\f\r"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text has twice or more.

    Windows are told apart by a 64-bit hash. Sorting them with their places puts equal ones side by side.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.greatest(F.lit(0), F.size(words) - 2),
    )

    def places(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda w, i: (w["window"] == F.get(ordered, i + 1)["window"]).eqNullSafe(True)
            | ((i > 0) & (w["window"] == F.get(ordered, i - 1)["window"]).eqNullSafe(True)),
        )
        return F.array_sort(F.transform(same, lambda w: w["place"]))

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
        # A window adds the words that the one before it doesn't cover.
        return F.aggregate(
            let(F.array_sort(placed), places),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
            lambda seen, place: F.struct(
                place.alias("last"), (seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words")
            ),
            lambda seen: seen["words"],
        )

    # Most texts repeat nothing, which is quicker to find out than where they do.
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts that rules divide, for one text column. A null text has no words."""
    text = F.coalesce(text, F.lit(""))
    stop_words = [form(w) for w in STOP_WORDS for form in (str, str.capitalize, str.upper)]
    of_words = let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
        ),
    )
    of_lines = let(
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
        lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ),
    )
    return {
        "of_words": of_words,
        "of_lines": of_lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    }


def judge_quality(
    docs: DataFrame, *keep: str, rules: tuple[Rule, ...] = RULES, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or more than half of them in
    repeated 3-word windows), ``kept``, ``failed_rules`` (names), the counts that the other rules use, and
    the columns named in ``keep``. Null and empty texts fail.
    """
    extra = [F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep)]
    counted = docs.select("doc_id", *extra, *(c.alias(n) for n, c in text_counts(F.col("text")).items()))
    own = [f"kept_{n}" for n in range(len(keep))]
    counted = counted.select("doc_id", *own, "of_words.*", "of_lines.*", "word_chars", "n_symbols")
    base_failed = F.expr(f"n_words < {least_words} OR 100 * n_repeat_words > 50 * n_words")
    broken = [
        F.when(F.expr(f"coalesce(try_divide({r.count}, {r.per}), 0.0) NOT BETWEEN {r.least} AND {r.most}"), F.lit(r.name)) for r in rules
    ]
    passed = reduce(lambda a, b: a & b, (b.isNull() for b in broken), ~base_failed)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), passed.alias("kept"), F.array_compact(F.array(*broken)).alias("failed_rules"),
        "n_stop_words", "n_lines", *(F.col(n).alias(c) for n, c in zip(own, keep)),
    )
