"""Turns raw documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before kept, and its decisions take effect: rejected
documents and repeated passages are gone for the next. Between stages the documents are written as
Parquet to the cluster's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import language_id, near_copies, packing, quality_rules, repeat_removal
from sparkwright.llm.jobs import TOKENIZER
from sparkwright.llm.vocabulary import vocabulary_text
from sparkwright.workspace import fresh_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A text that fits its likeliest language less than this is in none of the languages. Held-out prose of 50 words
#: or more has 1 at least, and nearly all prose in a language that the model hasn't learned is below 0.
LEAST_LANGUAGE_FIT = 0.5


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.judge_quality(docs, *COLUMNS[1:]).where("kept").select(*COLUMNS)


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    model = language_id.fit_language_model(docs)
    found = language_id.identify_languages(docs, model, *(F.col(c) for c in COLUMNS[1:]))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("fit") >= LEAST_LANGUAGE_FIT)).select(*COLUMNS)


def near_copy_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, which share 80% of their five-word shingles, and one of equal rows."""
    groups = near_copies.link_near_copies(docs, percent=80, shingle_words=5)
    others = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def repeat_cleaning(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the passages that an earlier document has. Documents of which nothing is left go."""
    cleaned = repeat_removal.remove_repeats(docs, "lang", "source")
    text = F.col("kept_text")
    return cleaned.where(F.length(F.trim(text)) > 0).select(
        "doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars")
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2,048 tokens."""
    return packing.pack_best_fit(docs, vocabulary_text(TOKENIZER), forget=True)


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("near-copy removal", near_copy_removal),
    ("repeat removal", repeat_cleaning),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
