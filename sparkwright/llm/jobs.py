"""Corpus jobs over a folder of tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import boundary_bpe, collocations, edit_fingerprints, filter_audit, hilbert_shards
from sparkwright.llm import language_id, license_scan, maxent_lm, near_copies
from sparkwright.llm import packing, quality_rules, ranged_ans, repeat_removal, token_ids
from sparkwright.llm.vocabulary import vocabulary_text
from sparkwright.sources.tables import read_table
from sparkwright.workspace import fresh_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def fold(parts: int) -> Column:
    """A part from 0 on for every document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed from it."""
    removed = repeat_removal.remove_repeats(documents(spark, tables_dir))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(documents(spark, tables_dir))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    return maxent_lm.score_texts(documents(spark, tables_dir), fold(7) == 2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return packing.pack_best_fit(documents(spark, tables_dir), vocabulary_text(TOKENIZER))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies, and which document of each stays."""
    return near_copies.link_near_copies(documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    return boundary_bpe.encode_and_decode(documents(spark, tables_dir), vocabulary_text(RANKS))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near they are."""
    return edit_fingerprints.fingerprint_documents(documents(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with coverage and place."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = documents(spark, tables_dir), F.coalesce(fold(3) == 1, F.lit(False))
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model, held_out.alias("held_out")).drop("fit")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as entropy-coded files, read them back and return digests."""
    path = fresh_folder(spark, "token-files")
    tokens = token_ids.token_table(ranged_ans.in_order(documents(spark, tables_dir)), vocabulary_text(TOKENIZER))
    ranged_ans.write_token_files(tokens, path)
    return ranged_ans.read_token_digests(spark, path)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 24 shards that lie along a curve through language, source and length."""
    found = hilbert_shards.assign_shards(documents(spark, tables_dir), 24)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown, "place")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters."""
    judged = filter_audit.judge_documents(documents(spark, tables_dir))
    return filter_audit.audit_filters(judged, read_table(spark, tables_dir, "labels"))
