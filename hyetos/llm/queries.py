"""The corpus jobs over a folder of Parquet tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm import (
    license_scan, near_dedup, piece_encoding, quality_classifier, quality_rules, secret_scan, sequence_packing, source_divergence, spelling_variants,
    token_archive, toxicity, vector_search, web_archive,
)
from hyetos.sources.tables import read_table, stored, work_dir

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, features: DataFrame, tables_dir: str) -> quality_classifier.QualityModel:
    """A model of the labelled documents outside the held-out third."""
    labels = quality_classifier.training_labels(read_table(spark, tables_dir, "labels"))
    return quality_classifier.fit_model(features.join(labels, "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document of good quality?"""
    features = stored(spark, quality_classifier.add_features(spark, read_table(spark, tables_dir, "documents")), "features")
    scores = quality_classifier.add_scores(features, quality_model(spark, features, tables_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", quality_classifier.held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document go in training sequences of 1024 tokens?"""
    return sequence_packing.pack_documents(spark, read_table(spark, tables_dir, "documents"), vocabulary(BYTE_BPE))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that reviewers found good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the rules on length, repetition and likeness to trusted text?"""
    judged = quality_rules.apply_rules(spark, read_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licence does each document say it is?"""
    return license_scan.scan_licenses(spark, read_table(spark, tables_dir, "documents"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list their captures in global order."""
    out = work_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, tables_dir, "pages"), f"{out}/warc")
    web_archive.write_runs(spark, f"{out}/warc", f"{out}/runs")
    captures = web_archive.capture_history(spark, f"{out}/runs")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 20 vectors are nearest to each twentieth one?"""
    return vector_search.nearest_vectors(spark, read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to a compressed archive, and check them as read back."""
    out = work_dir(spark, "tokens")
    token_archive.write_archive(spark, read_table(spark, tables_dir, "documents"), out, vocabulary(BYTE_BPE))
    return token_archive.id_checksums(token_archive.read_archive(spark, out))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    encoded = stored(spark, piece_encoding.encode_pieces(spark, read_table(spark, tables_dir, "documents"), vocabulary(PIECES)), "pieces")
    return piece_encoding.check_pieces(spark, encoded, vocabulary(PIECES))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by pairs of words?"""
    return near_dedup.near_duplicates(spark, read_table(spark, tables_dir, "documents"), width=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which credentials does each document hold, and which of them look live?"""
    return secret_scan.secret_report(secret_scan.scan_secrets(spark, read_table(spark, tables_dir, "documents")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    docs = read_table(spark, tables_dir, "documents")
    labels = toxicity.training_labels(read_table(spark, tables_dir, "labels"))
    scores = toxicity.add_scores(spark, docs, toxicity.fit_model(docs, labels))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart are the sources of each language in their word use, and which terms set them apart?"""
    return source_divergence.divergence(spark, read_table(spark, tables_dir, "documents"))


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words are rare spellings of more usual ones?"""
    return spelling_variants.spelling_variants(spark, read_table(spark, tables_dir, "documents"))
