"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. It
works on everything its predecessor kept. All but the last return the columns of
the documents table. Each row is judged by its own text; ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.llm import near_dedup, quality_classifier, quality_rules, queries, secret_scan, sequence_packing
from hyetos.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, quality_classifier.add_features(spark, docs), tables_dir)
    return quality_classifier.keep_good(spark, docs, model)


def keep_regular(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules on length, repetition and likeness to trusted text."""
    # The rules add columns; each document travels whole beside them, so none of its own is lost.
    carried = docs.select("doc_id", "text", F.struct("*").alias("document"))
    # Written first: a filter on the verdict would otherwise repeat its whole computation.
    judged = stored(spark, quality_rules.apply_rules(spark, carried, queries.trusted_documents(spark, tables_dir)), "judged")
    return judged.where("kept").select("document.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat an id and its text."""
    # Written, so that a row has the same number in every later step.
    rows = stored(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_dedup.near_duplicates(spark, rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    # The smallest id of a group stays; a row without an id only if no other has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that look live; examples that many owners copy stay."""
    return secret_scan.mask_secrets(docs, secret_scan.scan_secrets(spark, docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return sequence_packing.pack_documents(spark, docs, queries.vocabulary(queries.BYTE_BPE))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_one_of_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
