"""Prepares a corpus for training: filters, deduplicates and decontaminates documents, then packs their tokens.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder with the other tables; all but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.contamination import contamination, is_contaminated
from tillwise.llm.jobs import tokenizer_file
from tillwise.llm.line_templates import drop_recurring_lines
from tillwise.llm.packing import pack, sequence_pieces
from tillwise.llm.repetition import repetition
from tillwise.llm.scratch import saved
from tillwise.llm.simhash import near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short or repeat themselves; null and empty texts go too."""
    return docs.filter(repetition(F.col("text"))["kept"])


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops boilerplate lines that recur across documents; every document stays, ``n_chars`` follows its text."""
    kept = drop_recurring_lines(docs).drop("dropped_lines")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that share an id are one document and stay together. A group in which no
    document has an id stays whole.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(~is_contaminated(F.col("contamination"))).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row for each document's part of a sequence with its ids."""
    return sequence_pieces(pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=1024))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
