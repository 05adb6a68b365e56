"""Jobs over the ``documents`` and ``pages`` tables: each applies one operator to every row and returns compact results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.collocations import collocations
from tillwise.llm.contamination import contamination, is_contaminated
from tillwise.llm.credentials import common_words, secrets
from tillwise.llm.licenses import licenses
from tillwise.llm.line_templates import drop_recurring_lines
from tillwise.llm.packing import pack, sequence_pieces
from tillwise.llm.page_text import page_text
from tillwise.llm.repeated_bytes import remove_repeated
from tillwise.llm.repetition import repetition
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash import near_duplicates
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return documents(spark, data_dir).select("doc_id", repetition(F.col("text")).alias("rules")).select("doc_id", "rules.*")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as compact files and lists what the files hold per document."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in training sequences of 1024 tokens."""
    sequences = pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0, length=1024)
    pieces = sequence_pieces(sequences)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and whether that is too much."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    c = F.col("contamination")
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), F.size(c["hits"]).cast("long").alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        is_contaminated(c).alias("contaminated"))


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes that keep equal texts together."""
    text = F.col("text")
    docs = documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(docs, 40, F.col("size"), F.col("text_hash"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format and the places of all findings."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", secrets(F.col("text"), common_words(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "value")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wordings of every document, one row per finding, with their coverage and place."""
    found = documents(spark, data_dir).select("doc_id", F.explode(licenses(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    kept = drop_recurring_lines(documents(spark, data_dir))
    return kept.select("doc_id", F.size("dropped_lines").cast("long").alias("n_dropped"), "dropped_lines", "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once, and how much was removed.

    A cut may split a character; ``text`` shows its rest as U+FFFD, while ``kept_sha256`` is of the exact bytes.
    """
    kept = remove_repeated(documents(spark, data_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of 2 to 5 words of each language."""
    return collocations(documents(spark, data_dir))
