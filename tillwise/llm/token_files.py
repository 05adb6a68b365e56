"""Compact files of token ids: Huffman-coded blocks in document order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.huffman import BlockCoder, code_lengths
from tillwise.llm.packing import part_starts, token_runs
from tillwise.llm.scratch import saved

#: Columns that say which documents a block holds and where it lies.
PLACE = ["part", "part_start", "n_tokens", "doc_ids", "doc_tokens"]


def id_counts(runs: DataFrame) -> np.ndarray:
    """How often each id occurs; tasks count on their own, so the driver sees a row for each id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch[0]:
                own = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
                if len(own) > len(total):
                    total, own = own, total
                total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = runs.select("tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((i for i, _ in rows), default=-1) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of all documents below ``path``, in ascending order of their id.

    ``path/codes`` holds the code length of each token id, found from the counts over all
    documents. ``path/blocks`` holds one row for some thousand tokens: the documents'
    ids and token counts, the coded bits and the bit offsets at which decoding may start.
    Blocks follow each other by ``part`` and ``part_start``, in the files too.
    Null texts count as empty and have only the end id; null ids come first.
    """
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    runs = saved(token_runs(ordered, tokenizer, end_id, id_col, text_col), "token-runs")
    lengths = code_lengths(id_counts(runs))
    rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    docs.sparkSession.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{path}/codes")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                bits, checkpoints = coder.encode(np.frombuffer(batch["tokens"][k].as_buffer(), "<u4"))
                columns = [*batch.slice(k, 1).select(PLACE).columns, pa.array([bits], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [*PLACE, "bits", "checkpoints"])

    place = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.select(*PLACE).schema)
    # Reading the runs back mixes their parts, so each part is brought together again: one file for each, named in their order.
    parts = runs.agg(F.max("part")).first()[0]
    blocks = runs.mapInArrow(code, f"{place}, bits binary, checkpoints array<long>")
    blocks = blocks.repartitionById((parts or 0) + 1, "part").sortWithinPartitions("part_start")
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    blocks = spark.read.parquet(f"{path}/blocks")
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in codes), default=-1) + 1, np.int64)
    for r in codes:
        lengths[r["id"]] = r["length"]
    starts = part_starts(blocks)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BlockCoder(lengths)
        table = coder.table() if len(lengths) else None
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                sizes = np.array(row["doc_tokens"].as_py(), np.int64)
                ids = coder.decode(row["bits"].as_py(), row["checkpoints"].as_py(), int(sizes.sum()), table)
                ends = np.cumsum(sizes)
                first = starts[row["part"].as_py()] + row["part_start"].as_py()
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, pa.array(first + ends - sizes), pa.array(sizes),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")
