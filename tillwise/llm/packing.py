"""Token sequences of one length, packed by concatenating all documents and cutting."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved
from tillwise.llm.tokens import shared_encoder

#: Tokens after which a run of documents is written. Parquet readers hold some thousand rows at once, so a row must stay small.
RUN_TOKENS = 8192
#: Neighbouring runs that are cut together.
JOINED_RUNS = 64
PIECES = "array<struct<doc_id:{0},start:long,length:long,doc_tokens:long,offset:long>>"


def token_runs(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Documents as runs of tokens: one row for some thousand tokens.

    ``part`` numbers the task and ``part_start`` counts the task's tokens before the row;
    ``tokens`` holds the ids, ``doc_ids`` and ``doc_tokens`` the documents in order.
    """
    kind = docs.schema[id_col].dataType
    schema = f"part int, part_start long, n_tokens long, tokens binary, doc_ids array<{kind.simpleString()}>, doc_tokens array<long>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        width = encoder.dtype.itemsize

        def run(ids: list, texts: list[bytes], kind: pa.DataType) -> pa.RecordBatch:
            sizes = [len(t) // width for t in texts]
            tokens = np.frombuffer(b"".join(texts), encoder.dtype).astype("<u4").tobytes()
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([sum(sizes)], pa.int64()),
                       pa.array([tokens], pa.binary()), pa.array([ids], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["part", "part_start", "n_tokens", "tokens", "doc_ids", "doc_tokens"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for k in range(batch.num_rows):
                ids.append(batch[0][k].as_py())
                texts.append(encoder.encode(batch[1][k].as_py()))
                size += len(texts[-1]) // width
                if size >= RUN_TOKENS or k == batch.num_rows - 1:
                    yield run(ids, texts, batch.schema.field(0).type)
                    ids, texts, start, size = [], [], start + size, 0

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def part_starts(runs: DataFrame) -> dict[int, int]:
    """Tokens before each part. The driver sees one total per task that wrote the parts."""
    totals = sorted(runs.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens"))).collect())
    return dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))


def joined_runs(batch: pa.RecordBatch) -> Iterator[dict]:
    """The runs of a batch; up to ``JOINED_RUNS`` that follow each other in their part become one."""
    for at in range(0, batch.num_rows, JOINED_RUNS):
        rows = batch.slice(at, JOINED_RUNS).to_pylist()
        follows = [a["part"] == b["part"] and a["part_start"] + a["n_tokens"] == b["part_start"] for a, b in pairwise(rows)]
        for a, b in pairwise([0, *(k for k, next_to in enumerate(follows, 1) if not next_to), len(rows)]):
            run = rows[a:b]
            yield run[0] | {"n_tokens": sum(r["n_tokens"] for r in run), "tokens": b"".join(r["tokens"] for r in run),
                            "doc_ids": [i for r in run for i in r["doc_ids"]], "doc_tokens": [n for r in run for n in r["doc_tokens"]]}


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as sequences of ``length`` tokens; only the last may be shorter.

    Each document's ids (null text: none) are followed by ``end_id``. Returns ``sequence_id``
    from 0, ``tokens`` (little-endian unsigned 32-bit ids) and ``pieces``, an array of
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the
    sequence. A first pass writes the tokens and counts them per task; the prefix sums of these
    counts give every token its place, and the second pass cuts at multiples of
    ``length``. Sequences that cross the end of a task's runs are put together from
    boundary records. Repeated rows are packed once each; other columns are ignored.
    """
    runs = saved(token_runs(docs, tokenizer, end_id, id_col, text_col), "token-runs")
    starts = part_starts(runs)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"sequence_id long, offset long, n_tokens long, tokens binary, pieces {PIECES.format(kind)}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in joined_runs(batch):
                first = starts[row["part"]] + row["part_start"]
                last = first + row["n_tokens"]
                ends = first + np.cumsum(row["doc_tokens"])
                begins = ends - row["doc_tokens"]
                marks = np.union1d(begins, np.arange(-(-first // length) * length, last, length))
                doc = np.searchsorted(ends, marks, side="right")
                sizes = np.diff(np.r_[marks, last])
                sequence = marks // length
                heads = np.flatnonzero(np.r_[True, np.diff(sequence) != 0])
                pieces = pa.StructArray.from_arrays([
                    pa.array([row["doc_ids"][k] for k in doc], batch.schema.field("doc_ids").type.value_type),
                    pa.array(marks - begins[doc]), pa.array(sizes), pa.array(np.asarray(row["doc_tokens"])[doc]), pa.array(marks % length),
                ], ["doc_id", "start", "length", "doc_tokens", "offset"])
                edges = np.r_[marks[heads], last]
                tokens = [row["tokens"][4 * (a - first) : 4 * (b - first)] for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(sequence[heads]), pa.array(marks[heads] % length), pa.array(np.diff(edges)), pa.array(tokens, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.r_[heads, len(marks)], pa.int32()), pieces),
                ], ["sequence_id", "offset", "n_tokens", "tokens", "pieces"])

    parts = saved(runs.select("part", "part_start", "n_tokens", "tokens", "doc_ids", "doc_tokens").mapInArrow(cut, schema), "sequences")
    whole = parts.filter(F.col("n_tokens") == length).select("sequence_id", "tokens", "pieces")
    edge = parts.filter(F.col("n_tokens") < length).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "tokens", "pieces"))).alias("parts"))
    joined = edge.select("sequence_id", F.aggregate("parts.tokens", F.lit(b""), lambda a, b: F.concat(a, b)).alias("tokens"),
                         F.flatten("parts.pieces").alias("pieces"))
    return whole.unionAll(joined)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """The sequences of ``pack`` with one row for each document's part; ``tokens`` are the part's own ids."""
    own = F.substring("tokens", (4 * F.col("piece.offset") + 1).cast("int"), (4 * F.col("piece.length")).cast("int"))
    return sequences.select("sequence_id", "tokens", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "piece.length", "piece.doc_tokens", "sequence_id", "piece.offset", own.alias("tokens"))
