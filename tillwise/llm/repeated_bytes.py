"""Exact substring deduplication: removes long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved
from tillwise.llm.suffixes import PrefixHashes, equal_neighbours, sort_suffixes

#: Bytes of a text that are hashed at once, and bytes that one suffix sort aims at.
CHUNK, SORT_BYTES = 1 << 20, 1 << 20


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts that choose the same anchor.

    Each string of ``length`` bytes chooses the substring of half its length with the
    smallest hash, so equal strings choose equal anchors at the same distance. Returns for
    every stretch the anchor's hash, a hash of all bytes that its strings cover, its first
    start, its number of starts, and the anchor's distance from the first start.
    """
    parts, gram = [], length // 2
    for first in range(0, len(data) - length + 1, CHUNK):
        chunk = data[first : first + CHUNK + length - 1]
        hashes = PrefixHashes(chunk)
        places = np.arange(len(chunk) - gram + 1)
        grams = hashes.of(places, gram)
        ranked = (grams >> np.uint64(24) << np.uint64(24)) | places.astype(np.uint64)
        chosen = (window_minima(ranked, length - gram + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.flatnonzero(np.r_[True, np.diff(chosen) != 0])
        size = np.diff(np.r_[start, len(chosen)])
        lead = chosen[start] - start
        whole = hashes.of(start, size + length - 1) ^ (size * 1_000_003 + lead).astype(np.uint64)
        parts.append((grams[chosen[start]].view(np.int64), whole.view(np.int64), first + start, size, lead))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 5


def shared_starts(segments: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of starts whose strings other segments have too, for segments around common anchors."""
    data = np.frombuffer(b"".join(segments["bytes"]), np.uint8)
    sizes = segments["size"].to_numpy()
    begins = np.r_[0, np.cumsum(sizes + length - 1)[:-1]]
    segment = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    distance = segments["lead"].to_numpy()[segment] - within
    keys = np.unique(segments["key"].to_numpy(), return_inverse=True)[1]
    group = keys[segment] * (2 * length) + distance + length
    hashes, starts = PrefixHashes(data), begins[segment] + within
    order = sort_suffixes(hashes, starts, group, length)
    found = equal_neighbours(hashes, starts, order, group, length) | (segments["copies"].to_numpy() > 1)[segment]
    edge = np.diff(np.r_[0, np.where(found, segment + 1, 0), 0]) != 0
    marks = np.flatnonzero(edge)
    marks = marks[:-1], marks[1:]
    hit = found[np.minimum(marks[0], len(found) - 1)] & (marks[0] < len(found))
    low, high = marks[0][hit], marks[1][hit] - 1
    own = segment[low]
    return pd.DataFrame({"key": segments["key"].to_numpy()[own], "variant": segments["variant"].to_numpy()[own], "low": within[low], "high": within[high]})


def counted_starts(segments: DataFrame, length: int) -> DataFrame:
    """The result of ``shared_starts`` for any number of segments around one anchor.

    Every string becomes a row with its distance from the anchor and a 128-bit hash of its bytes.
    Equal strings meet in a count, so no task gathers the segments of an anchor.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, variant, copies, size, lead, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [blake2b(data[k : k + length], digest_size=16).digest() for k in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x] * size, pa.int64()) for x in (key, variant, copies)] + [pa.array(range(size), pa.int64()), pa.array(range(lead, lead - size, -1), pa.int64()), pa.array(hashes, pa.binary())],
                    ["key", "variant", "copies", "within", "distance", "string"])

    each = segments.select("key", "variant", "copies", "size", "lead", "bytes").mapInArrow(
        strings, "key long, variant long, copies long, within long, distance long, string binary")
    each, same = saved(each, "strings"), ["key", "distance", "string"]
    again = each.groupBy(*same).agg(F.sum("copies").alias("n")).filter("n > 1").select(*same)
    places = each.join(saved(again, "strings"), same).groupBy("key", "variant").agg(F.array_sort(F.collect_list("within")).alias("at"))
    lows = F.filter("at", lambda x: ~F.array_contains("at", x - 1))
    highs = F.filter("at", lambda x: ~F.array_contains("at", x + 1))
    return places.select("key", "variant", F.explode(F.arrays_zip(lows.alias("low"), highs.alias("high"))).alias("run")).select("key", "variant", "run.low", "run.high")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Stretches of texts (``id``, ``text_hash``, ``spans``) covered by repeated strings of ``length`` bytes.

    Only stretches with an anchor that occurs again are looked at further. Identical
    stretches are counted, never gathered; of the different ones around an anchor, one
    copy each goes to a suffix sort. If those of one anchor are too many for a sort, their strings are counted.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), ["id", "text_hash"]
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = anchors(np.frombuffer(batch[2][k].as_buffer() or b"", np.uint8), length)
                rows = pa.array(np.full(len(found[0]), k))
                yield pa.RecordBatch.from_arrays([batch[0].take(rows), batch[1].take(rows), *map(pa.array, found)],
                                                 ["id", "text_hash", "key", "variant", "start", "size", "lead"])

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))
    long_texts = source.filter(F.octet_length("bytes") >= length)
    found = saved(long_texts.mapInArrow(find, f"id {kind}, text_hash long, key long, variant long, start long, size long, lead long"), "anchors")
    keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("variant").alias("a"), F.max("variant").alias("b")).filter("n > 1")
    again = saved(found.join(saved(keys.select("key", (F.col("a") == F.col("b")).alias("alike")), "anchors"), "key"), "anchors")

    mixed = again.filter("not alike")
    variants = mixed.groupBy("key", "variant").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*key, "start", "size", "lead")).alias("at"))
    wanted = variants.groupBy("at.id", "at.text_hash").agg(F.collect_list(F.struct("key", "variant", "copies", "at.start", "at.size", "at.lead")).alias("each"))
    wanted = wanted.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "each")
    cut = long_texts.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("bytes", F.explode("each").alias("s"))
    part = F.substring("bytes", (F.col("s.start") + 1).cast("int"), (F.col("s.size") + length - 1).cast("int"))
    segments = saved(cut.select("s.key", "s.variant", "s.copies", "s.size", "s.lead", part.alias("bytes")), "segments")
    sizes = segments.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("n"))
    large = saved(sizes.filter(F.col("n") > SORT_BYTES).select("key"), "segments")
    small = segments.join(large, "key", "left_anti")
    total = segments.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    blocks = small.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(total // SORT_BYTES + 1)))
    runs = blocks.groupBy("block").applyInPandas(lambda s: shared_starts(s, length), "key long, variant long, low long, high long")
    if not large.isEmpty():
        runs = runs.unionByName(counted_starts(segments.join(large, "key", "left_semi"), length))
    runs = saved(runs, "segments")

    span = lambda low, high: F.struct((F.col("start") + low).alias("start"), (F.col("start") + high + length).alias("end"))
    hits = again.filter("alike").select(*key, span(F.lit(0), F.col("size") - 1).alias("span")).unionAll(
        mixed.join(runs, ["key", "variant"]).select(*key, span(F.col("low"), F.col("high")).alias("span")))
    return hits.groupBy(*key).agg(F.collect_list("span").alias("spans"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every document's bytes without those covered by a string of ``length`` bytes that occurs elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal runs as ``start`` and ``end``) and
    ``kept`` (binary, since a cut may split a character). A string also counts as occurring
    elsewhere if it starts at another place of the same text. All strings are judged on the
    input. Null texts count as empty; repeated rows are copies of each other. Other columns are
    ignored.
    """

    @F.pandas_udf("removed array<struct<start:long,end:long>>, kept binary")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, spans in zip(texts, found):
                runs: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                edges = [0, *(x for run in runs for x in run), len(text)]
                rows.append(([dict(zip(("start", "end"), r)) for r in runs], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(rows, columns=["removed", "kept"])

    spans = repeated_spans(docs, id_col, text_col, length).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))
    joined = source.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), without("bytes", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")
