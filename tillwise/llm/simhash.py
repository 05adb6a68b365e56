"""SimHash near-duplicates: fingerprints of word shingles, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import components
from tillwise.llm.scratch import saved

#: Shingles whose bits are counted at once; long texts are counted in several steps.
SHINGLES_AT_ONCE = 100_000
#: Fingerprints that a block of the comparison aims at, and queries compared with it at once.
BLOCK_ROWS, QUERY_ROWS = 1024, 256


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text's ``shingle``-word sequences, repeats included.

    A bit is set if over half the hashes set it. A text with fewer words counts as one
    shingle; null and empty texts have the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[k : k + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``fingerprint_of`` a text column, as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(x, shingle) for x in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the fingerprints that differ in at most ``radius`` bits.

    Bit k of all fingerprints is stored as one plane, 64 fingerprints to a word. For
    each query the planes' differences are added into carry-save counters, which hold
    the low and high bits of 64 distances side by side. A query is done with a word as
    soon as all its 64 distances exceed the radius.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    spare = np.zeros(width, np.uint64)
    if n % 64:
        spare[-1] = np.uint64(2**64 - 2 ** (n % 64))
    flip = np.where(bits, np.uint64(2**64 - 1), np.uint64(0))
    for start in range(0, n, QUERY_ROWS):
        query, word = map(np.ravel, np.meshgrid(np.arange(start, min(n, start + QUERY_ROWS)), np.arange(width), indexing="ij"))
        keep = word >= query // 64
        query, word = query[keep], word[keep]
        # Counters start so that they overflow just when a distance passes the radius.
        size = (radius + 1).bit_length()
        counter = [np.full(len(query), np.uint64(2**64 - 1 if (2**size - radius - 1) >> k & 1 else 0)) for k in range(size)]
        over = spare[word]
        for k in range(64):
            carry = planes[k][word] ^ flip[query, k]
            for level in range(size):
                counter[level], carry = counter[level] ^ carry, counter[level] & carry
            over |= carry
            if k % 8 == 7:
                alive = over != np.uint64(2**64 - 1)
                query, word, over = query[alive], word[alive], over[alive]
                counter = [c[alive] for c in counter]
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, column = np.nonzero(near)
        a, b = query[row], word[row] * 64 + column
        yield a[a < b], b[a < b]


def block_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a block, the index of the first one it is linked with, over any steps."""
    parent = np.arange(len(prints))
    for a, b in close_pairs(prints, radius):
        while len(a):
            low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(parent, high, low)
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
    return parent


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has a long column ``fingerprint`` without repeats. Two fingerprints that
    differ in at most ``radius`` bits agree on all but ``radius`` of their eight bytes, so each
    is filed once for every choice of bytes to leave out. Fingerprints with equal remaining
    bytes share a block, which holds at most ``256 ** radius`` of them by one choice however
    large a group of near copies is. A block returns a spanning forest, not all pairs.
    """
    everything = 2**64 - 1
    masks = [everything - sum(255 << 8 * k for k in left_out) for left_out in combinations(range(8), radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    blocks = max(1, prints.count() * len(masks) // BLOCK_ROWS)
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    filed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", F.pmod("key", F.lit(blocks)).alias("block"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(block["fingerprint"].to_numpy())
        roots = block_roots(own.view(np.uint64), radius)
        linked = roots != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[roots[linked]]})

    return filed.groupBy("block").applyInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that a document reaches over links, itself
    included. Texts without words share the fingerprint zero. Repeated rows stay, a
    null id stays null and counts only where its whole component has no id. Other
    columns are ignored.
    """
    prints = saved(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(fingerprint_links(firsts.select("fingerprint"), radius))
    linked = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = saved(linked.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprints")
    groups = linked.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
