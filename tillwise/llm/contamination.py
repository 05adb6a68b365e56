"""Benchmark passages in documents, found by Wu-Manber search over words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that end a word: every ASCII character but letters and digits; capitals become small letters.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "n_words long, hits array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


class WindowSearch:
    """Finds all word windows of one length in a text.

    ``shift`` says for a pair of neighbouring words how far the search may move on
    before a window can end, ``buckets`` holds the windows by their last pair and first
    word; a window is reported only after direct comparison. Windows of one word have
    blocks of one word.
    """

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: defaultdict = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.skip), length - end)
            self.buckets[window[-self.block :], window[0]].append((window, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        shift, skip, length, block = self.shift, self.skip, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            step = shift.get(pair, skip)
            if not step:
                start = end - length
                for window, items in self.buckets.get((pair, words[start]), ()):
                    if window == tuple(words[start:end]):
                        yield start, items
                step = 1
            end += step


def searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search for each window length; an item shorter than ``window`` words is one window."""
    by_length: defaultdict = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for k in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[k : k + length])].update([] if item is None else [item])
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def occurrences_of(items: list[tuple[str | None, str | None]], text: Column, window: int) -> Column:
    """Struct of a text's word count, the positions of its hit words and the items found."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        each = searches(items, window)
        for texts in batches:
            rows = []
            for text in texts:
                words, hits, found = words_of(text), set(), set()
                for search in each:
                    for start, names in search.occurrences(words):
                        hits.update(range(start, start + search.length))
                        found |= names
                rows.append((len(words), sorted(hits), sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find(text)


def contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with a struct column ``contamination``: ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the positions of the document's words that lie in an occurrence of a
    benchmark window, ``items`` the ids (as strings, sorted) of the items with such
    windows. Words are runs of letters, digits and non-ASCII characters, compared without
    regard to ASCII case. Null and empty texts have no words; an item without an id marks
    hits but is not listed. Tasks hold the benchmark in
    blocks of about ``block_bytes`` of text; with several blocks each searches all
    documents and the findings are united by text. A former column of the same name is
    replaced.
    """
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = (occurrences_of([tuple(r) for r in rows.filter(part == k).collect()], F.col(text_col), window) for k in range(blocks))
    if blocks == 1:
        return docs.withColumn("contamination", next(found))
    text = F.col(text_col)
    key = F.struct(F.xxhash64(text).alias("hash"), F.coalesce(F.octet_length(text), F.lit(-1)).alias("size"))
    each = [docs.select(key.alias("_text_key"), column.alias("found")) for column in found]
    united = each[0]
    for more in each[1:]:
        united = united.unionAll(more.filter("size(found.hits) > 0"))
    united = united.distinct().groupBy("_text_key").agg(F.struct(
        F.max("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")).alias("contamination"))
    return docs.drop("contamination").withColumn("_text_key", key).join(united, "_text_key").drop("_text_key")


def is_contaminated(found: Column, least_share: float = 0.05) -> Column:
    """Whether hit words make up ``least_share`` of a document, and at least one."""
    hit = F.size(found["hits"])
    return (hit > 0) & (F.lit(round(1 / least_share)) * hit >= found["n_words"])
