"""Phrase collocations: word sequences that occur together far more often than their parts suggest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved

#: Words of one occurrence relation, unless a single piece of text has more.
BLOCK_WORDS = 500_000
#: Occurrences and items of one row. Parquet readers hold some thousand rows at once, so a row must stay small.
ROW_ITEMS = 1024
#: Text is cut into pieces at these characters, and pieces into words at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ENDS_TO_STOPS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))
RELATION = "block long, row int, lang string, places binary, items binary, firsts array<{0}>, seconds array<{0}>, counts array<long>"


def relation(block: int, lang: str | None, places: np.ndarray, items: np.ndarray, firsts: pa.Array, seconds: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """The occurrences of a block sorted by place, and its different items with their counts, ``ROW_ITEMS`` of each in a row.

    Places are stored as steps from one to the next, which compress well.
    """
    starts = range(0, max(len(places), len(counts)), ROW_ITEMS)
    steps, items = np.diff(places, prepend=0).astype(np.int32), items.astype(np.int32)
    cut = lambda values: pa.array([values[k : k + ROW_ITEMS].tobytes() for k in starts], pa.binary())
    dealt = lambda values: pa.ListArray.from_arrays(pa.array([*(min(k, len(counts)) for k in starts), len(counts)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()), pa.array([lang] * len(starts), pa.string()),
         cut(steps), cut(items), dealt(firsts), dealt(seconds), dealt(pa.array(counts, pa.int64()))],
        ["block", "row", "lang", "places", "items", "firsts", "seconds", "counts"])


def word_relations(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Occurrences of all words as relations of bounded size, each of one language.

    A piece's words have neighbouring places, and a place is left free between two pieces, so
    that words with neighbouring places always belong to the same piece.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, defaultdict] = {}
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        size, done = defaultdict(int), 0

        def close(lang: str) -> pa.RecordBatch:
            nonlocal done
            codes = np.concatenate(held.pop(lang))
            words = list(numbers.pop(lang))[1:]
            places = np.flatnonzero(codes)
            items = codes[places] - 1
            done += 1
            size[lang] = 0
            return relation((TaskContext.get().partitionId() << 12) + done, lang, places, items, pa.array(words, pa.binary()),
                            pa.nulls(len(words), pa.binary()), np.bincount(items, minlength=len(words)))

        for batch in batches:
            for text, lang in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = text.lower().translate(ENDS_TO_STOPS).replace(b".", b" . ").split()
                if not words:
                    continue
                if lang not in numbers:
                    numbers[lang] = defaultdict()
                    numbers[lang].default_factory = numbers[lang].__len__
                    numbers[lang][b"."]
                held[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                held[lang].append(np.zeros(1, np.int32))
                size[lang] += len(words)
                if size[lang] >= BLOCK_WORDS:
                    yield close(lang)
                elif sum(size.values()) >= 3 * BLOCK_WORDS:
                    yield close(max(size, key=size.__getitem__))
        for lang in list(held):
            yield close(lang)

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    return texts.mapInArrow(read, RELATION.format("binary"))


def longer_relations(relations: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of phrases one word longer, from those of frequent phrases.

    Only occurrences of ``frequent`` phrases (``block``, ``item``, ``id``) stay. Two at neighbouring
    places overlap in all but one word and so make up the longer phrase.
    """
    occurrences = relations.select("block", "row", "lang", "places", "items")

    def merge(rows: pa.Table, known: pa.Table) -> pa.Table:
        if not len(rows) or not len(known):
            none = np.zeros(0, np.int64)
            return pa.Table.from_batches([relation(0, None, none, none, pa.array(none), pa.array(none), none)])
        rows = rows.sort_by("row")
        places, items = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int32) for c in ("places", "items"))
        places = np.cumsum(places)
        item, ids = known["item"].to_numpy(), known["id"].to_numpy()
        number = np.full(max(items.max(), item.max()) + 1, -1, np.int32)
        number[item] = np.arange(len(item))
        own = number[items]
        places, own = places[own >= 0], own[own >= 0].astype(np.int64)
        meets = np.flatnonzero(places[1:] == places[:-1] + 1)
        pairs, found, counts = np.unique(own[meets] * len(ids) + own[meets + 1], return_inverse=True, return_counts=True)
        return pa.Table.from_batches([relation(
            rows["block"][0].as_py(), rows["lang"][0].as_py(), places[meets], found, pa.array(ids[pairs // len(ids)]), pa.array(ids[pairs % len(ids)]), counts)])

    return occurrences.groupBy("block").cogroup(frequent.select("block", "item", "id").groupBy("block")).applyInArrow(merge, RELATION.format("long"))


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, list[DataFrame]]:
    """Words of each language in all (``lang``, ``n``), and the frequent phrases of each length from one word on.

    A phrase has ``id``, ``lang``, ``phrase``, its count ``a``, the ids ``first`` and ``second`` of the
    phrases without its last and first word, and the counts ``heads`` and ``tails`` of its
    beginnings and ends for every cut. Occurrences may overlap.
    """
    relations, levels, totals = saved(word_relations(docs, text_col, lang_col), "occurrences"), [], None
    while True:
        each = F.explode(F.arrays_zip(F.sequence(F.col("row") * ROW_ITEMS, F.col("row") * ROW_ITEMS + F.size("counts") - 1).alias("item"), "firsts", "seconds", "counts"))
        items = relations.filter(F.size("counts") > 0).select("block", "lang", each.alias("x")).select(
            "block", "lang", F.col("x.item").alias("item"), F.col("x.firsts").alias("first"), F.col("x.seconds").alias("second"), F.col("x.counts").alias("n"))
        if totals is None:
            totals = saved(items.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
        # A block has a phrase once, so even the commonest phrase is a small part of a task's rows.
        if levels:
            same = Window.partitionBy("first", "second")
            counted = items.select("block", "item", "first", "second", F.min("block").over(same).alias("_block"), F.min_by("item", "block").over(same).alias("_item"), F.sum("n").over(same).alias("a"))
            number = F.shiftleft("_block", 31) + F.col("_item")
        else:
            same = Window.partitionBy("lang", "first")
            counted = items.withColumn("row", F.monotonically_increasing_id()).select(
                "block", "item", "lang", "first", F.min("row").over(same).alias("_row"), F.sum("n").over(same).alias("a"))
            number = F.col("_row")
        found = saved(counted.filter(F.col("a") >= min_count).withColumn("id", number), "phrases")
        frequent = found.drop("block", "item").distinct()
        if not levels:
            none = F.array().cast("array<long>")
            levels.append(saved(frequent.select("id", "lang", F.col("first").cast("string").alias("phrase"), "a", F.lit(None).cast("long").alias("first"),
                                                F.lit(None).cast("long").alias("second"), none.alias("heads"), none.alias("tails")), "phrases"))
        else:
            part = lambda name: levels[-1].select(F.col("id").alias(name), F.struct("lang", "phrase", "a", "heads", "tails").alias(f"_{name}"))
            last_word = F.substring_index(F.col("_second.phrase"), " ", -1)
            both = frequent.join(part("first"), "first").join(part("second"), "second")
            levels.append(saved(both.select(
                "id", F.col("_first.lang").alias("lang"), F.concat_ws(" ", F.col("_first.phrase"), last_word).alias("phrase"), "a", "first", "second",
                F.concat(F.col("_first.heads"), F.array("_first.a")).alias("heads"), F.concat(F.array("_second.a"), F.col("_second.tails")).alias("tails")), "phrases"))
        if len(levels) == max_words:
            return totals, levels
        relations = saved(longer_relations(relations, found), "occurrences")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, with ``rank``, counts and ``score``.

    A phrase of 2 to ``max_words`` words is cut where its parts, with ``l`` and ``r`` occurrences,
    explain it best; ``score`` is ``1000 * a * n / (l * r)`` there, rounded down, for ``n`` words
    of the language. Phrases that occur only inside one longer phrase are left out. Null texts have no
    words; a null language counts as ``und``. Copies of a text count each.
    """
    totals, levels = phrases(docs, text_col, lang_col, max_words, min_count)
    kept: DataFrame | None = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array(F.struct(F.col("first").alias("id"), "a"), F.struct(F.col("second").alias("id"), "a"))).alias("x")).select("x.*")
            level = level.join(inside.distinct(), ["id", "a"], "left_anti")
        columns = level.select("lang", "phrase", "a", "heads", "tails")
        kept = columns if kept is None else kept.unionByName(columns)
    wide = lambda c: c.cast("decimal(19,0)")
    cut = F.arrays_zip(F.col("heads").alias("l"), F.col("tails").alias("r"), F.sequence(F.lit(1), F.size("heads")).alias("k"))
    joined = kept.join(totals, "lang").select("*", cut.alias("cuts"), (wide(1000 * F.col("a")) * wide(F.col("n"))).alias("_top"))
    score = F.expr("transform(cuts, c -> struct(_top div (cast(c.l as decimal(19,0)) * cast(c.r as decimal(19,0))) as score, c.k as k, c.l as l, c.r as r))")
    scored = joined.select("lang", "phrase", "a", "n", F.array_min(score).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
