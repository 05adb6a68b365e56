"""Groups the spelling variants of a corpus: words one edit away from a far more frequent word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved

#: Different words that a task counts before it hands them on, and letters that one scan holds.
WORDS_AT_ONCE, LETTERS_AT_ONCE = 200_000, 2_000_000
#: Letters that the words of one group may differ in. A group is so bounded by the alphabet, not by the corpus.
FREE_LETTERS = 4
LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
ONLY_LETTERS = bytes(b if b in LETTERS else ord(" ") for b in range(256))


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Columns ``word`` and ``n`` for the words of all texts, A-Z lower-cased.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF. Words with fewer
    letters or occurrences are left out; null and empty texts have none. Each task counts
    before anything is shuffled, so frequent words and copies of texts cost one row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in seen]), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch[0]:
                words = (text.as_py() or "").encode("latin-1", "replace").lower().translate(ONLY_LETTERS).split()
                seen.update(w for w in words if len(w) >= min_letters)
                if len(seen) > WORDS_AT_ONCE:
                    yield flush()
                    seen.clear()
        if seen:
            yield flush()

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def edit_rows() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edit-matrix rows in a band of three cells, numbered ``9 * left + 3 * middle + right``; 2 stands for more than one edit.

    Returns the next row by row and by which of the three letters differ (bits), each row's cells,
    and which rows are beyond one edit everywhere.
    """
    cells = np.array(list(product(range(3), repeat=3)))
    left, middle, right = cells.T[:, :, None]
    differs = np.arange(8)
    low = np.minimum(middle + 1, left + (differs & 1))
    mid = np.minimum(np.minimum(right, low) + 1, middle + (differs >> 1 & 1))
    high = np.minimum(mid + 1, right + (differs >> 2))
    after = 9 * np.minimum(low, 2) + 3 * np.minimum(mid, 2) + np.minimum(high, 2)
    return after.astype(np.uint8), cells, cells.min(axis=1) > 1


NEXT_ROW, CELLS, BEYOND = edit_rows()
FIRST_ROW, SAME_ROW = 9 * 2 + 3 * 0 + 1, 9 * 1 + 3 * 0 + 1


def one_edit_pairs(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs in the same group that differ by one inserted, deleted or replaced letter.

    ``words`` are bytes, sorted within each group. Every word scans the words behind it. The
    rows of its edit matrix stay valid up to the prefix that a word shares with the one scanned
    before. Once a row exceeds one edit, all words with that prefix are skipped. All words scan
    side by side, a letter at a time.
    """
    n, width = len(words), words.dtype.itemsize
    letters = np.zeros((n, width + 3), np.uint8)
    letters[:, 1 : width + 1] = words.view(np.uint8).reshape(n, width)
    lengths = np.count_nonzero(letters, axis=1)
    same = (letters[1:, 1:] == letters[:-1, 1:]) & (letters[1:, 1:] != 0)
    shared = np.r_[-1, np.where(group[1:] == group[:-1], np.argmin(same, axis=1), -1), -1]
    at = np.arange(n + 1, dtype=np.int32)
    skip = np.stack([np.minimum.accumulate(np.where(shared < depth, at, n)[::-1])[::-1][1:] for depth in range(width + 1)])

    rows = np.full((n, width + 1), SAME_ROW, np.uint8)
    rows[:, 0] = FIRST_ROW
    word = np.flatnonzero(shared[1:] >= 0)
    other, pairs = word + 1, []
    depth = shared[other]
    while len(word):
        letter = letters[other, depth + 1]
        differs = (letter != letters[word, depth]) + 2 * (letter != letters[word, depth + 1]) + 4 * (letter != letters[word, depth + 2])
        row = NEXT_ROW[rows[word, depth], differs]
        depth += 1
        rows[word, depth] = row
        ends, beyond = depth == lengths[other], BEYOND[row]
        done = np.flatnonzero(ends & ~beyond)
        cell = lengths[word[done]] - lengths[other[done]] + 1
        near = done[(cell >= 0) & (cell <= 2) & (CELLS[row[done], np.clip(cell, 0, 2)] == 1)]
        pairs.append((word[near], other[near]))
        moves = ends | beyond
        other = np.where(beyond, skip[depth, other], other + ends)
        depth = np.where(moves, shared[other], depth)
        stays = depth >= 0
        word, other, depth = word[stays], other[stays], depth[stays]
    return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.zeros(0, int),) * 2


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``word`` and ``near`` (with ``near_n``), in both directions, that are exactly one edit apart.

    A word of m letters is cut into parts of at most ``FREE_LETTERS``. One edit touches one part,
    so two near words meet in the group of all that share the other parts; a longer word also joins the groups
    of words with a letter less. Groups are spread over tasks by a hash and scanned in sorted order.
    """
    letters = F.length("word")
    based = words.select("word", "n", F.explode(F.array(letters, letters - 1)).alias("base")).filter("base > 0")
    parts = F.ceil(F.col("base") / FREE_LETTERS).cast("int")
    cut = based.select("*", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    start, end = (F.floor((F.col("part") + k) * F.col("base") / F.col("parts")).cast("int") for k in (0, 1))
    rest = F.substring("word", end + letters - F.col("base") + 1, letters)
    listed = cut.select(
        "base", F.xxhash64("base", "part", F.substring("word", F.lit(1), start), rest).alias("key"),
        (F.col("part") == 0).alias("turned"), F.when(F.col("part") == 0, F.reverse("word")).otherwise(F.col("word")).alias("form"), "n")

    def pairs_of(rows: pa.Table) -> pa.RecordBatch:
        forms = np.array([w.encode("latin-1") for w in rows["form"].to_pylist()])
        a, b = one_edit_pairs(forms, rows["key"].to_numpy())
        turned, n = rows["turned"].to_numpy()[a], rows["n"].to_numpy()
        text = lambda k: [w.decode("latin-1")[:: -1 if t else 1] for w, t in zip(forms[k].tolist(), turned)]
        a_text, b_text = text(a), text(b)
        return pa.RecordBatch.from_arrays([pa.array(a_text + b_text, pa.string()), pa.array(b_text + a_text, pa.string()), pa.array(np.r_[n[b], n[a]])], ["word", "near", "near_n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows * (batch["base"][-1].as_py() + 1)
            if size < LETTERS_AT_ONCE:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            changes = np.flatnonzero(keys[1:] != keys[:-1])
            if len(changes):
                full = int(changes[-1]) + 1
                yield pairs_of(rows.slice(0, full))
                held = rows.slice(full).to_batches()
                size = (rows.num_rows - full) * (batch["base"][-1].as_py() + 1)
        if held:
            yield pairs_of(pa.Table.from_batches(held))

    found = listed.repartition("key").sortWithinPartitions("base", "key", "form").mapInArrow(scan, "word string, near string, near_n long")
    return found.groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word with the standard form of its spelling, from columns ``word`` and ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is the most
    frequent word one edit away (ties: the first in code-point order) if it occurs at least
    ``times`` as often, else null. ``root`` ends the chain of forms, and is the word itself
    without one. Repeated or null words count once or not at all.
    """
    words = saved(words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    far = -F.col("best.n") >= times * F.col("n")
    listed = saved(joined.select("word", F.when(far, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(far, -F.col("best.n")).alias("form_n")), "words")
    roots = listed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps followed, and a chain's counts grow by ``times`` a step
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "words")
        if roots.filter("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return listed.join(roots.drop("_moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
