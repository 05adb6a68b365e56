"""Quality rules on a text's own repetition, found with a suffix array over its words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that one suffix array holds at most, unless a single text has more.
WORDS_AT_ONCE = 200_000
SYMBOLS = b"#*$%&|<>"
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "longest_repeat long, base_failed boolean, kept boolean")


def repeat_lengths(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from there that its text has elsewhere too.

    ``words`` holds the word numbers of many texts one after the other, ``owner``
    the ascending number of each word's text. Suffixes are sorted by prefix
    doubling; only those that still tie are sorted again. The ranks of every
    doubling then give the common prefix of neighbours in suffix order.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    key = owner.astype(np.int64) * (int(words.max()) + 1) + words
    suffixes = np.argsort(key, kind="stable")
    new = np.r_[True, np.diff(key[suffixes]) != 0]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.full(n + 1, -1, np.int32)
    rank[suffixes] = first
    levels, step = [rank.copy()], 1
    tied = suffixes[~(new & np.r_[new[1:], True])]
    while len(tied):
        after = np.minimum(tied + step, n)
        follow = np.where((after < n) & (owner[np.minimum(after, n - 1)] == owner[tied]), rank[after], -1)
        order = np.lexsort((follow, rank[tied]))
        tied, follow = tied[order], follow[order]
        group, at = rank[tied], np.arange(len(tied))
        new_group = np.r_[True, np.diff(group) != 0]
        new = new_group | np.r_[True, np.diff(follow) != 0]
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        start = np.maximum.accumulate(np.where(new, at, 0))
        suffixes[group + at - group_start] = tied
        rank[tied] = group + start - group_start
        levels.append(rank.copy())
        tied, step = tied[~(new & np.r_[new[1:], True])], 2 * step
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][left] == levels[k][right]
        common += same << k
        left, right = np.minimum(left + (same << k), n), np.minimum(right + (same << k), n)
    longest = np.zeros(n, np.int64)
    longest[suffixes] = np.maximum(np.r_[0, common], np.r_[common, 0])
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated run of ``least`` words or more."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def repetition_rules(run_words: int = 5, max_share: float = 0.2, max_longest: int = 100, min_words: int = 10):
    """A function of a text column that returns its counts and whether the rules keep the text.

    ``n_repeat_words`` counts the words in runs of ``run_words`` or more words that
    occur twice or more in the same text. A text fails with fewer than ``min_words``
    words or with more than ``max_share`` of its words repeated (``base_failed``); it
    is also not kept if its longest repeated run exceeds ``max_longest`` words. Null
    and empty texts have no words and fail.
    """
    percent = round(100 * max_share)

    def measure(texts: list[str | None]) -> pd.DataFrame:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        rows, found = [], []
        for text in texts:
            raw = (text or "").encode()
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            spaces = len(raw) - sum(map(len, words))
            rows.append((len(words), len(text or "") - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"], dtype="int64")
        owner = np.repeat(np.arange(len(rows)), out["n_words"])
        lengths = repeat_lengths(np.concatenate(found), owner)
        out["n_repeat_words"] = np.bincount(owner[covered(lengths, run_words)], minlength=len(rows))
        longest = np.zeros(len(rows), np.int64)
        np.maximum.at(longest, owner, lengths)
        out["longest_repeat"] = longest
        out["base_failed"] = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > percent * out["n_words"])
        out["kept"] = ~out["base_failed"] & (out["longest_repeat"] <= max_longest)
        return out

    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts, part, size = [], [], 0
            for text in texts:
                part.append(text)
                size += len(text or "") // 6
                if size >= WORDS_AT_ONCE:
                    parts.append(measure(part))
                    part, size = [], 0
            if part or not parts:
                parts.append(measure(part) if part else pd.DataFrame(columns=[c.split()[0] for c in VERDICT.split(", ")]))
            yield pd.concat(parts, ignore_index=True)

    return F.pandas_udf(rules, VERDICT)


def repetition(text: Column, **limits) -> Column:
    """The counts and verdict of ``repetition_rules`` for a text column, as one struct."""
    return repetition_rules(**limits)(text)
