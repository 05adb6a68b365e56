"""Secrets in texts: known key formats, and values that cost an attacker many guesses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.scratch import saved

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_KEY = re.compile(r"[0-9a-f]{16,}")
#: A name that announces a credential, and an assignment sign.
NAME = r"""(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)s?["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
#: The same with the value in quotes or up to white space.
CONTEXT = re.compile(NAME + r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.ASCII | re.IGNORECASE)
DATES = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d", re.ASCII)
#: Rows of a keyboard; keys in the same place of neighbouring rows are neighbours too.
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
#: Words that stand in documents where a credential would.
PLACEHOLDERS = ("password", "secret", "token", "changeme", "example", "required", "optional", "none", "null", "true", "false", "string", "value", "your",
                "here", "test", "admin", "default", "hidden", "redacted", "placeholder", "undefined", "unknown", "empty", "missing", "invalid")
#: Longest common word that is looked up.
WORD_LETTERS = 16
SPANS = "array<struct<start:int,kind:string,end:int,log10_guesses:double>>"


def neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that a keyboard walk may step over."""
    near = set()
    for r, keys in enumerate(KEYBOARD):
        for k, key in enumerate(keys):
            beside = [keys[k + 1 : k + 2]] + [row[c : c + 1] for row in KEYBOARD[r + 1 : r + 2] for c in (k - 1, k) if c >= 0]
            near |= {pair for other in beside if other for pair in ((key, other), (other, key))}
    return near


NEAR = neighbours()


def character_cost(c: str) -> float:
    """Brute force tries all characters of the same sort."""
    return log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The logarithm (base 10) of the guesses that the cheapest way to build ``value`` needs.

    Dynamic programming over the value's ends: a segment is a common word (its rank,
    doubled for capitals), a date, one repeated character, a keyboard walk of three or more
    keys, or one character by brute force.
    """
    low, best = value.lower(), [0.0]
    if len(low) != len(value):
        low = value
    dates = {(m.start(), m.end()) for k in range(len(value)) if (m := DATES.match(value, k))}
    ends: dict[int, list[int]] = {}
    for start, end in dates:
        ends.setdefault(end, []).append(start)
    repeated = walked = 0
    for end in range(1, len(value) + 1):
        new = low[end - 1]
        repeated = repeated if end > 1 and new == low[end - 2] else end - 1
        walked = walked if end > 1 and (low[end - 2], new) in NEAR else end - 1
        costs = [best[end - 1] + character_cost(new)]
        for start in range(max(0, end - WORD_LETTERS), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = value[start:end] != low[start:end]
                costs.append(best[start] + log10(rank + 1) + capitals * log10(2))
        costs += [best[start] + log10(365 * 200) for start in ends.get(end, ())]
        if end - repeated >= 3:
            costs.append(best[repeated] + character_cost(new) + log10(end - repeated))
        if end - walked >= 3:
            costs.append(best[walked] + log10(36) + 0.5 * log10(end - walked))
        best.append(min(costs))
    return best[-1]


def secret_spans(text: str | None, ranks: dict[str, int], least: float) -> list[tuple[int, str, int, float | None]]:
    """Start, kind, end and guess cost of all secrets of a text, by start; offsets count characters."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    costs = {}
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        cost = guess_cost(text[start:end], ranks)
        if cost >= least:
            costs[start, 3, end] = cost
    kinds = ("assign", "access", "hex", "value")
    return [(start, kinds[kind], end, costs.get((start, kind, end))) for start, kind, end in sorted([*found, *costs])]


def common_words(docs: DataFrame, text_col: str = "text", most: int = 20_000, min_texts: int = 10) -> dict[str, int]:
    """The words (3 to 16 letters) found in most texts, by rank from 1; ties by spelling.

    Copies of a text count once, and values that follow a credential name do not count, so a
    leaked password does not become a common word. Words in fewer than ``min_texts`` different
    texts have no rank, however small the table is. ``PLACEHOLDERS`` come first, whatever the texts hold.
    """
    # An opening quote without its partner belongs to the value too.
    values = rf"""(?i)({NAME})(?:"[^"\n]+"|'[^'\n]+'|["']?[^\s"']+)"""
    prose = F.lower(F.regexp_replace(text_col, values, "$1 "))
    words = F.array_distinct(F.regexp_extract_all(prose, F.lit(rf"(?<!\p{{L}})\p{{L}}{{3,{WORD_LETTERS}}}+(?!\p{{L}})"), F.lit(0)))
    # One string takes less room in the shuffle than an array of words.
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.array_join(words, " ").alias("words")).dropDuplicates(["text_hash"])
    counted = texts.select(F.explode(F.split("words", " ")).alias("word")).filter("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.filter((F.col("n") >= min_texts) & ~F.col("word").isin(*PLACEHOLDERS)), "word-texts")
    # Only words that can be among the first reach the last sort; counts are grouped by eighths of a power of two.
    level = F.floor(F.log2("n") * 8)
    total = enough = 0
    for step, words in sorted(counted.groupBy(level).count().collect(), reverse=True):
        total, enough = total + words, step
        if total >= most:
            break
    top = counted.filter(level >= enough).orderBy(F.desc("n"), "word").limit(most)
    return {word: k for k, word in enumerate([*PLACEHOLDERS, *(r["word"] for r in top.collect())], 1)}


def secrets(text: Column, ranks: dict[str, int], least: float = 7.0) -> Column:
    """An array of spans (``start``, ``kind``, ``end``, ``log10_guesses``) for a text column.

    Kinds: ``assign`` (a credential name with a value of 12 or more key characters, the span
    covers both), ``access`` and ``hex`` (key formats), and ``value``: any value that
    follows a credential name and needs ``10 ** least`` guesses or more, so that plain words
    and placeholders are left alone. A value of a known format has both spans, the second with
    its cost. Null and empty texts have no spans.
    """

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("start", "kind", "end", "log10_guesses"), s)) for s in secret_spans(t, ranks, least)] for t in texts], dtype=object)

    return scan(text)
