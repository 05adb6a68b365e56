"""Spelling variants, phrase collocations and page texts against plain versions, on made-up small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.collocations import collocations, word_relations
from tillwise.llm.page_text import main_text, page_text
from tillwise.llm.spelling import near_words, one_edit_pairs, spelling_variants, word_counts


def edited(rnd, word):
    k = rnd.randrange(len(word))
    return rnd.choice([word[:k] + word[k + 1 :], word[:k] + rnd.choice("abé") + word[k:], word[:k] + rnd.choice("abé") + word[k + 1 :]])


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


@pytest.fixture(scope="module")
def vocabulary():
    rnd = random.Random(3)
    words = {"".join(rnd.choices("abé", k=rnd.randrange(1, 15))) for _ in range(150)}
    words |= {edited(rnd, w) for w in sorted(words) for _ in range(2)} | {"a" * 3000, "a" * 2999 + "b"}
    return {w: rnd.choice([5, 7, 40, 300, 300]) for w in sorted(words) if w}


def test_scan_finds_all_pairs_in_a_group(vocabulary):
    words = sorted(w.encode("latin-1") for w in vocabulary if len(w) < 20)
    a, b = one_edit_pairs(np.array(words), np.zeros(len(words), int))
    found = {frozenset((words[i], words[j])) for i, j in zip(a, b)}
    assert len(found) == len(a)
    assert found == {frozenset((v, w)) for v in words for w in words if within_one_edit(v, w)}


def test_spelling_variants(spark, vocabulary):
    rows = spark.createDataFrame([*vocabulary.items(), (None, 9)], "word string, n long")
    near = {w: [v for v in vocabulary if within_one_edit(v, w)] for w in vocabulary}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-vocabulary[v], v), default=None)
        if best and vocabulary[best] >= 5 * vocabulary[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    expected = {(w, form.get(w), root(w), n, len(near[w]), vocabulary.get(form.get(w))) for w, n in vocabulary.items()}
    assert set(map(tuple, spelling_variants(rows).collect())) == expected
    assert near_words(rows.limit(0)).count() == 0 and spelling_variants(rows.limit(0)).count() == 0


def test_word_counts(spark):
    texts = ["Größer GRÖSSER größer, größer-größer größer", None, "", "größer " * 100_000, "größer " * 100_000, "short x1y 漢字größer漢"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n long")
    # Only A-Z are lower-cased: the capital Ö of the second word stays.
    assert {r["word"]: r["n"] for r in word_counts(docs, min_count=1).collect()} == {"größer": 200_006, "grÖsser": 1}
    assert word_counts(docs.limit(0)).count() == 0


def test_collocations(spark):
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices(["New York", "of", "the", "new", "york city", "hall.", "a\tb,", "é"], k=rnd.randrange(60))) for _ in range(60)]
    rows = [(t, rnd.choice(["en", None, "de"])) for t in [*texts, texts[0], texts[0], None, "", " . ", "of the " * 3000]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, block int, phrase string")
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= 6}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if own[p[i : i + k]] == a}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        expected += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:50])]
    assert sorted(map(tuple, collocations(docs, min_count=6, top=50).collect())) == sorted(expected)
    assert collocations(docs.limit(0)).count() == 0


def test_occurrences_stay_in_small_rows(spark):
    text = " ".join(f"harbour light {k}" for k in range(3000))
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    rows = word_relations(docs, "text", "lang").select(F.octet_length("places").alias("places"), F.size("counts").alias("items")).collect()
    assert sum(r["items"] for r in rows) == 3002 and sum(r["places"] for r in rows) == 4 * 9000
    assert max(r["places"] for r in rows) < 20_000 and max(r["items"] for r in rows) < 5000
    found = collocations(docs, min_count=100).select("phrase", "a", "l", "r", "n").collect()
    assert list(map(tuple, found)) == [("harbour light", 3000, 3000, 3000, 9000)]


LONG = "A fairly long sentence of an article that people came to read."
PAGES = {
    "named furniture": (f"<nav><a>Home</a></nav><article><h1>T</h1><p>{LONG}<p>Ok.</article><div class='ad'>{LONG}</div><footer>{LONG}</footer>", f"T\n{LONG}\nOk."),
    "unnamed menu": (f"<div><a>One</a> <a>Two</a></div><div><h1>T</h1><p>{LONG}</p><p>Ok.</p><p>{LONG}</p></div>", f"T\n{LONG}\nOk.\n{LONG}"),
    "comments longer than the article": (f"<article><p>Short.</p></article><section id=comments><article class=comment><p>{LONG * 9}</p></article></section>", "Short."),
    "page inside a form": (f"<form><h1>T</h1><p>{LONG}</p></form><form><p>{LONG}</p></form>", f"T\n{LONG}"),
    "references and white space": ("<p>a &amp;\n\n b&nbsp;<b>c</b>d &lt;i&gt;</p>", "a & b cd <i>"),
    "script with a tag": ("<p>a</p><script>x = '</p>';</script><style>p{}</style>", "a"),
    "button in a sentence": ("<p>before <button>Share</button><span class='ad'>Buy <b>now</b></span>after</p>", "before after"),
    "cut-off tag": ("<p>Hello</p><a href='x", "Hello"),
    "comment without end": ("<p>a</p><!-- b", "a\nb"),
    "plain text": ("just text", "just text"),
    "no text": ("<div><img></div>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_page_text_column(spark):
    many = "<p>word</p>" * 20_000
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (4, many)], "page_id int, html string")
    found = Counter(map(tuple, pages.select("page_id", page_text(F.col("html"))).collect()))
    assert found == Counter([(1, ""), (2, ""), (3, "a"), (3, "a"), (4, "\n".join(["word"] * 20_000))])
