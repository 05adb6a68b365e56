"""The corpus operators on small tables with nulls, repeats, empty texts and clashing columns."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import repeated_bytes
from tillwise.llm.contamination import contamination, is_contaminated
from tillwise.llm.credentials import PLACEHOLDERS, common_words, secret_spans
from tillwise.llm.line_templates import drop_recurring_lines
from tillwise.llm.packing import pack, sequence_pieces, token_runs
from tillwise.llm.repeated_bytes import remove_repeated
from tillwise.llm.repetition import repetition
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash import fingerprint_of, near_duplicates
from tillwise.llm.token_files import read_token_files, write_token_files

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau upsilon phi".split()


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randrange(40))) for _ in range(40)]
    return list(enumerate(texts)) + [(40, None), (41, ""), (42, texts[3]), (43, texts[3] + " psi"), (44, "é <|endoftext|>  x\n"), (None, texts[5]), (45, texts[7]), (45, texts[7])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashes = [F.lit(1).alias(c) for c in ("shard", "fingerprint", "contamination", "key", "id", "start")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *clashes)


def test_near_duplicates(docs, rows):
    prints = [fingerprint_of(t, 3) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 2) for a in range(len(rows))]
    lowest = {g: min((i for (i, _), own in zip(rows, group) if own == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{p:016x}", lowest[g]) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected


def test_repeated_bytes(docs, rows):
    length = 30
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(b[k : k + length] for b in raw for k in range(len(b) - length + 1))
    expected = Counter()
    for (i, _), b in zip(rows, raw):
        hit = {k + j for k in range(len(b) - length + 1) if seen[b[k : k + length]] > 1 for j in range(length)}
        expected[i, bytes(c for k, c in enumerate(b) if k not in hit)] += 1
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in remove_repeated(docs, length=length).collect()) == expected


def test_many_variants_around_one_anchor(spark, monkeypatch):
    rnd, length, most, sort = random.Random(10), 30, 2000, repeated_bytes.shared_starts
    passage = " ".join(rnd.choices(WORDS, k=30))
    texts = [passage[: (at := rnd.randrange(len(passage)))] + f"<{k}>" + passage[at:] for k in range(200)]

    def bounded(segments, length):
        assert segments.groupby("key")["bytes"].agg(lambda b: sum(map(len, b))).max() <= most
        return sort(segments, length)

    monkeypatch.setattr(repeated_bytes, "SORT_BYTES", most)
    monkeypatch.setattr(repeated_bytes, "shared_starts", bounded)
    test_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), list(enumerate(texts)))


def test_packing_and_token_files(spark, docs, rows, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in rows)
    pieces = sequence_pieces(pack(docs.filter("doc_id <> 45"), path, 0, length=16)).orderBy("doc_id", "start").collect()
    joined, sizes = defaultdict(bytes), Counter()
    for p in pieces:
        joined[p["doc_id"]] += p["tokens"]
        sizes[p["sequence_id"]] += p["length"]
    assert Counter(joined.items()) == Counter({k: n for k, n in expected.items() if k[0] not in (45, None)})
    assert sorted(sizes) == list(range(len(sizes))) and all(n == 16 for s, n in sizes.items() if s < len(sizes) - 1)
    write_token_files(docs, str(tmp_path / "ids"), path, 0)
    back = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in back) == expected
    ids = [r["doc_id"] for r in back]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_token_rows_stay_small_and_are_cut_together(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("sigma tau "), F.col("id")), 500).alias("text"))
    runs = token_runs(docs, path, 0, "doc_id", "text").select(F.octet_length("tokens").alias("size")).collect()
    assert len(runs) > 5 and max(r["size"] for r in runs) < 100_000
    encoder, joined = Tokenizer.from_file(path), defaultdict(bytes)
    for p in sequence_pieces(pack(docs, path, 0, length=1024)).orderBy("doc_id", "start").collect():
        joined[p["doc_id"]] += p["tokens"]
    assert joined == {i: np.array([*encoder.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in docs.collect()}


def test_contamination_in_one_and_many_blocks(spark, docs, rows):
    items = spark.createDataFrame([(1, " ".join(rows[3][1].upper().split()[:15])), (2, "rho"), (3, None), (4, ""), (None, "psi"), (None, None)], "item_id long, text string")
    one, many = (contamination(docs, items, window=6, block_bytes=b).select("doc_id", "contamination") for b in (1000, 20))
    assert Counter(map(str, one.collect())) == Counter(map(str, many.collect()))
    found = {r["doc_id"]: r["contamination"] for r in one.collect()}
    assert found[40]["n_words"] == 0 and "1" in found[3]["items"]
    assert found[43]["hits"][-1] == len(rows[43][1].split()) - 1 and None not in found[43]["items"]
    assert found[0]["hits"] == [k for k, w in enumerate(rows[0][1].split()) if w == "rho"]
    assert one.filter(is_contaminated(F.col("contamination")) & (F.col("doc_id") == 40)).isEmpty()


def test_shards_keep_equal_texts(docs, rows):
    placed = assign_shards(docs, 4, F.octet_length("text"), F.col("text")).collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in placed:
        shards[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_recurring_lines(spark):
    rnd = random.Random(7)
    body = lambda: "\n".join(" ".join(rnd.choices(WORDS, k=12)) for _ in range(4))
    rows = [(k, f"{body()}\nCall our friendly service desk on {k} for help today please\n{body()}") for k in range(20)]
    copy = body() + "\n" + body()
    rows += [(100 + k, copy) for k in range(20)] + [(200, None), (201, "")]
    kept = {r["doc_id"]: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(kept) == len(rows)
    assert [k for k in range(20) if kept[k]["dropped_lines"] == [4]] == list(range(1, 20))
    assert all("service desk" not in kept[k]["text"] for k in range(1, 20)) and "service desk" in kept[0]["text"]
    assert all(kept[100 + k]["text"] == copy for k in range(20)) and kept[200]["text"] is None


def test_long_lines_recur_from_two_documents_on(spark):
    rnd = random.Random(8)
    line = lambda n: " ".join(rnd.choices(WORDS, k=n))
    long, short, indented = line(60), line(20), " " * 60 + line(4)
    rows = [(k, "\n".join([line(12), line(12), long, short, indented, line(12), line(12)])) for k in range(2)]
    kept = {r["doc_id"]: r["dropped_lines"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0: [], 1: [2]}


def test_short_lines_and_lines_without_spaces(spark):
    rnd = random.Random(9)
    body = lambda: " ".join(rnd.choices(WORDS, k=12))
    notice = "本网站的所有内容未经许可不得转载"
    rows = [(k, "\n".join([body(), body(), "All rights reserved.", "}", notice if k < 6 else body(), "Summary" if k < 20 else body(), body(), body()])) for k in range(60)]
    kept = {r["doc_id"]: r["dropped_lines"] for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {k: [] if k == 0 else [2, 4] if k < 6 else [2] for k in range(60)}


def test_common_words_leave_out_credentials_and_copies(spark):
    # The credentials below are made up for this test.
    rows = [(f"note {k}: the password is required, pwd: zqxwvkjp",) for k in range(12)] + [("copied wording",)] * 30 + [("passwd = 'unseen words' rare",), (None,)]
    ranks = common_words(spark.createDataFrame(rows, "text string"))
    assert list(ranks) == [*PLACEHOLDERS, "note", "pwd", "the"] and list(common_words(spark.createDataFrame(rows, "text string"), most=2)) == [*PLACEHOLDERS, "note", "pwd"]


def test_every_credential_value_has_a_cost():
    # The credentials below are made up for this test.
    text = "password = Tr0ub4dorHorse9xK and token: required, secret=\"q7!vZ#p2\""
    ranks = {word: k for k, word in enumerate(PLACEHOLDERS, 1)}
    spans = [(kind, text[start:end], cost is not None) for start, kind, end, cost in secret_spans(text, ranks, 7.0)]
    assert spans == [("assign", "password = Tr0ub4dorHorse9xK", False), ("value", "Tr0ub4dorHorse9xK", True), ("value", "q7!vZ#p2", True)]


def test_token_files_follow_the_documents(spark, tmp_path):
    path, rnd = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", random.Random(3)
    # Parts of very different size are read back in another order than they were written.
    texts = [(k, " ".join(rnd.choices(WORDS, k=3 if k < 300 else 300))) for k in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(spark.createDataFrame(texts, "doc_id long, text string").repartition(7), str(tmp_path / "ids"), path, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "ids" / "blocks").glob("*.parquet"))
    ids = [k for f in files for row in pq.read_table(f)["doc_ids"].to_pylist() for k in row]
    assert len(files) > 2 and ids == list(range(600))


def test_quality_rules(spark):
    clean = " ".join(f"w{k}" for k in range(100))
    rows = [(1, clean), (2, "one two"), (3, None), (4, "again and again we say this " * 20), (5, clean + " w1 w2 w3 w4 w5")]
    got = {r["doc_id"]: r["q"] for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", repetition(F.col("text")).alias("q")).collect()}
    assert {k: q["kept"] for k, q in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert got[5]["n_repeat_words"] == 10 and got[5]["longest_repeat"] == 5


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    results = [near_duplicates(none), remove_repeated(none), pack(none, path, 0), contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")),
               assign_shards(none, 4, F.octet_length("text"), F.col("text")), drop_recurring_lines(none)]
    assert all(r.count() == 0 for r in results)
    write_token_files(none, str(tmp_path / "ids"), path, 0)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
