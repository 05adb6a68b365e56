"""The in-memory parts of the corpus operators against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from tillwise.llm.huffman import BlockCoder, code_lengths
from tillwise.llm.licenses import TEMPLATES, LicenseIndex
from tillwise.llm.repetition import repeat_lengths
from tillwise.llm.sharding import cut_points
from tillwise.llm.simhash import close_pairs
from tillwise.llm.suffixes import PrefixHashes, equal_neighbours, sort_suffixes


def test_repeat_lengths():
    rnd = random.Random(1)
    for _ in range(150):
        docs = [[rnd.randrange(rnd.choice([1, 2, 5])) for _ in range(rnd.randrange(25))] for _ in range(rnd.randrange(1, 5))]
        expected = []
        for d in docs:
            for i in range(len(d)):
                runs = [next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), 0) for j in range(len(d)) if j != i]
                expected.append(max(runs, default=0))
        words = np.array([w for d in docs for w in d], np.int64)
        assert repeat_lengths(words, np.array([k for k, d in enumerate(docs) for _ in d], np.int64)).tolist() == expected


def test_close_pairs():
    rnd = random.Random(2)
    for _ in range(60):
        radius, base = rnd.randrange(5), [rnd.getrandbits(64) for _ in range(4)]
        prints = [rnd.choice(base) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(rnd.randrange(1, 150))]
        found = {(int(a), int(b)) for x, y in close_pairs(np.array(prints, np.uint64), radius) for a, b in zip(x, y)}
        assert found == {(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= radius}


def test_suffix_order_and_equal_strings():
    rnd = random.Random(3)
    for _ in range(60):
        data, most = np.array(rnd.choices([97, 98], k=rnd.randrange(30, 80)), np.uint8), rnd.randrange(1, 12)
        starts = np.arange(len(data) - most + 1)
        group = np.array([rnd.randrange(4) for _ in starts])
        hashes = PrefixHashes(data)
        order = sort_suffixes(hashes, starts, group, most)
        strings = [(int(group[k]), bytes(data[k : k + most])) for k in starts]
        assert [strings[k] for k in order] == sorted(strings)
        assert equal_neighbours(hashes, starts, order, group, most).tolist() == [Counter(strings)[s] > 1 for s in strings]


@pytest.mark.parametrize("size, vocabulary", [(0, 1), (1, 5), (300, 3), (5000, 400), (70_000, 49_408)])
def test_huffman_round_trip(size, vocabulary):
    ids = np.minimum(np.random.default_rng(4).zipf(1.2, size), vocabulary) - 1
    coder = BlockCoder(code_lengths(np.bincount(ids, minlength=1)))
    assert coder.lengths.max() <= 18
    bits, checkpoints = coder.encode(ids)
    if size:
        assert (coder.decode(bits, checkpoints, size, coder.table()) == ids).all()


def test_cut_points_are_minimax():
    rnd = random.Random(5)
    for _ in range(200):
        sizes, shards = [rnd.choice([0, 1, 5, 50]) for _ in range(rnd.randrange(9))], rnd.randrange(1, 5)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        cuts = cut_points(sizes, shards)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1
        assert largest(cuts) == min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))


def test_license_with_changed_words():
    index = LicenseIndex(TEMPLATES)
    text = "Notes.\n" + TEMPLATES[0][1].replace("free of charge", "gratis").replace("merge, ", "merge now and ") + " End."
    (name, coverage, start, end), = index.find(text, 0.8)
    assert (name, text[start:].startswith("Permission is"), text[:end].endswith("of the Software")) == ("MIT", True, True) and 0.9 < coverage < 1
    assert index.find(None, 0.8) == index.find("the of and to", 0.8) == []


def test_related_licenses_keep_their_names():
    index = LicenseIndex(TEMPLATES)
    for name, text in TEMPLATES:
        assert [f[0] for f in index.find(f"Notes. {text} End.", 0.8)] == [name], text
    header = ("This program is free software; you can redistribute it and/or modify\ndnl it under the terms of the GNU {}General Public\ndnl License as published by "
              "the Free Software Foundation; either version {}\ndnl of the License, or (at your option) any later version.")
    for kind, version, name in (("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0")):
        assert [f[0] for f in index.find(header.format(kind, version), 0.8)] == [name]
    assert index.find("Licensed under the Sample License.", 0.8) == index.find("Licensed under CC BY 3.0.", 0.8) == []
