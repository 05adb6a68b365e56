"""Licence texts and notices in documents, found by winnowed fingerprints and aligned word by word."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
PHRASES = re.compile(r"\{([^}]*)\}")
#: Words of a fingerprint, and neighbouring fingerprints of which the smallest is kept.
GRAM, WINNOW = 3, 3
#: How far words may be inserted or left out before the alignment leaves the band.
BAND = 8
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"
#: Standard wordings by SPDX name: whole short licences, file headers and one-line notices. Phrases in braces tell
#: related licences apart; a text without them has another licence, however alike the rest is.
TEMPLATES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Licensed under the {MIT} License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. All {advertising materials mentioning features} or use of this software must display the following acknowledgement: This product includes software developed by the organization. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 3 of} the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 2 of} the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License} as published by the Free Software Foundation, either {version 3 of} the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 3 of} the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 2.1 of} the License, or (at your option) any later version."),
    ("LGPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU Library General Public License} as published by the Free Software Foundation, either {version 2 of} the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General Public License version 3} as published by the Free Software Foundation."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General Public License version 2} as published by the Free Software Foundation."),
    ("AGPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License version 3} as published by the Free Software Foundation."),
    ("LGPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License version 3} as published by the Free Software Foundation."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License version 2.1} as published by the Free Software Foundation."),
    ("LGPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU Library General Public License version 2} as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-2.0", "This work is licensed under the {GNU General Public License, version 2}."),
    ("AGPL-3.0", "This work is licensed under the {GNU Affero General Public License, version 3}."),
    ("LGPL-3.0", "This work is licensed under the {GNU Lesser General Public License, version 3}."),
    ("LGPL-2.1", "This work is licensed under the {GNU Lesser General Public License, version 2.1}."),
    ("LGPL-2.0", "This work is licensed under the {GNU Library General Public License, version 2}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons {Attribution 4.0} International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons {Attribution-ShareAlike 4.0} International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons {Attribution-NonCommercial 4.0} International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons {Attribution-NoDerivatives 4.0} International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons {Attribution-NonCommercial-ShareAlike 4.0} International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons {Attribution-NonCommercial-NoDerivatives 4.0} International License."),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-ND-4.0", "Licensed under {CC BY-ND 4.0}."),
    ("CC-BY-NC-SA-4.0", "Licensed under {CC BY-NC-SA 4.0}."),
    ("CC-BY-NC-ND-4.0", "Licensed under {CC BY-NC-ND 4.0}."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have {dedicated all copyright} and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\")."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 1.0}"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0}"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v. 1.0}"),
    ("EPL-1.0", "{Eclipse Public License - v 1.0} The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, reproduction or distribution of the program constitutes recipient's acceptance of this agreement."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0}"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v2.0}"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License v. 2.0}"),
    ("EPL-2.0", "{Eclipse Public License - v 2.0} The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, reproduction or distribution of the program constitutes recipient's acceptance of this agreement."),
]


def align(words: list[int], template: list[int], shift: int) -> list[tuple[int, int]]:
    """The longest common subsequence of a document stretch and a template near one diagonal.

    Pairs ``(document position, template position)``; only cells with
    ``|document - template - shift| <= BAND`` are filled in.
    """
    width = 2 * BAND + 1
    rows = [[0] * (width + 1)]
    for i, word in enumerate(template):
        above, row = rows[-1], [0] * (width + 1)
        for b in range(width):
            j = i + shift + b - BAND
            skipped = row[b - 1] if b else 0
            met = above[b] + 1 if 0 <= j < len(words) and words[j] == word else 0
            row[b] = max(skipped, above[b + 1], met)
        rows.append(row)
    pairs, i, b = [], len(template), width - 1
    while i and rows[i][b]:
        if b and rows[i][b] == rows[i][b - 1]:
            b -= 1
        elif rows[i][b] == rows[i - 1][b + 1]:
            i, b = i - 1, b + 1
        else:
            i -= 1
            pairs.append((i + shift + b - BAND, i))
    return pairs[::-1]


class LicenseIndex:
    """Inverted index from the winnowed fingerprints of all templates to their places."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.numbers: dict[str, int] = {}
        self.names = [name for name, _ in templates]
        self.words = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORDS.findall(text.lower())] for _, text in templates]
        self.phrases = [[[self.numbers[w] for w in WORDS.findall(p.lower())] for p in PHRASES.findall(text)] for _, text in templates]
        self.base = len(self.numbers) + 1
        self.places: defaultdict = defaultdict(list)
        for t, words in enumerate(self.words):
            for k in self.winnowed(np.array(words)):
                self.places[int(self.grams(np.array(words))[k])].append((t, int(k)))
        self.known = np.array(sorted(self.places), np.int64)

    def grams(self, words: np.ndarray) -> np.ndarray:
        """Number of each run of ``GRAM`` words; 0 if one of them is in no template."""
        runs = np.lib.stride_tricks.sliding_window_view(words.astype(np.int64), GRAM) if len(words) >= GRAM else np.zeros((0, GRAM), np.int64)
        return (runs @ self.base ** np.arange(GRAM)) * (runs > 0).all(axis=1)

    def winnowed(self, words: np.ndarray) -> set[int]:
        """Places of the smallest scrambled fingerprint in every ``WINNOW`` neighbours."""
        mixed = (self.grams(words).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(16)
        return {s + int(np.argmin(mixed[s : s + WINNOW])) for s in range(max(1, len(mixed) - WINNOW + 1)) if len(mixed)}

    def has_phrases(self, t: int, words: np.ndarray) -> bool:
        """Whether all phrases of a template stand in ``words``; words of no template, such as comment marks, may interrupt them."""
        known = words[words > 0].tolist()
        return all(any(known[k : k + len(p)] == p for k in range(len(known) - len(p) + 1)) for p in self.phrases[t])

    def find(self, text: str | None, least: float) -> list[tuple[str, float, int, int]]:
        """Name, coverage and character span of every template found; better covered ones win an overlap."""
        matches = list(WORDS.finditer(text or ""))
        words = np.fromiter((self.numbers.get(m[0].lower(), 0) for m in matches), np.int64, len(matches))
        grams = self.grams(words)
        candidates: defaultdict = defaultdict(set)
        for k in np.flatnonzero(np.isin(grams, self.known)):
            for t, place in self.places[int(grams[k])]:
                candidates[t].add(int(k) - place)
        found = []
        for t, starts in candidates.items():
            done = None
            for start in sorted(starts):
                if done is not None and start <= done + BAND // 2:
                    continue
                done, first = start, max(0, start - BAND)
                stretch = words[first : start + len(self.words[t]) + BAND]
                if not self.has_phrases(t, stretch):
                    continue
                pairs = align(stretch.tolist(), self.words[t], start - first)
                coverage = len(pairs) / len(self.words[t])
                if coverage >= least and self.has_phrases(t, words[first + pairs[0][0] : first + pairs[-1][0] + 1]):
                    found.append((len(pairs), coverage, self.names[t], first + pairs[0][0], first + pairs[-1][0]))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, name, a, b in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            start, end = matches[a].start(), matches[b].end()
            if all(end <= s or e <= start for _, _, s, e in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


def licenses(text: Column, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> Column:
    """An array of ``license``, ``coverage``, ``start`` and ``end`` (characters) for a text column.

    Coverage is the share of a template's words that the text holds in order. Matches below
    ``least`` or without the template's phrases in braces are dropped, and of overlapping ones the longest stays. Null and empty texts
    have none.
    """

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = LicenseIndex(templates)
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "coverage", "start", "end"), f)) for f in index.find(t, least)] for t in texts], dtype=object)

    return scan(text)
