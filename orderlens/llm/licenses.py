"""License scans: passages of texts compared with license notices by Dice coefficient.

Texts and notices are reduced to lower-case words. A passage is any run of words,
within a sentence or across several; it is compared with a notice only if the sizes of
both allow the wanted similarity.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names under which licenses are mentioned in short notices.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
NOTICES = ("Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.",
           "This work is licensed under the {}.", "This work is licensed under {}.", "This work is licensed under a {}.",
           "This project is licensed under the {}.")
_GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published "
        "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:")
#: Longer passages by which licenses are granted.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD,
    "GPL-2.0": _GNU.format(";", "General Public License", 2),
    "GPL-3.0": _GNU.format(":", "General Public License", 3),
    "LGPL-3.0": _GNU.format(":", "Lesser General Public License", 3),
    "AGPL-3.0": _GNU.format(":", "Affero General Public License", 3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}
_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
          "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
          "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
          "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
          "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
          "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
          "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_TWO = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission.")
#: Whole texts of the short licenses; those of long ones are files in ``license_texts``.
SHORT_TEXTS = {
    "MIT": GRANTS["MIT"] + " The above copyright notice and this permission notice shall be included in all copies or substantial "
           "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
           "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
           "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
           "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
           "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": GRANTS["ISC"] + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
           "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
           "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
           "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
           "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "BSD-2-Clause": " ".join((_BSD, _TWO, _AS_IS)),
    "BSD-3-Clause": " ".join((_BSD, _TWO, _THIRD, _AS_IS)),
}
#: Section 13 of AGPL-3.0, the main difference of its text from that of GPL-3.0.
REMOTE_USE = (
    "\n13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this "
    "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
    "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source "
    "of your version by providing access to the Corresponding Source from a network server at no charge, through some standard "
    "or customary means of facilitating copying of software.\n")
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def default_templates() -> list[tuple[str, str]]:
    """(license, text) of every short notice, grant and whole text."""
    short = [(name, n.format(f)) for name, forms in NAMES.items() for f in forms for n in NOTICES]
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    long = {p.stem: p.read_text(encoding="utf-8") for p in files}
    before, after = re.split(r"(?s)\n  13\. Use with.*?(?=\n  14\. )", long["GPL-3.0"])
    affero = [part.replace("GNU General", "GNU Affero General") for part in (before, after)]
    long["AGPL-3.0"] = REMOTE_USE.join(affero)
    return short + list(GRANTS.items()) + list(SHORT_TEXTS.items()) + list(long.items())


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


class Scanner:
    """Finds passages whose word bigrams reach a Dice coefficient with a template."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, Counter(bigrams(WORD.findall(text.lower())))) for name, text in templates]
        self.sizes = [sum(grams.values()) for _, grams in self.templates]
        #: With a and b bigrams the coefficient is at most 2 min(a, b) / (a + b).
        self.spread = (2 - threshold) / threshold + 1e-9
        #: A passage that reaches the threshold shares so many bigrams with the template that
        #: it holds one of these, the ones that the fewest templates have.
        self.marks: dict[tuple[str, str], list[int]] = {}
        holders = Counter(g for _, grams in self.templates for g in grams)
        for i, (_, grams) in enumerate(self.templates):
            spare = self.sizes[i] - self.sizes[i] / self.spread
            for g in sorted(grams, key=lambda g: (holders[g], grams[g], g)):
                self.marks.setdefault(g, []).append(i)
                spare -= grams[g]
                if spare < 0:
                    break

    def best(self, text: str) -> dict[str, float]:
        """The best coefficient of each license found in the text, the one with the longest
        agreement first. A passage inside one that agrees in more bigrams with another
        license belongs to that one."""
        grams = bigrams(WORD.findall(text.lower()))
        near = {i for g in self.marks.keys() & set(grams) for i in self.marks[g] if self.sizes[i] <= len(grams) * self.spread}
        found = [(self.templates[i][0], *p) for i in sorted(near) for p in self._passages(grams, i)]
        own = [f for f in found if not any(o[0] != f[0] and o[2] > f[2] and o[3] <= f[3] and f[4] <= o[4] for o in found)]
        scores: dict[str, float] = {}
        for name, score, *_ in sorted(own, key=lambda f: (-f[2], -f[1], f[0])):
            scores[name] = max(score, scores.get(name, 0))
        return scores

    def _passages(self, text: list[tuple[str, str]], template: int) -> list[tuple[float, int, int, int]]:
        """Coefficient, shared bigrams, first and last position of the best passages that do
        not overlap. The best ones start and end with a shared bigram."""
        grams, size = self.templates[template][1], self.sizes[template]
        at = [i for i, g in enumerate(text) if g in grams]
        if len(at) * self.spread < size:
            return []
        # A bigram counts as often as the template has it: not if that many before it are in the passage.
        seen: dict[tuple[str, str], deque[int]] = defaultdict(deque)
        before = np.full(len(at), -1)
        for k, i in enumerate(at):
            last = seen[text[i]]
            if len(last) == grams[text[i]]:
                before[k] = last.popleft()
            last.append(k)
        places = np.array(at)
        ends = np.searchsorted(places, places + size * self.spread)
        found = []
        for k in np.flatnonzero((ends - np.arange(len(at))) * self.spread >= size).tolist():
            end = ends[k]
            both = np.cumsum(before[k:end] < k)
            scores = 2 * both / (places[k:end] - places[k] + 1 + size)
            top = int(scores.argmax())
            if scores[top] >= self.threshold:
                found.append((float(scores[top]), int(both[top]), at[k], at[k + top]))
        chosen: list[tuple[float, int, int, int]] = []
        for f in sorted(found, key=lambda f: (-f[0], f[2])):
            if all(f[3] < c[2] or c[3] < f[2] for c in chosen):
                chosen.append(f)
        return chosen


def with_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``licenses``, an array of (license, dice) for every license a passage
    of the text is similar to, the longest agreement first, and ``license``, its name.

    ``templates`` are (license, text) pairs. Of texts that differ by one word, such as a
    version, the exact one is found. NULL and empty texts have no
    license. Columns of ``docs`` named like an added one are replaced."""
    chosen = templates or default_templates()

    @F.pandas_udf("array<struct<license:string,dice:double>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(chosen, threshold)
        for batch in texts:
            yield pd.Series([[{"license": k, "dice": v} for k, v in scanner.best(t or "").items()]
                             for t in batch])

    return (docs.drop("license").withColumn("licenses", scan("text"))
            .withColumn("license", F.get(F.col("licenses"), F.lit(0))["license"]))
