"""Licenses in documents, found by patience alignment with their texts, headers and notices.

Words that occur once in both the text and a template are anchors.  Their longest
increasing subsequence fixes the alignment, and the gaps between them are
aligned in the same way.  The share of the template's words that line up is its
coverage.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Usual notices by which a work names its license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}
# Openings of a notice; the name of a license follows.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "Distributed under the terms of",
            "SPDX-License-Identifier:"]
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"],
    "BSD": ["the BSD License"],
    "ISC": ["the ISC License", "ISC"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0", "EPL-2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "BSL-1.0"],
    "Zlib": ["the zlib License", "Zlib"],
    "Unlicense": ["the Unlicense", "Unlicense"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1", "OFL-1.1"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal", "CC0"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
}
for _short, _long, _versions in (("GPL", "General", "2 3"), ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")):
    for _version in _versions.split():
        _full = _version if "." in _version else f"{_version}.0"
        NAMES[f"{_short}-{_full}"] = [
            f"{name} {v}" for name in (f"the GNU {_long} Public License", f"the GNU {_short}", f"the {_short}")
            for v in dict.fromkeys((f"version {_version}", f"v{_version}", f"version {_full}", f"v{_full}", _full))
        ] + [f"the {_short}v{_version}", f"{_short}-{_full}"]
for _parts, _words in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("4.0", "3.0", "2.5", "2.0"):
        NAMES[f"CC-{_parts}-{_version}"] = [f"CC {_parts} {_version}", f"a Creative Commons {_words} {_version} License",
                                            f"a Creative Commons {_words} {_version} International License"]
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
        "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
# What the licenses ask to be put at the top of each file.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                  "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                  "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                  "specific language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "GPL-2.0": _GNU.format("program", "General", "2"),
    "GPL-3.0": _GNU.format("program", "General", "3"),
    "LGPL-2.1": _GNU.format("library", "Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("library", "Lesser General", "3"),
    "AGPL-3.0": _GNU.format("program", "Affero General", "3"),
}
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# Words in a license's name that do not tell it from others.
COMMON = set("a the license public version v software general international creative commons open by".split())
# Other words allowed between two template words of one notice.
LOOSE = 3
# Templates from this length on are located by where most of their words line up.
LONG = 30


@dataclass(frozen=True)
class Template:
    """The words by which a license is recognised; those in ``needed`` must all line up."""

    license: str
    words: list[str]
    needed: frozenset[str] = frozenset()

    @cached_property
    def vocabulary(self) -> set[str]:
        return set(self.words)

    @cached_property
    def single(self) -> dict[str, int]:
        """Positions of the words that occur once."""
        counts = Counter(self.words)
        return {word: j for j, word in enumerate(self.words) if counts[word] == 1}


def split_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def usual_templates() -> list[Template]:
    """Notices, file headers and full texts of the common licenses."""
    named = {word for names in NAMES.values() for name in names for word in split_words(name)} - COMMON
    notices = [*NOTICES.items(), *((name, f"{opening} {words}") for name, all_words in NAMES.items()
                                   for words in all_words for opening in OPENINGS), *HEADERS.items()]
    short = [Template(name, words, frozenset(named.intersection(words))) for name, words in (
        (name, split_words(text)) for name, text in notices)]
    texts = [Template(file.name.removesuffix(".txt"), split_words(file.read_text("utf-8")))
             for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)]
    return short + texts


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions (in ``text``, in ``template``) of aligned equal words, both increasing."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {template[j]: j for j in range(c, d) if there[template[j]] == 1}
        anchors = [(i, places[text[i]]) for i in range(a, b) if here[text[i]] == 1 and text[i] in places]
        # Longest increasing subsequence: tails of the best chains by length, with links back.
        tails, at, back = [], [], []
        for n, (_, j) in enumerate(anchors):
            k = bisect_left(tails, j)
            back.append(at[k - 1] if k else None)
            tails[k:k + 1], at[k:k + 1] = [j], [n]
        chain, n = [], at[-1] if at else None
        while n is not None:
            chain.append(anchors[n])
            n = back[n]
        if chain:
            edges = [(a - 1, c - 1), *reversed(chain), (b, d)]
            pairs += chain
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def index_templates(templates: list[Template]) -> dict[str, list[Template]]:
    """Templates by the longest word each needs, or by the empty word: most texts have few of these words."""
    index: dict[str, list[Template]] = {"": []}
    for template in templates:
        index.setdefault(max(sorted(template.needed), key=len, default=""), []).append(template)
    return index


def stretches(words: list[str], template: Template, least: float) -> list[list[int]]:
    """Positions of the words to align with ``template``, for each place where it may stand."""
    if len(template.words) < LONG:
        places = [i for i, word in enumerate(words) if word in template.vocabulary]
        breaks = [0, *(n for n in range(1, len(places)) if places[n] - places[n - 1] > LOOSE + 1), len(places)]
        return [places[a:b] for a, b in zip(breaks, breaks[1:]) if b - a >= least * len(template.words)]
    # A copy of the template shifts all its words by about the same distance.
    width = len(template.words) // 4
    shifts = Counter((i - template.single[word]) // width for i, word in enumerate(words) if word in template.single)
    votes = {n: shifts[n] + shifts.get(n + 1, 0) for n in shifts}
    starts: set[int] = set()
    for n in sorted((n for n in votes if votes[n] >= least / 2 * len(template.single)), key=lambda n: (-votes[n], n)):
        if not starts & {n - 1, n + 1}:
            starts.add(n)
    return [list(range(max(0, n * width), min(len(words), (n + 2) * width + len(template.words)))) for n in sorted(starts)]


def scan(text: str | None, templates: dict[str, list[Template]], least: float) -> list[tuple[str, float, int]]:
    """Licenses with a template covered by at least ``least`` in some stretch of ``text``: name, coverage, first word's position."""
    words = split_words(text or "")
    present, found = set(words), []
    for template in (t for word in ["", *(present & templates.keys())] for t in templates[word]):
        size = len(template.words)
        if not size or not template.needed <= present or len(template.vocabulary) - len(template.vocabulary & present) > (1 - least) * size:
            continue
        for places in stretches(words, template, least):
            pairs = align([words[i] for i in places], template.words)
            if len(pairs) >= least * size and template.needed <= {template.words[j] for _, j in pairs}:
                aligned = {places[i] for i, _ in pairs}
                # What tells the license from others: its name, or the whole text.
                claim = {i for i in aligned if words[i] in template.needed} or aligned
                found.append((2 * len(pairs) - size, template.license, len(pairs) / size, min(aligned), claim, aligned))
    # Licenses share many words: of templates that claim the same words, the one that explains most of them counts.
    hits, taken = {}, set()
    for _, name, coverage, position, claim, aligned in sorted(found, key=lambda hit: (-hit[0], hit[3], hit[1])):
        if len(claim & taken) < least * len(claim):
            taken |= aligned
            hits.setdefault(name, (name, coverage, position))
    return list(hits.values())


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row per document and license in it: ``doc_id``, ``license``, ``coverage``, ``position``.

    A license is found by its full text, its file header or a notice that names
    it; the longest of these counts.  ``templates`` replaces them by texts of
    your own.  ``position`` counts the words before the best stretch.  Case and
    punctuation do not matter.  Null and empty texts hold no license; repeated
    rows are reported each.
    """
    index = index_templates(
        [Template(name, split_words(text)) for name, text in templates.items()] if templates else usual_templates())

    def search(batches):
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist()) for hit in scan(text, index, least)]
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.float64()),
                 pa.array([r[3] for r in rows], pa.int64())], ["doc_id", "license", "coverage", "position"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {kind}, license string, coverage double, position bigint")
