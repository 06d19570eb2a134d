"""Finds licence texts and notices in documents by likeness to templates.

Texts are normalised: A to Z lower-cased and every ASCII sign that is neither
letter nor digit taken as a gap.  A template is compared with the stretches of
words that begin anywhere in a text, by the Dice coefficient over distinct word
bigrams.  A coefficient of ``t`` is only possible for sizes between
``t / (2 - t)`` and ``(2 - t) / t`` times the template's, so only places with
enough of its bigrams close together are looked at, with every end in reach.

Versions and relatives of a licence differ by few words.  Where templates of
several licences are like about the same stretch, the one most like it holds.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import shingle_hashes, text_slices, without_signs, word_hashes, word_starts
from tallyframe.session import ship_package

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu_notice(what: str, name: str, version: str) -> str:
    return (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


#: Notices and short licence texts by SPDX identifier; a name after "/" tells apart texts of one licence.
TEMPLATES: dict[str, str] = {
    "Apache-2.0/line": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/notice": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
        "the License for the specific language governing permissions and limitations under the License."
    ),
    "MIT/line": "Released under the MIT License.",
    "MIT/text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC/text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause/line": "Licensed under the BSD 2-Clause License.",
    "BSD-2-Clause/text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause/line": "Licensed under the BSD 3-Clause License.",
    "BSD-3-Clause/text": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "MPL-2.0/line": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0/notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "GPL-1.0-or-later/line": "This work is licensed under the GNU General Public License.",
    "GPL-2.0/line": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0/notice": _gnu_notice("program", "General Public License", "2"),
    "GPL-3.0/line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0/notice": _gnu_notice("program", "General Public License", "3"),
    "LGPL-2.1/line": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1/notice": _gnu_notice("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0/line": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0/notice": _gnu_notice("library", "Lesser General Public License", "3"),
    "AGPL-3.0/line": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0/notice": _gnu_notice("program", "Affero General Public License", "3"),
    "CC-BY-4.0/line": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0/line": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0/line": "Licensed under CC BY-NC 4.0.",
}
LEAST_DICE = 0.85
_LINE_FEED = 0x0A


#: Stretches compared at a time, in bigrams, to bound memory.
_MOST_CELLS = 1_000_000


class _Template(NamedTuple):
    """A template's distinct bigrams and the bounds of what can be like it."""

    holds: np.ndarray  # by number of the bigram; the last one stands for all unknown ones
    size: int
    least_hits: int
    most_length: int


class _Match(NamedTuple):
    """A stretch of bigrams like a template; the larger match is the better one."""

    dice: float
    shared: int
    start: int
    end: int
    template: int


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bigrams of normalised texts, each text's first one, and each text's first word."""
    words, bounds = word_hashes(data, offsets)
    return *shingle_hashes(words, bounds, 2), bounds


def _previous(values: np.ndarray) -> np.ndarray:
    """Where each value stood last before its place, or -1."""
    order = np.argsort(values, kind="stable")
    out = np.full(len(values), -1)
    again = values[order[1:]] == values[order[:-1]]
    out[order[1:][again]] = order[:-1][again]
    return out


class _Templates:
    """All templates, ready to be looked for."""

    def __init__(self, texts: list[str], licences: list[str], least: float):
        self.least, self.licences = least, licences
        data, offsets = next((d, o) for _, _, d, o in text_slices(pa.array(texts), most_bytes=1 << 30))
        pairs, firsts, _ = _bigrams(without_signs(data), offsets)
        self.grams, self.all = np.unique(pairs), []
        for k in range(len(texts)):
            own = pairs[firsts[k] : firsts[k + 1]]
            holds = np.append(np.isin(self.grams, own), False)
            size = int(holds.sum())
            hits = math.ceil(size * least / (2 - least) - 1e-9)
            self.all.append(_Template(holds, size, max(1, hits), int(len(own) * (2 - least) / least + 1e-9)))

    def matches(self, pairs: np.ndarray, firsts: np.ndarray) -> list[_Match]:
        """For each template and place the best stretch, without those that another licence's template fits better."""
        if not len(pairs) or not len(self.grams):
            return []
        at = np.minimum(np.searchsorted(self.grams, pairs), len(self.grams) - 1)
        numbers = np.where(self.grams[at] == pairs, at, len(self.grams))
        known, previous, found = np.flatnonzero(numbers < len(self.grams)), None, []
        for number, template in enumerate(self.all):
            hits = known[template.holds[numbers[known]]]
            starts = hits[: max(0, len(hits) - template.least_hits + 1)]
            ends = np.minimum(starts + template.most_length, firsts[np.searchsorted(firsts, starts, side="right")])
            near = hits[template.least_hits - 1 :] < ends
            starts, ends = starts[near], ends[near]
            if len(starts):
                previous = _previous(pairs) if previous is None else previous
                found += self._best_apart(number, numbers, previous, starts, ends)
        return self._settled(found)

    def _best_apart(self, number: int, numbers: np.ndarray, previous: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[_Match]:
        """The most similar stretches from ``starts`` on that do not overlap."""
        template, out = self.all[number], []
        step = max(1, _MOST_CELLS // template.most_length)
        for k in range(0, len(starts), step):
            start = starts[k : k + step, None]
            cells = start + np.arange(template.most_length)
            inside = cells < ends[k : k + step, None]
            cells = np.where(inside, cells, start)
            new = inside & (previous[cells] < start)
            shared = np.cumsum(new & template.holds[numbers[cells]], axis=1)
            dice = 2 * shared / (np.cumsum(new, axis=1) + template.size)
            last, rows = dice.argmax(axis=1), np.arange(len(start))
            alike = np.flatnonzero(dice[rows, last] >= self.least)
            values = (dice[alike, last[alike]], shared[alike, last[alike]], start[alike, 0], start[alike, 0] + last[alike] + 1)
            for match in zip(*(v.tolist() for v in values)):
                match = _Match(*match, number)
                if not out or match.start >= out[-1].end:
                    out.append(match)
                elif match[:2] > out[-1][:2]:
                    out[-1] = match
        return out

    def _settled(self, found: list[_Match]) -> list[_Match]:
        """Best matches first; a match that covers about the same stretch as a better one of another licence goes."""
        kept: list[tuple[int, int, _Match]] = []
        for match in sorted(found, key=lambda m: (-m.dice, -m.shared, m.start, m.template)):
            length = match.end - match.start
            for k in range(bisect_left(kept, (match.start - length,)), len(kept)):
                start, end, other = kept[k]
                if start >= match.end:
                    insort(kept, (match.start, match.end, match))
                    break
                same = 2 * (min(end, match.end) - max(start, match.start)) >= max(length, end - start)
                better = other[:2] > match[:2] and self.licences[other.template] != self.licences[match.template]
                if same and better:
                    break
            else:
                insort(kept, (match.start, match.end, match))
        return [match for _, _, match in kept]


def _kinds(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[str]:
    """Whether the words from ``first`` to ``last`` stand on one line, in one paragraph or only in one text."""
    starts = word_starts(data, offsets)
    breaks = np.flatnonzero(data == _LINE_FEED) + 1
    filled = np.concatenate([[0], np.cumsum((data != 0x20) & (data != _LINE_FEED))])
    empty = breaks[1:][filled[breaks[1:]] == filled[breaks[:-1]]]
    line, paragraph = (np.searchsorted(x, starts[first], side="right") == np.searchsorted(x, starts[last], side="right") for x in (breaks, empty))
    return np.where(line, "line", np.where(paragraph, "paragraph", "text")).tolist()


def find_licences(
    df: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = LEAST_DICE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's licences: ``doc_id``, ``licence``, ``template``, ``dice``, ``found_in``, ``matches``.

    One row per document row and template: its best coefficient of at least
    ``least``, whether that stretch lies within a line, a paragraph or only the
    text (the shortest kind on a tie), and how many separate stretches match.
    Null and empty texts match nothing; repeated rows are judged each on their
    own.
    """
    ship_package(df.sparkSession)
    names = list(templates)
    known = _Templates([templates[name] for name in names], [name.split("/")[0] for name in names], least)
    order = ("text", "paragraph", "line")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                data, best = without_signs(data), {}
                pairs, firsts, bounds = _bigrams(data, offsets)
                if found := known.matches(pairs, firsts):
                    start, end = np.array([(m.start, m.end) for m in found]).T
                    rows = np.searchsorted(firsts, start, side="right") - 1
                    word = start - firsts[rows] + bounds[rows]
                    for row, match, kind in zip(rows.tolist(), found, _kinds(data, offsets, word, word + end - start)):
                        best.setdefault((row, match.template), []).append((match.dice, order.index(kind)))
                tops = {key: max(places) for key, places in best.items()}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([first + row for row, _ in tops], pa.int64())),
                        pa.array([known.licences[t] for _, t in tops], pa.string()),
                        pa.array([names[t] for _, t in tops], pa.string()),
                        pa.array([top[0] for top in tops.values()], pa.float64()),
                        pa.array([order[top[1]] for top in tops.values()], pa.string()),
                        pa.array([len(best[key]) for key in tops], pa.int64()),
                    ],
                    names=["doc_id", "licence", "template", "dice", "found_in", "matches"],
                )

    schema = f"doc_id {df.schema[doc_id].dataType.simpleString()}, licence string, template string, dice double, found_in string, matches long"
    return df.select(F.col(doc_id), F.col(text)).mapInArrow(scan, schema)
