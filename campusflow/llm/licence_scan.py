"""Licence notices in texts, by the Dice coefficient of word bigrams with licence templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campusflow.llm.common import read

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
    "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE.")

# Usual notices and short licences by SPDX identifier; words in angle brackets vary and are left out.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
FOUND = "doc_id bigint, licence string, dice double, first_line bigint, last_line bigint"


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words in lower case, without punctuation; the ends of the text count as words."""
    words = ["", *re.findall(r"\w+", text.lower()), ""]
    return frozenset(zip(words, words[1:])) if len(words) > 2 else frozenset()


class Templates:
    """Licence templates by number of bigrams, so that only those of a fitting size are compared."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.sorted = sorted(((len(b), name, b) for name, text in templates if (b := bigrams(text))), key=lambda t: t[:2])
        self.all = frozenset().union(*(b for _, _, b in self.sorted))
        self.largest = max((size for size, _, _ in self.sorted), default=0)

    def best(self, found: frozenset[tuple[str, str]]) -> tuple[float, str] | None:
        """The most similar template of at least ``least``.

        Two sets of m and n bigrams share at most the smaller number, so 2 min(m, n) / (m + n) bounds
        the coefficient: templates beyond (2 - least) / least times the size, either way, are passed over.
        """
        reach = (2 - self.least) / self.least
        best = None
        for size, name, template in self.sorted:
            if size * reach < len(found):
                continue
            if size > len(found) * reach:
                break
            dice = 2 * len(found & template) / (size + len(found))
            if dice >= self.least and (best is None or dice > best[0]):
                best = dice, name
        return best


def passages(text: str) -> Iterator[tuple[int, int, str]]:
    """(first line, last line, text) of every line, and of every paragraph of several lines."""
    start, lines = 0, text.split("\n")
    for k, line in enumerate([*lines, ""]):
        if line.strip():
            yield k, k, line
            continue
        if k - start > 1:
            yield start, k - 1, "\n".join(lines[start:k])
        start = k + 1


def paragraph_runs(text: str, known: Templates) -> Iterator[tuple[int, int, str]]:
    """(first line, last line, text) of successive paragraphs that may be one licence together.

    A run is at most as long as a text similar to the largest template. It begins and ends with a paragraph
    of which the templates hold a good part: without any other one, the run would be more similar to them.
    """
    lines, parts, start = text.split("\n"), [], 0
    for k, line in enumerate([*lines, ""]):
        if not line.strip():
            if k > start:
                words = re.findall(r"\w+", "\n".join(lines[start:k]).lower())
                within = frozenset(zip(words, words[1:]))
                parts.append((start, k - 1, len(words), within, len(within & known.all) + 1 >= known.least / 2 * len(within)))
            start = k + 1
    reach = (2 - known.least) / known.least
    for i, (first, _, size, within, likely) in enumerate(parts):
        if not likely or not within:
            continue
        seen = set(within)
        for n, (_, last, more, within, fits) in enumerate(islice(parts, i + 1, i + 1 + known.largest), 2):
            size += more
            if size > known.largest * reach:
                break
            if within <= seen:
                continue
            seen |= within
            # The n + 1 bigrams at the ends of the paragraphs may be known too.
            if fits and (len(seen & known.all) + n + 1) * reach >= len(seen):
                yield first, last, "\n".join(lines[first:last + 1])


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per passage that is a licence notice: ``licence``, its ``dice`` and the lines it takes.

    Passages are lines, paragraphs and runs of paragraphs. Null and empty texts hold none; repeated rows give repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                found = [(best[1], best[0], first, last) for first, last, passage in chain(passages(text), paragraph_runs(text, known))
                         if (best := known.best(bigrams(passage)))]
                # Of passages that overlap, the most similar one is the notice.
                rows += [(doc.as_py(), *f) for f in found
                         if not any(f[2] <= g[3] and g[2] <= f[3] and (g[1], f[3] - f[2]) > (f[1], g[3] - g[2]) for g in found)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*rows))],
                                                 names=["doc_id", "licence", "dice", "first_line", "last_line"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licences(read(spark, sf_dir, "documents"))
