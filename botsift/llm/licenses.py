"""Licence notices in texts, by patience alignment with templates.

A text is searched near the words that name a licence. Each such place is aligned with the
template: words that are unique in both are anchors, the longest run of anchors in the same order
is kept, and the gaps between them are aligned in the same way. The share of the template's words
that find a partner is its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame



def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, kind, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")):
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            title = f"GNU {kind}General Public License"
            yield name, f"This work is licensed under the {title}, version {version}."
            yield name, f"Licensed under the {title}, version {version}."
            yield name, f"Licensed under version {version} of the {title}."
            yield name, f"Licensed under the {title} v{version}."
            yield name, f"Licensed under the {short} {version}."
            yield name, f"Licensed under the {short}, version {version}."
            yield name, f"Licensed under {short}v{version}."
            yield name, (
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{title} as published by the Free Software Foundation, either version {version} of the License, or "
                "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
                "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
                f"PURPOSE. See the {title} for more details."
            )
    yield "LGPL-2.0", "Licensed under the GNU Library General Public License, version 2."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    kinds = {
        "BY": ["Attribution"],
        "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
        "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivatives"],
        "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
        "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
        "BY-NC-ND": [
            "Attribution-NonCommercial-NoDerivatives",
            "Attribution-NonCommercial-NoDerivs",
            "Attribution-Non-Commercial-No Derivatives",
        ],
    }
    for short, titles in kinds.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{version}"
            yield name, f"Licensed under CC {short} {version}."
            scope = {"4.0": "International ", "3.0": "Unported "}.get(version, "")
            for title in titles:
                yield name, f"This work is licensed under a Creative Commons {title} {version} {scope}License."
                yield name, f"Licensed under a Creative Commons {title} {version} {scope}License."
                yield name, f"Licensed under Creative Commons {title} {version}."
    yield "CC0-1.0", "Licensed under CC0 1.0."
    yield "CC0-1.0", "Released under the CC0 1.0 Universal Public Domain Dedication."
    yield "CC0-1.0", "Licensed under Creative Commons Zero 1.0."


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
#: Notices as their publishers word them: licence id, and the notice's text.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF '
        "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS "
        "FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
        "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("BSD-2-Clause", BSD),
    (
        "BSD-3-Clause",
        f"{BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Licensed under the MPL 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under Apache 2.0."),
    *_gnu_notices(),
    *_creative_commons_notices(),
)
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: Words that turn a licence into another one. A notice has exactly those of its template.
VARIANTS = frozenset(
    "nc noncommercial commercial sa sharealike alike nd noderivatives noderivs derivatives lesser affero".split()
)
#: Names of licences. Those in a template are in its notices.
NAMES = frozenset(
    "apache mit isc bsd mozilla mpl gnu gpl lgpl agpl library cc cc0 by creative attribution zero unencumbered neither".split()
)
VERSION = re.compile(r"(?:[al]?gpl)?v?[0-9]+(?:\.[0-9]+)*")
#: Words that all kinds of texts use, and that say nothing of a licence.
PLAIN = frozenset(
    "a above all an and any are as at be but by can code copy file for form free from general hope in is it later "
    "law list may more must not notice of on only or out person see source terms that the this to under use used "
    "useful version will with without work you your 2.0 3 4.0".split()
)

Pair = tuple[int, int]


def longest_rise(pairs: list[Pair]) -> list[Pair]:
    """The longest run of ``pairs``, sorted by their first place, whose second places rise too."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1] = [b]
        last[at : at + 1] = [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(one: list[str], two: list[str]) -> list[Pair]:
    """Places of equal words in both lists, in order, by patience alignment."""
    out: list[Pair] = []
    todo = [(0, len(one), 0, len(two))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and one[a] == two[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and one[a_end - 1] == two[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        count_a, count_b = Counter(one[a:a_end]), Counter(two[b:b_end])
        place = {w: k for k, w in enumerate(two[b:b_end], b) if count_b[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(one[a:a_end], a) if count_a[w] == 1 and w in place]
        anchors = longest_rise(anchors)
        out += anchors
        if anchors:
            for i, j in [*anchors, (a_end, b_end)]:
                todo.append((a, i, b, j))
                a, b = i + 1, j + 1
    return sorted(out)


def _close(pairs: list[Pair], least: float) -> list[Pair]:
    """Drop words at the ends that stand farther off in the text than in the template."""
    apart = lambda one, two: two[1] - one[1] > two[0] - one[0] + 2
    while len(pairs) > max(least, 2) and apart(*pairs[:2]):
        pairs = pairs[1:]
    while len(pairs) > max(least, 2) and apart(*pairs[-2:]):
        pairs = pairs[:-1]
    return pairs


def _plain_version(word: str) -> str:
    """``v3``, ``3.0`` and ``v3.0`` as ``3``; other words as they are."""
    if word[-1].isdigit() and VERSION.fullmatch(word):
        return re.sub(r"^v|(\.0)+$", "", word)
    return word


class _Template:
    def __init__(self, name: str, text: str):
        self.name, self.words = name, [_plain_version(w) for w in WORD.findall(text.lower())]
        self.told = {w for w in self.words if w in VARIANTS or w in NAMES or VERSION.fullmatch(w)}
        counts = Counter(self.words)
        #: Any text that covers most of the template has one of the first few of these words.
        self.marks = sorted(counts, key=lambda w: (w in PLAIN, counts[w], -len(w), w))


def _match(t: _Template, words: list[str], start: int, end: int, least: float) -> list[Pair]:
    """Partners of the template's words in ``words[start:end]``, if they make a notice."""
    if not t.told.issubset(words[start:end]):
        return []
    pairs = _close(align(t.words, words[start:end]), least * len(t.words))
    if len(pairs) < least * len(t.words) or pairs[-1][1] - pairs[0][1] >= 2 * len(t.words):
        return []
    held = {t.words[a] for a, _ in pairs}
    if not t.told <= held or VARIANTS.intersection(words[start + pairs[0][1] : start + pairs[-1][1] + 1]) - t.told:
        return []
    return [(a, start + b) for a, b in pairs]


def _notices(t: _Template, words: list[str], places: list[int], least: float) -> Iterator[tuple[int, int, int]]:
    """``(words in common, first word, last word)`` of the template's notices near ``places``."""
    size, done = len(t.words), 0
    # Few words left over in the text, and many in common.
    worth = lambda pairs: 2 * len(pairs) - (pairs[-1][1] - pairs[0][1]) if pairs else -2 * size
    for k in places:
        if k < done:
            continue
        # In a notice that directly follows another, words are unique only within its own length.
        own = max(done, k - t.words.index(words[k]))
        start = max(done, k - size)
        pairs = max(_match(t, words, own, own + size, least), _match(t, words, start, k + 2 * size, least), key=worth)
        while pairs:
            first, last = pairs[0][1], pairs[-1][1]
            yield len(pairs), first, last
            done = max(done, last + 1)
            pairs = _match(t, words, start, first, least)


def scanner(templates: tuple[tuple[str, str], ...], least: float):
    """A function that gives a text's ``(start, end, licence, coverage)``, best ones first chosen."""
    known = [_Template(*t) for t in templates]
    by_mark: dict[str, list[_Template]] = {}
    for t in known:
        # So many words can be missing before the coverage is too low; one mark more than that can't.
        for w in t.marks[: len(t.words) - math.ceil(least * len(t.words) - 1e-9) + 1]:
            by_mark.setdefault(w, []).append(t)
    longest = sorted(by_mark, key=len, reverse=True)
    any_mark = re.compile(r"(?<![a-z0-9])(?:" + "|".join(map(re.escape, longest)) + r")(?![a-z0-9])")

    def scan(text: str | None) -> list[tuple[int, int, str, float]]:
        # Only A-Z are lowered, so that places in the text stay the same.
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text) if text else ""
        if not any_mark.search(low):
            return []
        found = list(WORD.finditer(low))
        words = [_plain_version(m[0]) for m in found]
        near: dict[int, list[int]] = {}
        for k, w in enumerate(words):
            for t in by_mark.get(w, ()):
                near.setdefault(known.index(t), []).append(k)
        fits = []
        for at, places in near.items():
            t = known[at]
            fits += [(n, n / len(t.words), first, last, t.name) for n, first, last in _notices(t, words, places, least)]
        chosen: list[tuple[int, int, str, float]] = []
        taken: list[tuple[int, int]] = []
        for _, coverage, first, last, name in sorted(fits, key=lambda x: (-x[0], -x[1], x[2:])):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                chosen.append((found[first].start(), found[last].end(), name, coverage))
        return sorted(chosen)

    return scan


def find_licenses(
    documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """``(doc_id, notices)`` for every row of ``documents(doc_id, text)``.

    ``notices`` is an array of ``(start, end, license, coverage)`` by start; places are code
    points, and the end is exclusive. A notice covers at least the share ``least`` of a template's
    words, among them all that tell licences apart: names, versions and variants. Where several templates fit the same words, the one with most words in common is named,
    and on a tie the one that comes first by coverage, place and name. Null and empty texts have
    no notices. Repeated rows are answered each, other columns are ignored, and an empty table
    gives no rows.
    """
    notice = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("license", pa.string()), ("coverage", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(templates, least)
        names = [f.name for f in notice]
        for batch in batches:
            found = [[dict(zip(names, x)) for x in scan(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(notice))], ["doc_id", "notices"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, notices array<struct<start: int, end: int, license: string, coverage: double>>"
    )
