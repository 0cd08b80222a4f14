"""License statements in documents, by MinHash bands over overlapping windows.

Templates are sets of word n-grams (five words, or all of a shorter template).
A document is covered by windows a third longer than the template that overlap
so far that some window holds any copy of it whole.  Windows whose MinHash
signature shares a band with a template's are compared with it: a match holds
at least ``CONTAINED`` of the template's n-grams.  The number of bands follows
from the similarity that such a window has at least, so that it is retrieved
with a chance of ``RETRIEVED``.  Windows without any n-gram of a template can't
match and aren't hashed.

Null and wordless texts have no license.  A license stated several times is
listed with each place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.words import chunks, mix, shingles, text_bytes, words_of
from quotelake.sources.tables import read_table

#: Share of a template's n-grams that a match holds; chance that its window is compared.
CONTAINED, RETRIEVED = 0.8, 0.999
#: Signature values per band.
BAND_ROWS = 2

#: Common statements and notices, by SPDX identifier where there is one.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("all-rights-reserved", "All rights reserved."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
]

#: Identifier, name, version and date of the GNU licenses.
_GNU = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
for _id, _name, _version, _date in _GNU:
    TEMPLATES += [
        (_id, f"GNU {_name} Version {_version}, {_date}"),
        (_id, f"This work is licensed under the GNU {_name}, version {_version}."),
        (
            _id,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} as "
            f"published by the Free Software Foundation, either version {_version} of the License, or (at your option) any "
            "later version.",
        ),
    ]
for _parts in ("", "-NonCommercial", "-NoDerivatives", "-ShareAlike", "-NonCommercial-NoDerivatives", "-NonCommercial-ShareAlike"):
    _short = "BY" + _parts.replace("NonCommercial", "NC").replace("NoDerivatives", "ND").replace("ShareAlike", "SA")
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (
                f"CC-{_short}-{_version}",
                f"This work is licensed under a Creative Commons Attribution{_parts} {_version} {_area} License.",
            ),
        ]
for _id in sorted({name for name, _ in TEMPLATES} - {"all-rights-reserved"}):
    TEMPLATES.append((_id, f"SPDX-License-Identifier: {_id}"))
TEMPLATES = list(dict.fromkeys(TEMPLATES))

SCHEMA = (
    "doc_id long, licenses array<string>, "
    "places array<struct<license: string, start: int, end: int, contained: double>>"
)


def bands_for(similarity: float, chance: float = RETRIEVED) -> int:
    """Bands after which a pair of this Jaccard similarity shares one with at least this chance."""
    return math.ceil(math.log(1 - chance) / math.log(1 - similarity**BAND_ROWS))


def _bands(grams: np.ndarray, used: np.ndarray, count: int) -> np.ndarray:
    """Band keys of sets of n-grams, one set per row."""
    keys = np.zeros((len(grams), count), dtype=np.uint64)
    for band in range(count):
        for row in range(BAND_ROWS):
            seed = np.uint64(band * BAND_ROWS + row + 1)
            least = np.where(used, mix(grams ^ mix(np.array([seed]))), np.uint64((1 << 64) - 1)).min(axis=1)
            keys[:, band] = mix(keys[:, band] + least)
        keys[:, band] += np.uint64(band)
    return keys


@dataclass
class Group:
    """Templates of one n-gram size, length and number of distinct n-grams, hence with the same windows."""

    size: int
    length: int
    grams: list[np.ndarray] = field(default_factory=list)
    names: list[str] = field(default_factory=list)

    def prepare(self) -> None:
        n = len(self.grams[0])
        self.step = -(-self.length // 3)
        self.window = self.length + self.step
        # A window that holds just enough of a template, and otherwise only foreign n-grams.
        self.count = bands_for(CONTAINED * n / (self.window + (1 - CONTAINED) * n))
        table = np.stack(self.grams)
        self.known = np.unique(table)
        keys = _bands(table, np.ones(table.shape, dtype=bool), self.count)
        self.keys, self.owner = keys.ravel(), np.repeat(np.arange(len(keys)), self.count)
        order = np.argsort(self.keys)
        self.keys, self.owner = self.keys[order], self.owner[order]

    def matches(self, grams: np.ndarray, rows: np.ndarray):
        """``(template, document, first n-gram, last n-gram, contained)`` of every window that holds a template."""
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        hit = np.flatnonzero(self.known[at] == grams)
        doc = np.searchsorted(rows, hit, side="right") - 1
        place = hit - rows[doc]
        # Windows start every ``step`` n-grams of a document; take those that cover a hit.
        back = np.arange(-(-self.window // self.step))
        start = ((place // self.step)[:, None] - back) * self.step
        doc, place, start = np.repeat(doc, len(back)), np.repeat(place, len(back)), start.ravel()
        covers = (start >= 0) & (start + self.window > place)
        windows = np.unique(np.stack([doc[covers], start[covers]], axis=1), axis=0)
        for low in range(0, len(windows), 4096):
            doc, start = windows[low : low + 4096].T
            place = (rows[doc] + start)[:, None] + np.arange(self.window)
            used = place < rows[doc + 1][:, None]
            content = grams[np.minimum(place, len(grams) - 1)]
            keys = _bands(content, used, self.count)
            left, right = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            pairs = set()
            for w, band in np.argwhere(right > left):
                pairs.update((w, int(template)) for template in self.owner[left[w, band] : right[w, band]])
            for w, template in sorted(pairs):
                inside = np.isin(content[w], self.grams[template]) & used[w]
                contained = len(np.unique(content[w][inside])) / len(self.grams[template])
                if contained >= CONTAINED:
                    found = place[w][inside]
                    yield template, int(doc[w]), int(found[0]), int(found[-1]), contained


def prepare(templates: list[tuple[str, str]]) -> list[Group]:
    """Group the templates' n-grams for search."""
    groups: dict[tuple[int, int, int], Group] = {}
    for name, text in templates:
        words = words_of(pa.array([text]))
        size = min(5, len(words.hashes))
        if size:
            found = shingles(words, size)[0]
            grams = np.unique(found)
            group = groups.setdefault((size, len(found), len(grams)), Group(size, len(found)))
            group.grams.append(grams)
            group.names.append(name)
    for group in groups.values():
        group.prepare()
    return list(groups.values())


def _scan(batches, groups: list[Group]):
    for batch in chunks(batches):
        words, (data, offsets) = words_of(batch.column("text")), text_bytes(batch.column("text"))
        found: dict[int, list[tuple]] = {}
        for size in sorted({g.size for g in groups}):
            grams, rows = shingles(words, size)
            # Texts shorter than an n-gram have one of all their words, which isn't a template's.
            for group in (g for g in groups if g.size == size) if len(grams) else ():
                for template, doc, first, last, contained in group.matches(grams, rows):
                    begin, end = (words.rows[doc] + p - rows[doc] for p in (first, last))
                    place = words.starts[begin], words.ends[min(end + size, words.rows[doc + 1]) - 1]
                    match = group.names[template], *place, contained, contained * len(group.grams[template])
                    found.setdefault(doc, []).append(match)
        places = [[]] * batch.num_rows
        for doc, matches in found.items():
            places[doc] = [_in_characters(data[offsets[doc] : offsets[doc + 1]], offsets[doc], m) for m in _best(matches)]
        kind = pa.struct({"license": pa.string(), "start": pa.int32(), "end": pa.int32(), "contained": pa.float64()})
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "licenses": pa.array([sorted({m["license"] for m in p}) for p in places], pa.list_(pa.string())),
                "places": pa.array(places, pa.list_(kind)),
            }
        )


def _best(matches: list[tuple]) -> list[tuple]:
    """Of overlapping matches, the one with the most n-grams found.

    Different licenses may touch, as statements next to each other share words; they exclude each other from half of the shorter.
    """
    kept: list[tuple] = []
    for name, start, end, contained, _ in sorted(matches, key=lambda m: (-m[4], -m[3], m[1] - m[2], m[1], m[0])):
        shared = lambda k: min(end, k[2]) - max(start, k[1])
        if not any(shared(k) > (0 if name == k[0] else min(end - start, k[2] - k[1]) / 2) for k in kept):
            kept.append((name, start, end, contained))
    return sorted(kept, key=lambda m: m[1:])


def _in_characters(text: np.ndarray, first: int, match: tuple) -> dict:
    name, start, end, contained = match
    characters = (text & 0xC0) != 0x80  # bytes that begin a character
    start, end = (int(characters[: p - first].sum()) for p in (start, end))
    return {"license": name, "start": start, "end": end, "contained": contained}


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licenses stated in each text of ``docs`` (``doc_id``, ``text``).

    One row per row: ``doc_id``, ``licenses`` (sorted names) and ``places``
    (name, first and end character, share of the template found).
    """
    groups = prepare(TEMPLATES if templates is None else templates)
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, groups=groups), SCHEMA)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements in every document of the folder."""
    return find_licenses(read_table(spark, source_dir, "documents"))
