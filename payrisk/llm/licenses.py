"""Finding licence notices in documents.

Windows of a text as long as a notice are compared with the notices by MinHash
bands.  A window that holds three quarters of a notice has a Jaccard
similarity of about 0.5 with it or more; BANDS bands of one value each then miss it
with a probability below one in a million.  Notices so found are verified
by the exact share of their shingles in the text there, and by the words that
tell a licence and its version from its relatives.  Where notices overlap, the
one with most shingles in the text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.shingles import WORDS, mix, text_shingles
from payrisk.session import ship_package

BANDS = 24
CONTAINMENT = 0.75
_SEEDS = np.random.default_rng(3).integers(1, 2**63, BANDS, np.uint64)

#: Wordings of common licence notices, as (licence, text).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
#: Words that a passage must have, by licence, if the notice has them.
MARKS = {"Apache-2.0": ["apache license", "version 2 0"], "MIT": ["mit license"], "ISC": ["isc license", "hereby granted provided that"],
         "0BSD": ["hereby granted the software"], "BSD-2-Clause": ["the distribution this software is"],
         "BSD-3-Clause": ["neither the name of"], "BSD-4-Clause": ["all advertising materials mentioning features"]}

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
for _one, _two, _three, _four in (("1. ", "2. ", "3. ", "4. "), ("", "", "", "")):
    _start = _BSD.format(_one, _two)
    NOTICES += [
        ("BSD-2-Clause", _start + "THIS SOFTWARE IS PROVIDED BY"),
        ("BSD-3-Clause", _start + _three + "Neither the name of the copyright holder nor the names of its contributors may be used to "
                         "endorse or promote products derived from this software without specific prior written permission."),
        ("BSD-4-Clause", _start + _three + "All advertising materials mentioning features or use of this software must display the "
                         f"following acknowledgement: This product includes software developed by the organization. {_four}Neither "
                         "the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                         "products derived from this software without specific prior written permission."),
    ]
for _id, _name, _version in [
        ("GPL-1.0", "GNU General Public License", "1"), ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.0", "GNU Library General Public License", "2"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3")]:
    MARKS[_id] = [_name.lower(), "version " + _version.replace(".", " ")]
    _free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name}"
    NOTICES += [(_id, text) for text in (
        f"This work is licensed under the {_name}, version {_version}.",
        f"{_free} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) "
        "any later version.",
        f"{_free} as published by the Free Software Foundation, version {_version} of the License.",
        f"{_free} version {_version} as published by the Free Software Foundation.") if (_id, text) not in NOTICES]
for _id, _terms in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
        _digits = _version.replace(".", " ")
        MARKS[f"CC-{_id}-{_version}"] = [f"{_terms.lower().replace('-', ' ')} {_digits}", f"{_id.lower().replace('-', ' ')} {_digits}"]
        NOTICES += [(f"CC-{_id}-{_version}", text) for text in (
            f"Licensed under CC {_id} {_version}.",
            f"This work is licensed under a Creative Commons {_terms} {_version} {_scope} License.")
            if (f"CC-{_id}-{_version}", text) not in NOTICES]
for _id, _name, _marks in [
        ("MPL-2.0", "Mozilla Public License, version 2.0", ["mozilla public license", "2 0"]),
        ("MPL-1.1", "Mozilla Public License, version 1.1", ["mozilla public license", "1 1"]),
        ("EPL-2.0", "Eclipse Public License, version 2.0", ["eclipse public license", "2 0"]),
        ("EPL-1.0", "Eclipse Public License, version 1.0", ["eclipse public license", "1 0", "v1 0"]),
        ("CDDL-1.0", "Common Development and Distribution License, version 1.0", ["common development and distribution license"]),
        ("BSL-1.0", "Boost Software License, version 1.0", ["boost software license"]),
        ("ISC", "ISC License", MARKS["ISC"]), ("BSD-2-Clause", "BSD 2-Clause License", ["bsd 2 clause"]),
        ("BSD-3-Clause", "BSD 3-Clause License", ["bsd 3 clause"]), ("Zlib", "zlib License", ["zlib license"]),
        ("Apache-2.0", "Apache License, Version 2.0", MARKS["Apache-2.0"])]:
    MARKS[_id] = list(dict.fromkeys(MARKS.get(_id, []) + _marks))
    NOTICES += [(_id, f"Released under the {_name}."), (_id, f"This project is licensed under the {_name}.")]
NOTICES += [
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License. You may obtain a copy of the License at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                "which accompanies this distribution"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
                 "\"License\"). You may not use this file except in compliance with the License."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
             "it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
MATCHES = "doc_id long, license string, notice int, start_word long, n_words long, containment double"


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Band values of sets of shingles (last axis)."""
    return np.stack([mix(shingles ^ seed).min(-1) for seed in _SEEDS], -1)


class _Notices:
    """MinHash bands of the notices, grouped by length in shingles."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.sets = [np.unique(s) for s in text_shingles(pa.array([text for _, text in notices]))]
        self.marks = [self._marked(name, text) for name, text in notices]
        self.known = np.unique(np.concatenate(self.sets))
        self.slots = np.zeros(1 << 16, bool)
        self.slots[self.known & np.uint64(0xFFFF)] = True
        self.lengths = sorted({len(s) for s in self.sets})
        self.bands = [_min_hashes(s) for s in self.sets]

    @staticmethod
    def _marked(name: str, text: str) -> list[np.ndarray]:
        """For each mark that a notice has, the notice's shingles that hold it."""
        words = text.lower().split()
        runs = [f" {' '.join(words[i:i + WORDS])} " for i in range(max(1, len(words) - WORDS + 1))]
        own = next(text_shingles(pa.array([text])))
        holding = [[f" {mark} " in run for run in runs] for mark in MARKS.get(name, [])]
        return [own[held] for held in holding if any(held)]

    def find(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Notices in a text: (notice, first shingle, shingles, share of the notice), the best one where they overlap.

        Windows without any shingle of a notice cannot share a band and are skipped.
        """
        hits = np.flatnonzero(self.slots[shingles & np.uint64(0xFFFF)])
        hits = hits[np.isin(shingles[hits], self.known)]
        if not len(hits):
            return
        scored = []
        for length in self.lengths:
            step = max(1, length // 8)
            reach = np.arange(-length, 1, step)
            starts = np.unique(np.clip((hits[:, None] + reach) // step * step, 0, max(0, len(shingles) - length)))
            own = [i for i, s in enumerate(self.sets) if len(s) == length]
            found = {i: [] for i in own}
            for part in np.array_split(starts, len(starts) * length // 100_000 + 1):
                windows = shingles[np.minimum(part[:, None] + np.arange(length), len(shingles) - 1)]
                bands = _min_hashes(windows)
                for i in own:
                    found[i] += part[(bands == self.bands[i]).any(1)].tolist()
            for i in own:
                for start in found[i]:
                    low, high = max(0, start - step), start + length + step
                    share = np.isin(self.sets[i], shingles[low:high]).mean()
                    if share >= CONTAINMENT and all(np.isin(m, shingles[low:high]).any() for m in self.marks[i]):
                        inside = np.flatnonzero(np.isin(shingles[low:high], self.sets[i]))
                        scored.append((i, low + int(inside[0]), int(inside[-1] - inside[0]) + 1, float(share)))
        # Neighbours may share a few shingles at their ends; notices of one place share most.
        taken, best = np.zeros(len(shingles), bool), []
        for i, first, count, share in sorted(scored, key=lambda x: (-round(x[3] * len(self.sets[x[0]])), x[2], x[1], x[0])):
            if 2 * taken[first:first + count].sum() < count:
                taken[first:first + count] = True
                best.append((i, first, count, share))
        yield from sorted(best, key=lambda x: x[1])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence notices in whole texts (``doc_id``, ``text``), one row a place: the best-matching notice there.

    ``license``; ``notice``, its number in the list of notices; ``start_word`` and ``n_words``
    of the passage; ``containment``, the share of the notice's word shingles in it, at
    least CONTAINMENT.  Case and punctuation don't matter.  Texts that
    are null, empty or without a notice give no row; repeated rows
    give theirs each.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    notices = notices or NOTICES
    plain = [(name, " ".join("".join(c if c.isalnum() else " " for c in text).split())) for name, text in notices]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Notices(plain)
        names = [c.split()[0] for c in MATCHES.split(", ")]
        for batch in batches:
            rows = []
            for i, shingles in enumerate(text_shingles(batch.column("text"), ascii_punctuation=True)):
                for notice, first, count, share in templates.find(shingles):
                    rows.append((batch.column("doc_id")[i].as_py(), plain[notice][0], notice, first,
                                 count + WORDS - 1, share))
            columns = list(zip(*rows)) or [()] * len(names)
            types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCHES)
