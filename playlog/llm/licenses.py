"""Licence notices in texts, found by Dice similarity with templates.

Texts and templates are normalised to lower-case words, so line breaks,
punctuation and comment marks don't matter. A template is compared with every
stretch of the text that starts with one of its word pairs and is as long as the
template, by the Dice coefficient over word pairs, counted with repeats. For a
least similarity t and a template of n pairs, a stretch needs at least
n * t / (2 - t) pairs, and that many of them in the template; stretches and whole
templates below these bounds are never compared. Related licences share most of
their words, so where stretches overlap by more than half only the template with
the most word pairs in common counts, and of equal ones the most similar.

Defined cases: null, empty and one-word texts hold no licence; a licence given
several times is reported once, where it fits best, the first of equal places. A
notice that leaves the version open gives the family's name, such as GPL or BSD.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
MIN_DICE = 0.8

#: Names by which notices refer to a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License"],
}
#: GNU licences: short name, full name, and versions.
GNU = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
]
#: Creative Commons licences, and their versions with the word that follows these.
CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Longer notices that grant a licence.
NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]
GNU_NOTICE = """This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by
    the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""


def license_templates() -> list[tuple[str, str]]:
    """Licence names, each with a notice by which the licence is granted."""
    names, templates = {k: list(v) for k, v in NAMES.items()}, list(NOTICES)
    for short, name, versions in GNU:
        names.setdefault(short, []).extend([name, f"GNU {short}", short])
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            spoken = [f"{name}, version {v}", f"{name} v{v}", f"GNU {short} version {v}", f"GNU {short} v{v}", f"{short} v{v}", f"{short}v{v}"]
            names.setdefault(license, []).extend(spoken)
            templates += [(license, GNU_NOTICE.format(work=w, name=name, version=v)) for w in ("program", "library")]
            templates.append((license, f"under the terms of the {name} version {v} as published by the Free Software Foundation"))
            templates.append((license, f"under the terms of the {name}, Version {v} or any later version"))
    for kind, name in CC.items():
        for v, scope in CC_VERSIONS.items():
            full = f"Creative Commons {name} {v}"
            names[f"CC-{kind}-{v}"] = [f"CC {kind} {v}", full, f"{full} {scope} License"]
            templates.append((f"CC-{kind}-{v}", f"This work is licensed under a {full} {scope} License."))
    for license, spoken in names.items():
        templates.append((license, f"SPDX-License-Identifier: {license}"))
        for name in spoken:
            for verb in ("Licensed", "Released", "Distributed"):
                templates += [(license, f"{verb} under {name}"), (license, f"{verb} under the {name}")]
    return templates


TEMPLATES = license_templates()


class Templates:
    """Templates as bags of word pairs, numbered by one vocabulary."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float):
        self.number: dict[str, int] = {}
        self.least = min_dice
        self.bags = []
        for name, text in templates:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in WORD.findall(text.lower())]
            self.bags.append((name, Counter(zip(ids, ids[1:]))))
        #: The templates that hold a pair, and how often.
        self.holders = defaultdict(list)
        for i, (_, bag) in enumerate(self.bags):
            for pair, n in bag.items():
                self.holders[pair].append((i, n))

    def possible(self, pairs: list[tuple[int, int]]) -> list[int]:
        """The templates of which a text with these pairs holds enough."""
        held = Counter()
        for pair, n in Counter(pairs).items():
            for i, most in self.holders.get(pair, ()):
                held[i] += min(n, most)
        return sorted(i for i, n in held.items() if n >= self.bags[i][1].total() * self.least / (2 - self.least))

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, Dice coefficient, first word, word after the last) of every licence in a text."""
        get = self.number.get
        ids = np.array([get(w, 0) for w in WORD.findall((text or "").lower())], dtype=np.int64)
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pairs = list(zip(ids[known].tolist(), ids[known + 1].tolist()))
        found = []
        for name, bag in (self.bags[i] for i in self.possible(pairs)):
            size = bag.total()
            need = size * self.least / (2 - self.least)
            own = [(at, pair) for at, pair in zip(known.tolist(), pairs) if pair in bag]
            end = 0
            for first, (at, _) in enumerate(own):
                while end < len(own) and own[end][0] < at + size:
                    end += 1
                length = min(size, len(ids) - 1 - at)
                if end - first < need or length < need:
                    continue
                common = (Counter(pair for _, pair in own[first:end]) & bag).total()
                dice = 2 * common / (size + length)
                if dice >= self.least:
                    found.append((-common, -dice, at, at + length + 1, name))
        best: dict[str, tuple[str, float, int, int]] = {}
        taken = bytearray(len(ids))
        for _, dice, at, end, name in sorted(found):
            if 2 * taken.count(1, at, end) <= end - at:
                taken[at:end] = b"\1" * (end - at)
                best[name] = min(best.get(name, (name, 0.0, 0, 0)), (name, dice, at, end), key=lambda f: f[1:])
        return sorted(((name, -dice, at, end) for name, dice, at, end in best.values()), key=lambda f: (-f[1], f[0]))


def find_licenses(text: Column, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """The licences in a text, best fit first: array of (``license``, ``dice``, ``first_word``, ``end_word``)."""
    known = Templates(templates, min_dice)

    @F.pandas_udf("array<struct<license: string, dice: double, first_word: long, end_word: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("license", "dice", "first_word", "end_word")
        for batch in batches:
            yield pd.Series([[dict(zip(names, f)) for f in known.scan(t)] for t in batch], dtype=object)

    return scan(text)
