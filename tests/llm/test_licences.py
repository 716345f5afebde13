"""Licence notices against a plain comparison of every part with every template."""

import random
import re

from fieldbook.llm.licences import TEMPLATES, licence_notices, telling_pairs


def pairs(text):
    words = re.sub(r"[^\w\n]+|_", " ", text.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


PAIRS = [pairs(t) for _, t in TEMPLATES]
TOLD = [(t, telling_pairs(t)) for _, t in TEMPLATES]


def runs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    at = {}
    for i, pair in enumerate(zip(words, words[1:])):
        at.setdefault(pair, []).append(i)
    for template, told in TOLD:
        for pair, place in told.items():
            for i in at.get(pair, ()):
                yield " ".join(words[max(0, i - place) : i - place + len(re.sub(r"[\W_]+", " ", template).split())])


def expected(text):
    text = text or ""
    alike = []
    for part in {*text.split("\n"), *re.split(r"\n[^\w\n]*\n[\W]*", text), text, *re.split(r"[.!?:;]\s+", text), *runs(text)}:
        a = pairs(part)
        dice, number = max((2 * len(a & b) / (len(a) + len(b)), -i) for i, b in enumerate(PAIRS))
        if dice >= 0.8:
            alike.append((-dice, -number, re.sub(r"[\W_]+", " ", part.lower()).split()))
    found, words = {}, re.sub(r"[\W_]+", " ", text.lower()).split()
    for unlike, number, notice in sorted(alike, key=lambda x: (*x[:2], " ".join(x[2]))):
        at = 0
        while at + len(notice) <= len(words):
            if words[at : at + len(notice)] == notice:
                words[at : at + len(notice)] = [None]
                licence = TEMPLATES[number][0]
                found[licence] = max(found.get(licence, 0), round(-unlike, 9))
            at += 1
    return found


def test_equals_comparing_everything(documents):
    rng = random.Random(7)
    texts = [None, "", "\n\n", "licence", "LICENSED under the Apache license - version 2.0!"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(6)):
            words = rng.choice(TEMPLATES)[1].split(" ") if rng.random() < 0.6 else [f"w{rng.randrange(99)}" for _ in range(rng.randrange(30))]
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words)) if words else 0 : 0] = ["word"]
            parts.append(rng.choice([" ", " ", "\n"]).join(words))
        texts.append(rng.choice(["\n", "\n\n"]).join(parts))
    got = {}
    for r in licence_notices(documents(texts)).collect():
        got.setdefault(r.doc_id, {})[r.licence] = round(r.likeness, 9)
    assert got == {i: e for i, t in enumerate(texts) if (e := expected(t))}


def test_repeated_rows_and_null_ids(documents):
    text = "Released under the MIT License."
    got = licence_notices(documents([(1, text), (1, text), (None, text)]).withColumnRenamed("source", "licence")).collect()
    assert [(r.licence, r.likeness) for r in got] == [("MIT", 1.0)] * 3
    assert licence_notices(documents([])).collect() == []


HEADERS = {
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "BSD-3-Clause": "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
}


def test_each_header_has_its_own_licence(documents):
    texts = [*HEADERS.values(), *(t for _, t in TEMPLATES)]
    got = {(r.doc_id, r.licence) for r in licence_notices(documents(texts)).collect()}
    assert got == set(enumerate([*HEADERS, *(licence for licence, _ in TEMPLATES)]))


def test_notices_inside_longer_lines_and_wrapped_ones(documents):
    texts = ["Copyright 2019 Example Inc. All rights reserved. Licensed under the MIT License.",
             "home | about | this site is licensed under CC BY-SA 4.0 | contact us by mail or phone"]
    for header in HEADERS.values():  # an invented file header that says more than the notice
        words = f"Copyright 2019 Example Inc and others, see the list of authors {header} Send reports of errors to the list".split(" ")
        texts.append("\n".join("# " + " ".join(words[i : i + 9]) for i in range(0, len(words), 9)))
    got = {(r.doc_id, r.licence) for r in licence_notices(documents(texts)).collect()}
    assert got == set(enumerate(["MIT", "CC-BY-SA-4.0", *HEADERS]))
