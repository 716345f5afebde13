"""Find licence notices in texts by their likeness to templates, with DataFrame functions alone.

Whatever is alike to a template holds one of its telling pairs of words.  So the search looks for these pairs
alone and compares what stands around them: the sentence, line, paragraph and text, and the run of words that
is as long as the template and has the pair at the same place.  A candidate's likeness is the Dice coefficient
of both sets of word pairs.  Two sets can only be alike if their sizes are, so a candidate is compared with the
templates of fitting size alone, and what is longer than any of these is no candidate.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.frames import read

LIKENESS = 0.8

#: Marks on the last word of a sentence, line and paragraph; texts lose these control characters first.
SENTENCE, LINE, PARAGRAPH = "\x01", "\x02", "\x03"

#: Words that say little about whether a text speaks of a licence.
COMMON = frozenset("a all an and any are as at be but by can for from if in is it its may not of on or other that the their this to under use used was which with without work you your".split())

#: Licence, its name and version.
_GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _creative_commons(terms: str, version: str) -> list[tuple[str, str]]:
    names = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    title = "-".join(names[t] for t in terms.split("-"))
    return [(f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}."),
            (f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {title} {version} {_CC_VERSIONS[version]} License.")]


#: Licence, and a notice or text by which it is granted.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement:"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((licence, f"This work is licensed under the GNU {name} Public License, version {version}.") for licence, name, version in _GNU),
    *((licence, f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for licence, name, version in _GNU for kind in ("program", "library")),
    *((licence, f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} as published by the Free Software Foundation.") for licence, name, version in _GNU for kind in ("program", "library")),
    *(notice for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in _CC_VERSIONS for notice in _creative_commons(terms, version)),
]


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word pairs with nothing."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _commonness(word: str) -> tuple[bool, int]:
    return word in COMMON or word.isdigit(), -len(word)


def telling_pairs(text: str, likeness: float = LIKENESS) -> dict[tuple[str, str], int]:
    """The rarest word pairs of a template and their first places, so many that whatever is alike holds one of them."""
    words = _words(text)
    places: dict[tuple[str, str], int] = {}
    for place, pair in enumerate(zip(words, words[1:])):
        places.setdefault(pair, place)
    enough = len(places) - math.ceil(len(places) * likeness / (2 - likeness) - 1e-9) + 1
    rarest = sorted(places, key=lambda pair: (sum(_commonness(w)[0] for w in pair), -len("".join(pair)), pair))
    return {pair: places[pair] for pair in rarest[:enough]}


def _template(number: int, licence: str, text: str) -> tuple[int, Column]:
    words = _words(text)
    pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
    return len(pairs), F.struct(F.lit(number).alias("template"), F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("n"), F.split(F.lit("\n".join(pairs)), "\n").alias("pairs"))


def _marked(text: Column) -> Column:
    """The text's words in normal form, one space apart; the last word before each end of a sentence, line or paragraph bears its mark."""
    plain = F.lower(F.translate(text, SENTENCE + LINE + PARAGRAPH, "   "))
    for pattern, mark in (
        (r"[.!?:;](?=\s)", SENTENCE),
        (rf"[^\p{{L}}\p{{N}}\n{SENTENCE}]+", " "),
        (rf" ?\n[ {SENTENCE}]*\n[ \n{SENTENCE}]*", PARAGRAPH + " "),
        (rf" ?\n[ {SENTENCE}]*", LINE + " "),
        (rf" ?{SENTENCE}[ {SENTENCE}]*", SENTENCE + " "),
        (rf"{SENTENCE} (?=[{LINE}{PARAGRAPH}])", SENTENCE),
        (rf"^[ {SENTENCE}{LINE}{PARAGRAPH}]+| +$", ""),
    ):
        plain = F.regexp_replace(plain, pattern, mark)
    return plain


def _words_in(text: Column) -> Column:
    """How many words a text holds whose every word is followed by a space."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _told_places(docs: DataFrame, templates: list[tuple[str, str]], likeness: float, longest: int) -> DataFrame:
    """``row, doc_id, at, before, after, places``: each telling pair in the texts and up to ``longest`` words on both sides of its start.

    ``places`` tells where which lengths of template have the pair.
    """
    told: dict[str, set] = {}
    for _, text in templates:
        for pair, place in telling_pairs(text, likeness).items():
            told.setdefault(" ".join(pair), set()).add((place, len(_words(text))))
    known = json.dumps([{"pair": pair, "places": [{"place": p, "size": n} for p, n in sorted(places)]} for pair, places in sorted(told.items())])
    known = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(known), "array<struct<pair string, places array<struct<place int, size int>>>>")))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _marked(F.col("text").cast("string")).alias("marked"))
    words = F.split(F.translate("marked", SENTENCE + LINE + PARAGRAPH, ""), " ")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    rows = rows.withColumn("told", F.array_compact(F.transform(pairs, lambda pair, at: F.when(pair.isin(sorted(told)), F.struct(at.alias("at"), pair.alias("pair"))))))
    rows = rows.where(F.size("told") > 0).withColumn("marked", F.split("marked", " "))
    around = F.transform("told", lambda x: F.struct(
        x["at"].alias("at"), x["pair"].alias("pair"),
        F.array_join(F.slice("marked", F.greatest(x["at"] - longest, F.lit(0)) + 1, F.least(x["at"], F.lit(longest))), " ").alias("before"),
        F.array_join(F.slice("marked", x["at"] + 1, F.lit(longest)), " ").alias("after")))
    return rows.select("row", "doc_id", F.inline(around)).join(F.broadcast(known), "pair")


def _candidates(places: DataFrame, longest: int) -> DataFrame:
    """``row, doc_id, start, notice``: the sentence, line, paragraph and text around each place, and runs as long as the templates that have its pair."""
    def unit(marks: str, others: str) -> Column:
        mark = marks[0]
        before, after = (F.translate(side, marks + others, mark * len(marks)) for side in ("before", "after"))
        before = F.ltrim(F.concat(F.substring_index(before, mark, -1), F.lit(" ")))
        return F.struct((F.col("at") - _words_in(before)).alias("start"), F.concat(before, F.substring_index(after, mark, 1)).alias("notice"))

    clean = F.translate(F.ltrim(F.concat_ws(" ", "before", "after")), SENTENCE + LINE + PARAGRAPH, "")
    inside = F.least("at", F.lit(longest))

    def run(k: Column) -> Column:
        first = inside - k["place"]
        return F.struct((F.col("at") - F.least(k["place"], F.col("at"))).alias("start"),
                        F.array_join(F.slice("words", F.greatest(first, F.lit(0)) + 1, k["size"] + F.least(first, F.lit(0))), " ").alias("notice"))

    units = F.array(unit(SENTENCE, LINE + PARAGRAPH), unit(LINE + PARAGRAPH, SENTENCE), unit(PARAGRAPH, SENTENCE + LINE), unit("\n", SENTENCE + LINE + PARAGRAPH))
    found = places.withColumn("words", F.split(clean, " ")).select("row", "doc_id", F.inline(F.concat(units, F.transform("places", run))))
    return found.where(_words_in("notice") < longest).distinct()


def _apart(notices: DataFrame) -> DataFrame:
    """Of notices in one text, nearest first, those that overlap no nearer one that is kept.

    Only notices that hang together by overlaps are compared with one another.
    """
    in_order = Window.partitionBy("row").orderBy("start", "end", "notice")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chained = notices.withColumn("new", F.when(F.col("start") < reached, 0).otherwise(1))
    chained = chained.withColumn("chain", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("t.likeness")).alias("unlike"), F.col("t.template").alias("template"), "notice", "start", "end", "t")))

    def take(kept: Column, x: Column) -> Column:
        meets = F.exists(kept, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(x)))

    grouped = chained.groupBy("row", "doc_id", "chain").agg(ranked.alias("ranked"))
    return grouped.select("row", "doc_id", F.inline(F.aggregate("ranked", F.slice("ranked", 1, 0), take))).select("row", "doc_id", "notice", "t")


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """``doc_id, licence, likeness, template, notice``: each licence that a text of ``docs(doc_id, text)`` grants.

    A notice grants the licence of the template (a licence and a text each) that it is most like, if
    their word pairs have a Dice coefficient of ``likeness`` or more, so versions of one licence are told
    apart.  Of notices that overlap only the nearest counts.  For each row and licence the notice of the greatest likeness is returned; of equal ones, the first
    template and then any one notice, the same in every run.  ``notice`` is in normal form.  Null and blank
    texts grant nothing.  Repeated rows give repeated results; other columns are ignored.
    """
    known = sorted((_template(i, *t) for i, t in enumerate(templates)), key=lambda x: x[0])
    near = likeness / (2 - likeness)
    shortest = math.ceil(known[0][0] * near)
    longest = max(math.floor(max(n for n, _ in known) / near) + 2, *(len(_words(text)) for _, text in templates))
    places = _told_places(docs, templates, likeness, longest)
    # A part of w words has w - 1 pairs at most, and repeats make them fewer: the lower bound holds for words already.
    possible = _candidates(places, longest).where(_words_in("notice") >= shortest).withColumn("pairs", word_pairs(F.split("notice", " ")))
    fitting = F.filter(F.array(*(t for _, t in known)), lambda t: (t["n"] >= near * F.size("pairs")) & (near * t["n"] <= F.size("pairs")))
    alike = (possible.withColumn("t", F.explode(fitting))
             .withColumn("likeness", 2 * F.size(F.array_intersect("pairs", "t.pairs")) / (F.size("pairs") + F.col("t.n"))).where(F.col("likeness") >= likeness))
    nearest = alike.groupBy("row", "doc_id", "start", "notice").agg(F.max_by(F.struct("likeness", "t.template", "t.licence"), F.struct("likeness", -F.col("t.template"))).alias("t"))
    nearest = _apart(nearest.withColumn("end", F.col("start") + _words_in("notice") + 1))
    best = F.max_by(F.struct("t.likeness", "t.template", "notice"), F.struct("t.likeness", -F.col("t.template"), F.xxhash64("notice")))
    return nearest.groupBy("row", "doc_id", "t.licence").agg(best.alias("best")).select("doc_id", "licence", "best.*")


def scan_licences(spark, root: str) -> DataFrame:
    """The licences granted in every document of the collection under ``root``."""
    return licence_notices(read(spark, root, "documents"))
