"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldbook.llm import collocations as module
from fieldbook.llm.collocations import collocations


def brute_force(rows, least, best):
    counts, totals, out = Counter(), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in found.items():
        longer = [b for (other, *p), b in found.items() if other == lang and len(p) == 3 > len(words) and words in (p[:2], p[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out.sort()
    ranked = [(lang, sum(o[0] == lang for o in out[:i]) + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (lang, s, a, p, l, r) in enumerate(out)]
    return [r for r in ranked if r[1] <= best]


def _rows(n=300):
    rng = random.Random(5)
    words = ["New", "york", "the", "THE", "of", "été", "États", "日本", "a-b", "\x1c", "'", "x" * 40]
    part = lambda: rng.choice(["New York City", "new york", "of the", *words])
    gap = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "?! "])
    rows = [("".join(part() + gap() for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr", None])) for _ in range(n)]
    return [*rows, (None, "en"), ("", None), ("...", "de"), ("one two", "it")]


@pytest.mark.parametrize("group", [1 << 20, 400, 40])
def test_collocations_equal_brute_force(spark, small_batches, monkeypatch, group):
    monkeypatch.setattr(module, "HELD_WORDS", 500)
    small_batches(40)
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, first int").repartition(3)
    got = collocations(docs, least=10, best=25, group=group).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, 10, 25)


def test_products_beyond_64_bits_stay_exact(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 3_000_000_037
    rows = [(1, 2, 0, a), (1, 0, 0, l), (2, 0, 0, r)]
    phrases = spark.createDataFrame(rows, "first long, second long, third long, count long")
    assert [tuple(x) for x in module._scored(phrases).select("a", "l", "r", "score").collect()] == [(a, l, r, 1_000_000 * a * a // (l * r))]


def test_no_documents(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([None, "few words"])).where(F.lit(True)).collect() == []
