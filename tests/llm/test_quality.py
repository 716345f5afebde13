"""Counts against a plain reading of each text, the binomial bound, and the promise on fresh documents."""

import random
import re
from collections import Counter

from fieldbook.llm.quality import document_counts, proven_level, quality, upper_bound

WORD = r"[^\x20\x09-\x0D]+"


def expected_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    covered = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(documents):
    rng = random.Random(2)
    texts = [None, "", "a b c d e a b c d e", "a a a a a a a", "A b c d e\na b c d e", "\n\n \n", "x\n y\nx\n\ty\nx\r\n",
             *("".join(rng.choice(["a ", "b ", "é#", "ü ", "\n", "\t", "\x1c", " ", "<x> ", "c d e f g\n"]) for _ in range(rng.randrange(80))) for _ in range(200))]
    got = {r.doc_id: tuple(r)[1:6] for r in document_counts(documents(texts)).collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_upper_bound_is_exact():
    assert abs(upper_bound(0, 100, 0.05) - (1 - 0.05 ** (1 / 100))) < 1e-9
    assert abs(upper_bound(5, 100, 0.025) - 0.1128349) < 1e-5
    assert upper_bound(3, 3, 0.05) == 1 and upper_bound(0, 0, 0.05) == 1
    assert proven_level([0, 1, 50], 1000, 0.02, 0.01) == 1 and proven_level([0], 10, 0.02, 0.01) == -1


def test_rejects_junk_and_keeps_good_documents(spark, documents):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choice(["river", "stone", "of", "the", "and", "light", "Under", "walks."]) + rng.choice(["", "", "s"]) + rng.choice(["", "x", "y", "z", "w"]) for _ in range(60))
    texts, good = [], []
    for i in range(4000):  # invented prose; every tenth shouts, every other tenth insults
        text = prose()
        good.append(i % 10 > 1)
        texts.append(text.upper().replace(" ", "!! ") if i % 10 == 0 else text + " nitwit" if i % 10 == 1 else text)
    labels = spark.createDataFrame([(i, int(i % 10 != 0), int(i % 10 == 1)) for i in range(0, 4000, 1) if i % 4], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality(documents(texts), labels).collect()}
    fresh = range(0, 4000, 4)
    assert not any(got[i] for i in fresh if not good[i])
    assert sum(not got[i] for i in fresh if good[i]) <= 0.02 * sum(good[i] for i in fresh)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text = " ".join(f"w{i}" for i in range(12))
    rows = documents([(1, text), (1, text), (None, text), (2, None), (3, "too short")]).withColumn("level", __import__("pyspark.sql.functions").sql.functions.lit(1))
    assert sorted((str(r.doc_id), r.base_failed, r.kept) for r in quality(rows, none).collect()) == [
        ("1", False, True), ("1", False, True), ("2", True, False), ("3", True, False), ("None", False, True)]
    assert quality(documents([]), none).collect() == []
