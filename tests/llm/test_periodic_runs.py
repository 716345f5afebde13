"""Periodic runs against a search that tries every period and start."""

import random

import pytest
from pyspark.sql import functions as F

from fieldbook.llm.periodic_runs import collapse_runs, run_digests


def brute_force(text):
    words, runs = (text or "").encode().split(), []
    n = len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            stop = start
            while stop < n - q and words[stop] == words[stop + q]:
                stop += 1
            stop, first = stop + q, start
            start = max(start, stop - q) + 1
            if stop - first >= max(6, 4 * q) and not any(words[first : stop - r] == words[first + r : stop] for r in range(1, q)):
                runs.append((first, stop - first, q))
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def _texts():
    rng = random.Random(3)
    word = lambda k: rng.choice("abcdefgh"[:k])
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b " * 4 + "a", "x " * 500, "a b " * 130, ("a b " * 5 + "c ") * 6]
    for _ in range(250):
        k, parts = rng.choice([1, 2, 3, 8]), []
        for _ in range(rng.randrange(1, 5)):
            parts += [word(k) for _ in range(rng.randrange(12))]
            unit = [word(k) for _ in range(rng.randrange(1, rng.choice([4, 10, 40])))]
            parts += (unit * 9)[: rng.randrange(len(unit) * 9)]
        texts.append(rng.choice([" ", "\t", "\n\n"]).join(parts))
    return texts


@pytest.mark.parametrize("band", [1, 4096])
def test_runs_equal_brute_force(documents, small_batches, band):
    small_batches(50)
    texts = _texts()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(documents(texts), band).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == brute_force(text), text


def test_digests_tell_the_greatest_run(documents):
    docs = documents(["z " + "a b " * 4 + "c " * 8, "none", None, "go on " * 5 + "on"]).withColumn("runs", F.lit("extra")).withColumn("row", F.lit(1))
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (2, 1, 8, 2, 4000)
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[1].runs_sha256 == rows[2].collapsed_sha256 != rows[1].collapsed_sha256
    assert rows[3].exponent_milli == 5000


def test_repeated_rows_and_no_rows(documents):
    assert collapse_runs(documents([(1, "a " * 6), (1, "a " * 6), (None, "b")])).count() == 3
    assert collapse_runs(documents([])).collect() == []
