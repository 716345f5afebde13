"""Repeated passages against a scan of every 100-byte string in order."""

import hashlib
import random

import pytest

from fieldbook.llm.repeated_passages import without_repeats


def expected(rows, length=100):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (s := data[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_rows(seed):
    """Invented texts that share passages of just under to far over 100 bytes, with runs of one character."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ñü\n") for _ in range(rng.randrange(1, 9)))
    text = lambda n: "".join(word() for _ in range(n))
    passages = [text(n) for n in (12, 18, 20, 21, 22, 25, 30, 40, 80, 200)] + ["a" * 150, "ab" * 90, "a" * 99, "é" * 50, "é" * 51]
    texts = [None, "", "short", "a" * 1000]
    for _ in range(120):
        parts = [text(rng.randrange(40)) if rng.random() < 0.6 else rng.choice(passages)[rng.randrange(4) :] for _ in range(rng.randrange(6))]
        texts.append("".join(parts))
    texts += rng.choices(texts, k=15)
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, batch", [(1, 10000), (2, 5), (3, 1)])
def test_equals_a_scan_of_all_strings(documents, small_batches, seed, batch):
    rows = made_up_rows(seed)
    small_batches(batch)
    got = without_repeats(documents(rows)).drop("kept_text").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(rows)


def test_repeated_rows_null_ids_and_no_rows(documents):
    text = "".join(f"{i} and " for i in range(40))
    got = {(r.doc_id, r.n_removed) for r in without_repeats(documents([(3, text), (3, text), (None, text)])).collect()}
    assert got == {(3, len(text)), (None, 0)}
    assert without_repeats(documents([])).collect() == []


def test_cut_characters_leave_the_text(documents):
    rows = [(1, "x" + "é" * 60), (2, "é" * 50 + "z")]
    kept = {r.doc_id: r.kept_text for r in without_repeats(documents(rows)).collect()}
    assert kept[2] == "z"
