"""The similarity join against all pairs compared one by one."""

import random
import re

import numpy as np
import pytest

from fieldbook.llm.similar_sets import BLOCK_SETS, possibly_linked, profile, similar_documents


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((d, len(sets[i]), min(rows[k][0] for k in range(len(rows)) if group[k] == group[i])) for i, (d, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows(seed):
    """Invented texts: chains of ever further copies of short and long ones, and a passage all share."""
    rng = random.Random(seed)
    texts = ["", None, "  \n ", "one", "One", "a b c d", "a b c d", "É é x y z q", "é é x y z q"]
    passage = " ".join(f"p{i}" for i in range(40))
    for length in [6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 18, 20, 24, 30, 50, 120, 300]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(5):
            texts.append(" ".join(base))
            texts.append(" ".join([*base, f"w{rng.randrange(10**6)}"]))
            base = edited(rng, base, max(1, length // 60)).split() if rng.random() < 0.7 else base[1:]
        texts.append(" ".join(base) + "\n" + passage)
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, batch", [(1, 10000), (2, 3)])
def test_equals_all_pairs(documents, small_batches, seed, batch):
    rows = made_up_rows(seed)
    small_batches(batch)
    assert sorted(map(tuple, similar_documents(documents(rows)).collect())) == expected(rows)


def test_a_group_larger_than_a_block(documents):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(rng, base, rng.randrange(4))) for i in range(2 * BLOCK_SETS + 40)]
    assert sorted(map(tuple, similar_documents(documents(rows)).collect())) == expected(rows)


def test_no_rows_and_null_ids(documents):
    assert similar_documents(documents([])).collect() == []
    got = similar_documents(documents([(None, "a b"), (4, "a b"), (4, "a b"), (None, None)])).collect()
    assert sorted(map(str, map(tuple, got))) == ["(4, 1, 4)", "(4, 1, 4)", "(None, 0, None)", "(None, 1, 4)"]


def test_profiles_rule_out_no_link():
    rng = np.random.default_rng(5)
    sets = []
    for n in (1, 3, 9, 60, 250, 260, 1020, 1030, 5000):  # made-up sets and copies that share about as much as a link needs
        base = rng.integers(0, 1 << 63, n).astype(np.uint64)
        sets.append(np.unique(base))
        for share in (0.02, 0.1, 0.11, 0.12, 0.2):
            other = base.copy()
            other[: round(share * n)] = rng.integers(0, 1 << 63, round(share * n))
            sets += [np.unique(other), np.unique(base[round(share * n) :])]
    sets = [s for s in sets if len(s)]
    root = possibly_linked(np.array([len(s) for s in sets]), [profile(s) for s in sets], 80)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                assert root[i] == root[j]
    assert len(set(root)) >= 9
