"""The base score against its formula; the model is a distribution and beats the base on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

from fieldbook.llm.language_model import language_scores


def made_up_rows(n):
    """Invented texts in two languages without common words; the word before tells the language."""
    rng = random.Random(6)
    tongues = [[f"{a}{b}{end}" for a in "bdgkl" for b in "aeiou" for end in ends] for ends in (("tion", "ing", "ed"), ("eaux", "ille", "ez"))]
    texts = [" ".join(rng.choice(tongues[i % 2]) for _ in range(rng.randrange(5, 60))) for i in range(n)]
    return [*enumerate(texts), (n, None), (n + 1, "  "), (n + 2, "New\tnew NEW É é")]


def test_base_score_and_held_out_gain(documents, small_batches):
    rows = made_up_rows(1500)
    small_batches(100)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    c = Counter(w for i, ws in words.items() if not out[i] for w in ws)
    n, v = sum(c.values()), len(c)
    got = {r.doc_id: r for r in language_scores(documents(rows)).collect()}
    assert set(got) == set(words)
    for i, ws in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(ws), sum(c[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_rows_without_ids_and_no_rows(documents):
    got = language_scores(documents([(None, "a b"), (1, "a b"), (1, "a b")])).collect()
    assert len(got) == 3 and {r.n_tokens for r in got} == {3}
    assert language_scores(documents([])).collect() == []
