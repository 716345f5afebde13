"""Packing: ids against whole-text encoding, places without gaps or overlaps, and few sequences."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fieldbook.llm.packing import best_fit, local_search, pack_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_has_its_place(documents):
    rng = random.Random(4)
    part = lambda: rng.choice([" ", "  ", "\n", "\t", "\r\n", " the", "The", "tion", "é", "²", "½", "_", "_a", "a_1", "日本", "😀", "<|endoftext|>", "12", " 3", "!!", "'s", "'S", "'re", "\u0000", "\x1c", "\x85", "​", "́", "﻿", "Ⅷ", "."])
    texts = [None, "", *("".join(part() for _ in range(rng.randrange(9, 60))) for _ in range(300)), "word and " * 900, "x y " * 32]
    rows = [*enumerate(texts), (5, "again"), (5, "again"), (None, "no id")]
    got = pack_texts(documents(rows), MODEL, 64).collect()
    whole = Tokenizer.from_file(MODEL)
    expected = []
    for doc_id, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1


def test_local_search_saves_bins_and_keeps_items():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(5, 60, 90)
        poor, fill = [[]], 0
        for i, n in enumerate(lengths):  # in order, a new bin whenever the next item does not fit
            if fill + n > 100:
                poor, fill = [*poor, []], 0
            poor[-1].append(i)
            fill += n
        better = local_search(poor, lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(90)) and max(lengths[b].sum() for b in better) <= 100
        assert len(better) < 0.9 * len(poor)
        assert len(local_search(best_fit(lengths, 100), lengths, 100)) <= -(-lengths.sum() // 100) + 1


def test_no_documents(documents):
    assert pack_texts(documents([]), MODEL).collect() == []
