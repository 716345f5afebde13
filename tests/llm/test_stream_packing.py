"""One-pass packing: every token in one place, full sequences, bounded windows, documents cut only to fill."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldbook.llm import stream_packing
from fieldbook.llm.stream_packing import Piece, filled_up, pack_online, pack_stream

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check(rows, texts, length):
    whole = Tokenizer.from_file(MODEL)
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    ends, fills, sequences = dict.fromkeys(ids, 0), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : ends[r.doc_id]], "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for s, pieces in sequences.items():
        fills[s] = 0
        for offset, size in sorted(pieces):
            assert offset == fills[s]
            fills[s] += size
    short = sorted(f for f in fills.values() if f != length)
    assert all(f & f - 1 == 0 for f in short) and len(set(short)) == len(short)
    return fills


@pytest.mark.parametrize("merged", [2, 16])
def test_every_token_has_its_place(documents, small_batches, monkeypatch, merged):
    monkeypatch.setattr(stream_packing, "MERGED", merged)
    small_batches(7)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|> 日本 é", "word and " * 900, *(" ".join(rng.choice(["a", "tree", "isn't", "12"]) for _ in range(rng.randrange(90))) for _ in range(400))]
    docs = documents(texts).repartition(5)
    _check(pack_online(docs, MODEL, 64, windows=4).collect(), [*enumerate(texts)], 64)


def test_repeated_rows_null_ids_and_no_rows(documents):
    rows = pack_online(documents([(5, "again"), (5, "again"), (None, "no id")]), MODEL, 8).collect()
    assert sum(r.length for r in rows) == sum(len(Tokenizer.from_file(MODEL).encode(t).ids) + 1 for t in ("again", "again", "no id"))
    assert pack_online(documents([]), MODEL).collect() == []


def test_a_document_goes_whole_into_the_fullest_window_with_room():
    piece = lambda i, n: Piece(i, 0, n, bytes(4 * n))
    windows = list(pack_stream([piece(0, 6), piece(1, 7), piece(2, 3)], 10, 2))
    assert [(done, [p.doc_id for p in w]) for done, w in windows] == [(True, [1, 2]), (False, [0])]
    # Neither window has room for five: the fuller one takes as much as fills it.
    windows = list(pack_stream([piece(0, 6), piece(1, 8), piece(2, 5)], 10, 2))
    assert [(done, [(p.doc_id, p.start, len(p.ids) // 4) for p in w]) for done, w in windows] == [(True, [(1, 0, 8), (2, 0, 2)]), (False, [(0, 0, 6), (2, 2, 3)])]


def test_open_windows_stay_few():
    rng = random.Random(1)
    pieces = [Piece(i, 0, n, bytes(4 * n)) for i in range(2000) for n in [rng.randrange(1, 300)]]
    windows = list(pack_stream(pieces, 100, 8))
    assert sum(not done for done, _ in windows) <= 8
    assert all(sum(len(p.ids) for p in w) == 400 for done, w in windows if done)


def test_the_rest_needs_no_padding():
    sizes = [sum(len(p.ids) // 4 for p in s) for s in filled_up([Piece(0, 0, 250, bytes(1000)), Piece(1, 0, 13, bytes(52))], 100)]
    assert sizes == [100, 100, 32, 16, 8, 4, 2, 1]
