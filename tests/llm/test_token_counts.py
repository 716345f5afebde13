"""Counts by pre-token against the tokenizer on whole texts."""

import os
import random

from sentencepiece import SentencePieceProcessor

from fieldbook.llm.token_counts import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_encoding_whole_texts(documents, small_batches):
    rng = random.Random(3)
    part = lambda: rng.choice([" ", "  ", "     ", "\n", "\n\n", "\t", "▁", " ", "the", "The", "tion", "é", "日本", "😀", "<s>", "</s>", "<0x0A>", "1", "!!", "\u0000", "a", "ing", ".", "\r\n"])
    texts = [None, "", " ", "\n", "word " * 3000, *("".join(part() for _ in range(rng.randrange(60))) for _ in range(400))]
    small_batches(50)
    rows = list(enumerate(texts)) + [(None, "a b"), (3, "\n"), (3, "\n")]
    whole = SentencePieceProcessor(model_file=MODEL)
    expected = [(i, len((t or "").encode()), n := len(whole.encode(t or "")), n > 100) for i, t in rows]
    got = [tuple(r) for r in token_counts(documents(rows), MODEL, limit=100).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert token_counts(documents([]), MODEL).collect() == []
