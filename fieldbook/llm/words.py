"""Words and shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``; A-Z count as a-z unless asked.
Words and shingles are known by 64-bit hashes that depend on their text alone, so every task
gives the same word the same number.  Texts are taken in slices of a few megabytes, which
bounds the memory a task needs whatever its batches hold; only a single text may exceed a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below size; kept and grown between calls."""
    table = _powers[base]
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list into index ranges of about ``limit`` bytes, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of bytes; equal stretches have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table(_INVERSE, len(data))[starts])


def hashed_words(texts: list[bytes], lower: bool = True, endings: bool = False) -> tuple[np.ndarray, ...]:
    """The hash of every word in order, and where each text's words begin (one entry more than texts).

    ``endings`` adds each word's last three bytes as a number.
    """
    joined = b"\n" + b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    words = span_hashes(data, starts, ends)
    begins = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    if not endings:
        return words, begins
    last = np.zeros(len(starts), np.uint64)
    for i in (1, 2, 3):
        last = last * np.uint64(256) + np.where(ends - i >= starts, data[ends - i], 0).astype(np.uint64)
    return words, begins, last


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Hashes of each run of ``width`` words; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : i + len(total)]
    return mix(total + np.uint64(width))
