"""Find benchmark items in documents, also where a share of their characters was edited.

Texts are compared in a normal form: A-Z as a-z, words apart by one space.  An item with k edits allowed
is cut into k + 1 pieces.  One edit changes one piece at most, so every part of a document that is near
enough to the item holds a piece unchanged, and looking up the pieces at every place of every document misses none.

One edit also changes five runs of five characters at most.  Places around which too few of the item's
runs stand are left out, and for the others the exact edit distance between the item and the best matching
part of the document decides.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import words as W
from fieldbook.llm.frames import map_texts, read

EDITS = 0.1
RUN = 5
ITEMS_AT_ONCE = 20_000
READ_AT_ONCE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def normal_form(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def codes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first one lowest; what lies beyond the data reads as 0."""
    out = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for n in (1, 2, 4):
        out = out[:-n] | out[n:] << np.uint64(8 * n)
    return out


def first_bytes(code: np.ndarray, width: int) -> np.ndarray:
    return code & np.uint64((1 << 8 * width) - 1)


class Marks:
    """A set of numbers that may also hold others, but lacks none of its own."""

    def __init__(self, numbers: np.ndarray):
        bits = max(16, (8 * len(numbers)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.marked = np.zeros(1 << bits, bool)
        self.marked[numbers * _ODD >> self.shift] = True

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        return self.marked[numbers * _ODD >> self.shift]


class Pieces:
    """The pieces of all items by their length, up to eight bytes of each, and the runs of each item."""

    def __init__(self, items: list[bytes], edits: float):
        self.length = np.array([len(t) for t in items], np.int64)
        self.slack = (edits * self.length).astype(np.int64)
        self.salt = W.mix(np.arange(1, len(items) + 1, dtype=np.uint64))
        runs, by_width = [np.zeros(0, np.uint64)], {}
        for number, (text, slack) in enumerate(zip(items, self.slack.tolist())):
            code = codes(np.frombuffer(text, np.uint8))
            width, at = min(8, len(text) // (slack + 1)), np.arange(slack + 1) * len(text) // (slack + 1)
            by_width.setdefault(width, []).append(np.stack([first_bytes(code[at], width), np.full(len(at), number, np.uint64), at.astype(np.uint64)]))
            runs.append(first_bytes(code[: max(0, len(text) - RUN + 1)], RUN) ^ self.salt[number])
        self.runs = Marks(np.concatenate(runs))
        self.tables = []
        for width, parts in by_width.items():
            code, number, at = np.concatenate(parts, axis=1)
            order = np.argsort(code, kind="stable")
            self.tables.append((width, Marks(code), code[order], number[order].astype(np.int64), at[order].astype(np.int64)))

    def near(self, data: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
        """Every part of the data that may hold an item: text, item, and where in the data the part begins and ends.

        ``begins`` tells where each text begins, and where one more would.
        """
        code, found = codes(data), [np.zeros((3, 0), np.int64)]
        for width, marks, known, numbers, offsets in self.tables:
            here = first_bytes(code, width)
            at = np.flatnonzero(marks.holds(here))
            low, high = (np.searchsorted(known, here[at], side) for side in ("left", "right"))
            times = high - low
            row, at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()), np.repeat(at, times)
            found.append(np.stack([np.searchsorted(begins, at, "right") - 1, numbers[row], at - offsets[row]]))
        found = np.concatenate(found, axis=1)
        found = found[:, np.lexsort(found[::-1])]
        text, number, start = found[:, np.any(np.diff(found, axis=1, prepend=-1 - found[:, :1]), axis=0)]
        slack, length = self.slack[number], self.length[number]
        begin, end = np.maximum(start - slack, begins[text]), np.minimum(start + length + slack, begins[text + 1] - 1)
        wanted, run, keep = length - RUN + 1 - RUN * slack, first_bytes(code, RUN), np.zeros(len(text), bool)
        for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(np.cumsum(end - begin) // READ_AT_ONCE)) + 1):
            if len(part):
                size = (end - begin)[part]
                ends = np.cumsum(size)
                place = np.arange(ends[-1]) + np.repeat(begin[part] - ends + size, size)
                same = self.runs.holds(run[place] ^ np.repeat(self.salt[number[part]], size))
                keep[part] = np.add.reduceat(same, ends - size, dtype=np.int64) >= wanted[part]
        text, number, begin, end = (x[keep] for x in (text, number, begin, end))
        # Parts that overlap are read as one.
        new = np.append(True, (np.diff(text) != 0) | (np.diff(number) != 0) | (begin[1:] > end[:-1]))[: len(text)]
        return [text[new], number[new], begin[new], end[np.append(new[1:], True)[: len(text)]]]


def edits_within(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between the item and any part of the text, and where the first such part ends."""
    m = len(item)
    full, high = (1 << m) - 1, 1 << (m - 1)
    at: dict[int, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    plus, minus, score, best = full, 0, m, (m, 0)
    for end, c in enumerate(text, 1):
        equal = at.get(c, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, less = minus | ~(across | plus), plus & across
        score += bool(up & high) - bool(less & high)
        up, less = up << 1 & full, less << 1 & full
        plus, minus = (less | ~(down | up)) & full, up & down
        if score < best[0]:
            best = score, end
    return best


def as_words(item: bytes) -> re.Pattern:
    """Finds the item where neither of its ends lies inside a word of a script that sets words apart."""
    letter = rb"[0-9a-z]|[\xc3-\xdf][\x80-\xbf]"
    before = rb"(?<![0-9a-z])(?<![\xc3-\xdf][\x80-\xbf])" if re.match(letter, item) else b""
    after = rb"(?!" + letter + rb")" if re.search(rb"(?:" + letter + rb")\Z", item) else b""
    return re.compile(before + re.escape(item) + after)


def leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``doc_id, item_id, edits, item_length``: items of ``benchmark(item_id, text)`` found in ``docs(doc_id, text)``.

    An item is found if some part of the document is at most ``edits`` (under 1) times its length edits away.
    All such pairs are returned, each with its least number of edits.  An item too short for a single edit is
    found where it stands as words of its own, not inside longer ones.  Null and blank items are in no
    document.  Items are taken in blocks of bounded number, each against all documents.  Repeated rows
    give repeated results; other columns are ignored.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        one = _block(docs, [(r[0], t) for r in part.distinct().collect() if (t := normal_form((r[1] or "").encode()))], edits)
        found = one if found is None else found.unionByName(one)
    return found


def _block(docs: DataFrame, items: list[tuple], edits: float) -> DataFrame:
    items = sorted(items, key=str)
    shared = docs.sparkSession.sparkContext.broadcast((items, Pieces([t for _, t in items], edits)))

    def make(ids: pa.Array, texts: list[bytes]):
        items, pieces = shared.value
        ids, texts = ids.to_pylist(), [normal_form(t) for t in texts]
        out = {c: [] for c in ("doc_id", "item_id", "edits", "item_length")}
        for a, b in W.slices(texts):
            begins = np.cumsum([0] + [len(t) + 1 for t in texts[a:b]])
            best: dict[tuple, int] = {}
            for text, number, begin, end in zip(*(x.tolist() for x in pieces.near(np.frombuffer(b"\n".join(texts[a:b]), np.uint8), begins))):
                item, slack, known = items[number][1], int(pieces.slack[number]), best.get((text, number))
                if known == 0 or known and not slack:
                    continue
                if slack:
                    distance, _ = edits_within(item, texts[a + text][begin - begins[text] : end - begins[text]])
                else:
                    distance = 0 if as_words(item).search(texts[a + text]) else 1
                best[text, number] = distance if known is None else min(distance, known)
            for (text, number), distance in best.items():
                if distance > pieces.slack[number]:
                    continue
                for column, value in zip(out.values(), (ids[a + text], items[number][0], distance, len(items[number][1]))):
                    column.append(value)
        yield out

    return map_texts(docs, make, "doc_id long, item_id long, edits int, item_length int")


def find_benchmark_leaks(spark, root: str) -> DataFrame:
    """The benchmark items under ``root`` that its documents hold."""
    return leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
