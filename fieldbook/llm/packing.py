"""Pack tokenised documents into as few training sequences as possible.

Documents are tokenised where they are read and only their lengths travel.  Pieces that fill a
sequence are done.  All others are dealt into shares of similar size, and each share is packed by
best fit and then by local search: between sequences that are not full, documents move, change
places one for one, or two for one, always so that the sum of squared fills grows.  That empties the
emptiest sequences into the gaps of fuller ones.  What is left underfull in the shares is packed once
more together, so that dealing costs no sequences.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.frames import map_texts, read, written

LENGTH = 2048
SHARE = 20_000
HELD = 300_000
_NARROW = bytes(range(0xE3))  # no character from U+3000 on is written with these bytes alone


def _pattern() -> re.Pattern:
    """The pre-token pattern of byte-level BPE in terms of ``re``: letters, numbers, the rest, white space."""
    other_numbers = "".join(c for c in map(chr, range(0x3000)) if unicodedata.category(c) in ("No", "Nl"))
    space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    letter, number = f"[^\\W\\d_{other_numbers}]", f"[\\d{other_numbers}]"
    rest = f"(?:[^\\w{space}]|_)"
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?{letter}+| ?{number}+| ?{rest}+|[{space}]+(?![^{space}])|[{space}]+")


def _merger(tokenizer):
    """The tokenizer's own vocabulary in a form that encodes single pre-tokens fast; ids stand in order of merging."""
    from tiktoken import Encoding

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if all(c in byte for c in token)}
    return Encoding("pretokens", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


class Ids:
    """Token ids of texts as bytes, four for each id; the ids of frequent pre-tokens are remembered.

    Texts with characters beyond U+2FFF, or with the tokenizer's special strings, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Special tokens are in the vocabulary too, but no pre-token merges into one.
        self.merge = _merger(self.tokenizer).encode_ordinary
        self.pattern, self.known, self.older = _pattern(), {}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def __call__(self, data: bytes) -> bytes:
        text = data.decode("utf-8", "replace")
        if data.translate(None, _NARROW) or any(s in text for s in self.special):
            return self.encode([text])[0]
        parts = self.pattern.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > HELD:
                self.known, self.older = {}, self.known
            missing = set(parts).difference(self.known)
            self.known.update({p: self.older[p] for p in missing if p in self.older})
            new = [p for p in missing if p not in self.known]
            self.known.update((p, np.array(self.merge(p), "<u4").tobytes()) for p in new)
            return b"".join(map(self.known.__getitem__, parts))


def token_pieces(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids and a closing 0, cut where they exceed a sequence."""
    size = 4 * length

    def make(doc_ids, texts: list[bytes], numbers):
        ids = _tokenizer(path)
        out = {c: [] for c in ("row", "doc_id", "piece", "start", "length", "ids_crc32")}
        for row, doc_id, text in zip(numbers.to_pylist(), doc_ids.to_pylist(), texts):
            data = ids(text) + bytes(4)
            cuts = [0, *range(len(data) % size or size, len(data) + 1, size)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                for column, value in zip(out.values(), (row, doc_id, piece, a // 4, (b - a) // 4, zlib.crc32(data[a:b]))):
                    column.append(value)
        yield out

    return map_texts(docs, make, "row long, doc_id long, piece int, start long, length long, ids_crc32 long", numbered=True)


_loaded: dict[str, Ids] = {}


def _tokenizer(path: str) -> Ids:
    """One tokenizer for each Python worker."""
    if path not in _loaded:
        _loaded[path] = Ids(path)
    return _loaded[path]


def best_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Put each item, from the longest, into the fullest bin that has room; bins as lists of item numbers."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            room, target = limit, len(bins)
            bins.append([])
        else:
            room = rooms[at]
            target = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        bins[target].append(item)
        if room := room - size:
            if not by_room.setdefault(room, []):
                insort(rooms, room)
            by_room[room].append(target)
    return bins


def _best_exchange(out: list[tuple[int, tuple]], back: list[tuple[int, tuple]], room: int):
    """The exchange that brings a receiver the most tokens within its room."""
    sizes, best = [s for s, _ in back], None
    for size, items in out:
        at = bisect_left(sizes, size - room)
        if at < len(back) and (gain := size - back[at][0]) > 0 and (best is None or gain > best[0]):
            best = gain, items, back[at][1]
            if gain == room:
                break
    return best


def local_search(bins: list[list[int]], lengths: np.ndarray, limit: int, tries: int = 64) -> list[list[int]]:
    """Empty the emptiest bins into the gaps of fuller ones.

    Every step takes tokens from the emptiest bin to one that is fuller: a document moves, or one is
    exchanged for a shorter one, or two for one.  Each adds to the sum of squared fills, so the search
    ends; a bin from which no step leads to the ``tries`` fullest or emptiest receivers stays as it is.
    """
    size = lengths.tolist()
    done = [b for b in bins if sum(size[i] for i in b) == limit]
    under = sorted(((sum(size[i] for i in b), b) for b in bins if sum(size[i] for i in b) < limit), key=lambda x: -x[0])
    while under:
        fill, giver = under.pop()
        moved = True
        while giver and moved:
            moved = False
            singles = sorted((size[i], (i,)) for i in giver)
            pairs = sorted((size[i] + size[j], (i, j)) for n, i in enumerate(giver[:tries]) for j in giver[:n])
            near = [*range(len(under) - 1, max(-1, len(under) - 1 - tries), -1), *range(min(tries, max(0, len(under) - tries)))]
            for at in near:
                full, taker = under[at]
                room = limit - full
                back = [(0, ()), *sorted((size[i], (i,)) for i in taker)]
                step = _best_exchange(singles, back, room) or _best_exchange(pairs, back, room)
                if step is None:
                    continue
                gain, out, into = step
                giver = [i for i in giver if i not in out] + list(into)
                taker = [i for i in taker if i not in into] + list(out)
                fill -= gain
                under.pop(at)
                if full + gain == limit:
                    done.append(taker)
                else:
                    under.insert(bisect_right(under, -(full + gain), key=lambda x: -x[0]), (full + gain, taker))
                moved = True
                break
        if giver:
            done.append(giver)
    return done


def pack(lengths: np.ndarray, limit: int) -> np.ndarray:
    """The bin of each item."""
    place = np.zeros(len(lengths), np.int64)
    for number, items in enumerate(local_search(best_fit(lengths, limit), lengths, limit)):
        place[items] = number
    return place


def packed(pieces: DataFrame, limit: int = LENGTH, share: int = SHARE) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces ``row, piece, length``, none longer than ``limit``.

    Shares are dealt by hash, so none is much larger than ``share`` pieces.
    """
    short = pieces.where(F.col("length") < limit)
    columns = pieces.columns

    def deal(rows: DataFrame, salt: int, keep: float) -> DataFrame:
        shares = max(1, -(-rows.count() // share))

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["length", "row", "piece"], ignore_index=True)
            place = pack(group["length"].to_numpy(), limit)
            order = np.argsort(place, kind="stable")
            group, place = group.iloc[order], place[order]
            first = np.append(True, place[1:] != place[:-1])
            ends = group["length"].cumsum().to_numpy() - group["length"].to_numpy()
            fill = np.bincount(place, group["length"].to_numpy())
            group["offset"] = ends - ends[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
            group["sequence_id"] = (place * shares + int(group["share"].iloc[0])) * 4 + salt
            group["full"] = fill[place] >= keep * limit
            return group

        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, share int, offset long, sequence_id long, full boolean"
        return rows.withColumn("share", F.pmod(F.xxhash64("row", "piece", F.lit(salt)), F.lit(shares)).cast("int")).groupBy("share").applyInPandas(fit, schema)

    first = written(deal(short, 1, 0.98), "packed")
    second = deal(first.where("not full").select(columns), 2, 0)
    whole = pieces.where(F.col("length") >= limit).select(*columns, F.lit(0).cast("long").alias("offset"), (F.monotonically_increasing_id() * 4).alias("sequence_id"))
    return whole.unionByName(first.where("full").select(*columns, "offset", "sequence_id")).unionByName(second.select(*columns, "offset", "sequence_id"))


def pack_texts(docs: DataFrame, path: str, length: int = LENGTH) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of at most ``length`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: one row for each piece of a
    document, with its place in a sequence.  A document is its ids by the tokenizer file at ``path``
    and a closing id 0; only longer ones are cut, the first piece being the short one.  A null text
    counts as empty.  Repeated rows are packed each; other columns are ignored.
    """
    return packed(written(token_pieces(docs, path, length), "pieces"), length).drop("row")


def pack_documents(spark, root: str, folder: str | None = None) -> DataFrame:
    """Every document under ``root`` in sequences of 2048 tokens, by the 50k byte-level BPE in ``folder`` (default: TOKENIZER_DIR)."""
    return pack_texts(read(spark, root, "documents"), os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
