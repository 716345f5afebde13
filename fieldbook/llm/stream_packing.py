"""Pack tokenised documents into training sequences in one pass, with bounded memory.

Each task keeps a fixed number of windows open.  A document goes whole into the fullest window that has
room for it.  If none has, the fullest window takes the document's head, which fills it, and is done; the
rest of the document goes on in the same way.  So every finished sequence is full.  What is still open when
a task ends is dealt to ever fewer tasks, which pack it by the same rule.  The last of them fills up what it
can and cuts the rest into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fieldbook.llm.frames import id_and_text, read, record_batch, written
from fieldbook.llm.packing import Ids

LENGTH = 2048
WINDOWS = 64
MERGED = 16  # a task of the next round gets the tokens of so many tasks' open windows; two at least, or nothing shrinks
END = (1).to_bytes(4, "little")
ROWS = 20_000


class Piece(NamedTuple):
    """Tokens of one document, four bytes each, from its token number ``start`` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * tokens]), self._replace(start=self.start + tokens, ids=self.ids[4 * tokens :])


def pack_stream(pieces: Iterable[Piece], length: int, windows: int) -> Iterator[tuple[bool, list[Piece]]]:
    """Yield ``(done, pieces)`` for each window: the full ones as they fill, and at the end those still open."""
    rooms: list[tuple[int, int]] = []  # of the open windows, the fullest first
    held: dict[int, list[Piece]] = {}
    opened = 0
    for piece in pieces:
        while piece.ids:
            size = len(piece.ids) // 4
            fits = bisect_left(rooms, (size,))
            if fits == len(rooms) < windows:
                room, window, opened = length, opened, opened + 1
                held[window] = []
            else:
                room, window = rooms.pop(fits % len(rooms))
            head, piece = piece.cut(min(size, room))
            held[window].append(head)
            if size < room:
                insort(rooms, (room - size, window))
            else:
                yield True, held.pop(window)
    for rest in held.values():
        yield False, rest


def filled_up(pieces: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Cut pieces into full sequences and, at the end, sequences whose lengths are powers of two."""
    left = deque(pieces)
    total = sum(len(p.ids) // 4 for p in left)
    powers = [1 << i for i in reversed(range(length.bit_length())) if total % length >> i & 1]
    for size in [length] * (total // length) + powers:
        sequence = []
        while size:
            head, rest = left.popleft().cut(size)
            size -= len(head.ids) // 4
            sequence.append(head)
            if rest.ids:
                left.appendleft(rest)
        yield sequence


_SCHEMA = StructType([StructField(name, LongType()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
_SCHEMA = _SCHEMA.add("ids", BinaryType())


def _rows(windows: Iterable[tuple[bool, list[Piece]]], round_: int) -> Iterator[pa.RecordBatch]:
    """The pieces of windows as rows; those of open windows have no sequence but keep their ids."""
    from pyspark.sql.pandas.types import to_arrow_schema

    fields, columns = to_arrow_schema(_SCHEMA), {name: [] for name in _SCHEMA.names}
    task = TaskContext.get().partitionId()
    for number, (done, pieces) in enumerate(windows):
        offset = 0
        for p in pieces:
            size = len(p.ids) // 4
            place = ((task << 32 | number) << 4 | round_, offset, None) if done else (None, None, p.ids)
            for column, value in zip(columns.values(), (p.doc_id, p.start, size, zlib.crc32(p.ids), p.doc_tokens, *place)):
                column.append(value)
            offset += size
        if len(columns["doc_id"]) >= ROWS:
            yield record_batch(columns, fields)
            columns = {name: [] for name in _SCHEMA.names}
    yield record_batch(columns, fields)


def pack_online(docs: DataFrame, path: str, length: int = LENGTH, windows: int = WINDOWS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of at most ``length`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: one row for each piece of a
    document, with its place in a sequence.  A document is its ids by the tokenizer file at ``path`` and a
    closing id 1; ``doc_tokens`` counts them all.  All sequences are full but a few at the very end, whose
    lengths are powers of two.  A null text counts as empty.  Repeated rows are packed each; no documents
    give no rows; other columns are ignored.
    """

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        ids = Ids(path)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = ids(text.as_py()) + END
                yield Piece(doc_id, 0, len(data) // 4, data)

    def left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            yield from map(Piece, *(batch.column(c).to_pylist() for c in Piece._fields))

    done = [written(id_and_text(docs).mapInArrow(lambda b: _rows(pack_stream(tokenised(b), length, windows), 0), _SCHEMA), "packed")]
    while True:
        open_ = done[-1].where("sequence_id is null").select(*Piece._fields, "length")
        tokens = open_.agg(F.sum("length")).first()[0] or 0
        tasks = -(-tokens // (MERGED * windows * length))
        if not tasks:
            break
        round_ = len(done)
        if tasks == 1:
            pack = lambda b: _rows(((True, s) for s in _finished(pack_stream(left_over(b), length, windows), length)), round_)
        else:
            pack = lambda b: _rows(pack_stream(left_over(b), length, windows), round_)
        dealt = open_.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "start")
        done.append(written(dealt.mapInArrow(pack, _SCHEMA), "packed"))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    return rows.where("sequence_id is not null").drop("ids")


def _finished(windows: Iterable[tuple[bool, list[Piece]]], length: int) -> Iterator[list[Piece]]:
    """All windows of a stream, with those left open at its end filled up from each other."""
    rest: list[Piece] = []
    for done, pieces in windows:
        if done:
            yield pieces
        else:
            rest += pieces
    yield from filled_up(rest, length)


def pack_documents_online(spark, root: str, folder: str | None = None) -> DataFrame:
    """Every document under ``root`` in sequences of 2048 tokens, by the 50k byte-level BPE in ``folder`` (default: TOKENIZER_DIR)."""
    return pack_online(read(spark, root, "documents"), os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
