"""Find and remove passages that occur earlier in the collection, byte by byte, by prefix doubling.

A position's rank at length h is a number that equal strings of h bytes share; the rank at 2h is the
rank of the pair (rank at h here, rank at h bytes further on).  Ranks are hashes of those pairs, so
every task gives a string the same rank and only the comparing needs Spark, which sorts
(rank, position) pairs and drops positions as soon as their rank is unique:

1. At 32 bytes, for a sparse set of positions: of the ranks inside a window of ``length`` bytes the
   smallest marks the window's anchor, at the same place in every equal window.  One window in about
   forty has an anchor of its own, and a window whose anchor's rank is unique occurs once.
2. At the reach of an anchor (all windows that it marks, up to twice ``length``): equal reaches
   repeat in every window, so only the first stays in question.
3. At the full length, for the windows of reaches that agree at their anchor but not throughout:
   the pair of ranks at 64 bytes from the window's start and up to its end.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.llm import words as W
from fieldbook.llm.frames import id_and_text, read, record_batch, written

LENGTH = 100
NO_ID = -(2**63)


def doubled(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks at twice the length, or ranks of ``offset`` bytes more where the two strings overlap."""
    return W.mix(ranks[: len(ranks) - offset] * np.uint64(0xD1342543DE82EF95) + ranks[offset:] + np.uint64(offset))


def window_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ranks at half of, and at, the largest power of two up to ``length``, and that power."""
    ranks, reach = W.mix(data.astype(np.uint64) + np.uint64(1)), 1
    half = ranks
    while 2 * reach <= length:
        half, ranks = ranks, doubled(ranks, reach)
        reach *= 2
    return half, ranks, reach


def anchors(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` ranks, where its smallest stands (the first of equal ones)."""
    low = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def reaches(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """For each anchor of the texts: its rank, the rank of its reach, the text, the first window and their number."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return {c: np.zeros(0, np.int64) for c in ("anchor", "reach", "text", "start", "windows")}
    short, long, size = window_ranks(data, length)
    marked = anchors(short, length - size // 2 + 1)[: len(data) - length + 1]
    begins = np.cumsum([0, *map(len, texts)])
    text = np.repeat(np.arange(len(texts)), np.diff(begins))[: len(marked)]
    inside = np.arange(len(marked)) + length <= begins[text + 1]
    new = np.ones(len(marked), bool)
    new[1:] = (marked[1:] != marked[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new)[1:], len(marked)) - 1
    last = np.minimum(last[np.searchsorted(np.flatnonzero(new), first)], begins[text[first] + 1] - length)
    span = last - first + length - size
    rank = (marked[first] - first).astype(np.uint64) * np.uint64(length) + (last - first).astype(np.uint64)
    for part in range(4):
        rank = W.mix(rank + long[first + span * part // 3])
    return {"anchor": short[marked[first]].view(np.int64), "reach": rank.view(np.int64), "text": text[first],
            "start": first - begins[text[first]], "windows": last - first + 1}


ROWS = "anchor long, reach long, doc_id long, start int, windows int"
FOUND = "doc_id long, start int, windows int, repeated boolean"


def repeats(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """Sort ranked positions and tell which repeat an earlier one throughout, and which may do so in part.

    Rows are ``anchor, reach, doc_id, start, windows``.  A row whose two ranks stood before is
    repeated; the first of two or more reaches of one anchor is in question; the rest occur once.
    Rows are dealt by ``anchor``, or by both ranks where only repeated ones are asked for, and arrive
    as a sorted stream, so a rank of any frequency takes no memory.
    """
    schema = StructType.fromDDL(FOUND)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        fields, names = to_arrow_schema(schema), ("anchor", "reach", "doc_id", "start", "windows")
        anchor_first, reach_first, told = None, None, True  # rows before this batch
        for batch in batches:
            if not batch.num_rows:
                continue
            now = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(len(names))], axis=1)
            rows = now if anchor_first is None else np.concatenate([anchor_first[None], reach_first[None], now])
            old = len(rows) - len(now)
            new_anchor = np.append(True, rows[1:, 0] != rows[:-1, 0])
            new_reach = new_anchor | np.append(True, rows[1:, 1] != rows[:-1, 1])
            place = np.arange(len(rows))
            of_anchor = np.maximum.accumulate(np.where(new_anchor, place, 0))
            of_reach = np.maximum.accumulate(np.where(new_reach, place, 0))
            repeated = ~new_reach & (rows[:, 2:4] != rows[of_reach, 2:4]).any(axis=1)
            repeated[:old] = False
            other = new_reach & ~new_anchor
            other[:old] = False
            asked = np.zeros(len(rows), bool)
            asked[other] = asked[of_anchor[other]] = True
            if old and told:
                asked[0] = False
            told = bool(asked[of_anchor[-1]]) or (bool(old) and of_anchor[-1] == 0 and told)
            anchor_first, reach_first = rows[of_anchor[-1]], rows[of_reach[-1]]
            chosen = repeated | asked
            yield record_batch({"doc_id": rows[chosen, 2], "start": rows[chosen, 3], "windows": rows[chosen, 4], "repeated": repeated[chosen]}, fields)

    return rows.repartition(*dealt_by).sortWithinPartitions("anchor", "reach", "doc_id", "start").mapInArrow(run, schema)


def _known(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))


def _places(found: DataFrame) -> DataFrame:
    """One row per document with the starts and numbers of its windows; bounded by the document's length."""
    return found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, windows``: runs of window starts whose ``length`` bytes also start earlier."""
    texts, schema = _known(docs), StructType.fromDDL(ROWS)

    def sparse(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in W.slices(texts):
                found = reaches(texts[a:b], length)
                yield record_batch(found | {"doc_id": ids[a:b][found["text"]]}, to_arrow_schema(schema))

    def every(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            for doc_id, text, starts, windows in zip(*(c.to_pylist() for c in batch.columns)):
                _, ranks, size = window_ranks(np.frombuffer(text, np.uint8), length)
                starts, windows = np.array(starts), np.array(windows)
                place = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                place = place[place + length <= len(text)]
                yield record_batch({"anchor": ranks[place].view(np.int64), "reach": ranks[place + length - size].view(np.int64), "start": place,
                                    "doc_id": np.full(len(place), doc_id), "windows": np.ones(len(place), np.int32)}, to_arrow_schema(schema))

    found = written(repeats(texts.mapInArrow(sparse, schema), "anchor"), "reaches")
    asked = texts.join(_places(found.where("not repeated")), "doc_id").select("doc_id", "text", "starts", "windows")
    single = repeats(asked.mapInArrow(every, schema), "anchor", "reach")
    return found.where("repeated").unionByName(single.where("repeated")).select("doc_id", "start", "windows")


def kept_parts(text: bytes, starts: list[int], windows: list[int], length: int) -> tuple[list[bytes], int]:
    """What is left of a text between its repeated stretches, and how many stretches there were."""
    change = np.zeros(len(text) + 1, np.int64)
    starts = np.array(starts, np.int64)
    ends = np.minimum(starts + np.array(windows, np.int64) - 1 + length, len(text))
    np.add.at(change, starts[starts < ends], 1)
    np.add.at(change, ends[starts < ends], -1)
    gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    cuts = [0, *edges.tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts[0::2], cuts[1::2])], len(edges) // 2


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document of smaller ``doc_id`` or further ahead in the same one; strings are
    compared in the texts as given, whatever is removed from them, and never run across documents.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` for every row:
    ``kept_text`` leaves out characters that a removal cut in two, ``kept_sha256`` is the hash of all
    remaining bytes.  A null text counts as empty; a null ``doc_id`` comes before all others.  A
    repeated row counts as the same document, so it does not repeat itself; texts that differ must
    have ids that differ.  Other columns are ignored.
    """
    places = _places(repeated_windows(docs, length))
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            out = {f.name: [] for f in schema}
            for doc_id, text, starts, windows in zip(*(c.to_pylist() for c in batch.columns)):
                parts, spans = kept_parts(text, starts, windows, length) if starts else ([text], 0)
                kept = b"".join(parts)
                row = (None if doc_id == NO_ID else doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                       "".join(p.decode("utf-8", "ignore") for p in parts))
                for column, value in zip(out.values(), row):
                    column.append(value)
            yield record_batch(out, to_arrow_schema(schema))

    return _known(docs).join(places, "doc_id", "left").select("doc_id", "text", "starts", "windows").mapInArrow(run, schema)


def remove_repeated_passages(spark, root: str) -> DataFrame:
    """Every document of the collection under ``root`` with what is left once repeated passages go."""
    return without_repeats(read(spark, root, "documents")).drop("kept_text")
