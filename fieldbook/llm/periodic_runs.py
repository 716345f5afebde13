"""Find stretches in which a document repeats itself over and over, and cut them to their first round.

Periods are sought by octave: for those from P to 2P - 1 a document is covered with overlapping tiles of six
times P words, one for each multiple of P, its boundary.  A tile is solved on its own: where the words from the
boundary on stand again one period later, the tile holds a stretch with that period, and comparing the tile
with itself from the boundary forwards and backwards (the values of its Z-functions there) gives how far it
goes within the tile.  Stretches of one document and period that overlap by a period belong together; they are
joined within a band of tiles at once and beyond it by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.frames import map_texts, written
from fieldbook.llm.words import hashed_words, mix, slices

LEAST_WORDS, LEAST_ROUNDS = 6, 4
BAND = 1 << 12
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1 << 16)
def _parts(period: int) -> tuple[int, ...]:
    """The longest proper divisors of a period; a stretch with a shorter period that divides it has one of them."""
    primes = [d for d in range(2, int(period**0.5) + 1) if period % d == 0 and all(d % e for e in range(2, int(d**0.5) + 1))]
    rest = period
    for d in primes:
        while rest % d == 0:
            rest //= d
    return tuple(period // d for d in [*primes, *([rest] if rest > 1 else [])])


def _boundary_z(words: np.ndarray, boundary: int, period: int, start: int, stop: int) -> tuple[int, int]:
    """The stretch with this period around a boundary, as far as the tile ``start:stop`` goes."""
    same = words[start : stop - period] == words[start + period : stop]
    after, before = same[boundary - start :], same[: boundary - start][::-1]
    forwards = len(after) if after.all() else int(after.argmin())
    backwards = len(before) if before.all() else int(before.argmin())
    return boundary - backwards, boundary + period + forwards


def tile_fragments(words: np.ndarray, longest: int, band: int = BAND) -> Iterator[tuple[int, int, int]]:
    """``(period, start, stop)`` of the stretches found in each tile, for periods of up to a quarter of ``longest`` words.

    Together they cover every stretch of at least four rounds, neighbours overlapping by a period or more.
    """
    octave, prints = 1, words  # prints[i] stands for the words i to i + octave
    while LEAST_ROUNDS * octave <= longest and len(prints) > octave:
        prints = mix(prints[:-octave] * _STEP + prints[octave:])
        blocks = np.zeros(-(-len(prints) // octave) * octave, np.uint64)
        blocks[: len(prints)] = prints
        blocks = blocks.reshape(-1, octave)
        again = blocks[1:] == blocks[:-1, :1]  # whether the words from a boundary on stand again octave, octave + 1 ... later
        # Two periods of one octave at one boundary are both multiples of a shorter one, which has its own octave.
        joined: dict[tuple[int, int], list[int]] = {}
        for tile in np.flatnonzero(again.sum(axis=1) == 1).tolist():
            boundary, period = tile * octave, octave + int(again[tile].argmax())
            round_ = words[boundary : boundary + period]
            if any(np.array_equal(round_[part:], round_[:-part]) for part in _parts(period)):
                continue
            start, stop = _boundary_z(words, boundary, period, max(0, boundary - octave), min(len(words), boundary + 5 * octave))
            known = joined.get((period, tile // band))
            if known and start + period <= known[1]:
                known[1] = max(known[1], stop)
                continue
            if known:
                yield period, *known
            joined[period, tile // band] = [start, stop]
        for (period, _), (start, stop) in joined.items():
            yield period, start, stop
        octave *= 2


def _found(docs: DataFrame, band: int) -> DataFrame:
    """``row, doc_id, text, fragments``: the words of each document joined by a space, and the stretches of its tiles."""

    def make(ids, texts: list[bytes], rows) -> Iterator[dict]:
        for a, b in slices(texts):
            words, begins = hashed_words(texts[a:b], lower=False)
            count = b - a
            # A mark of its own before each text and at the end keeps stretches from running over texts.
            marks = mix(np.arange(1, count + 2, dtype=np.uint64) * _STEP)
            marked, begins = np.insert(words, begins, marks), begins + np.arange(count + 1)
            fragments: list[list[dict]] = [[] for _ in range(count)]
            for period, start, stop in tile_fragments(marked, int(np.diff(begins).max()) - 1, band):
                text = int(np.searchsorted(begins, start, "right")) - 1
                fragments[text].append({"period": period, "start": start - int(begins[text]) - 1, "stop": stop - int(begins[text]) - 1})
            yield {"row": rows[a:b], "doc_id": ids[a:b], "text": [b" ".join(t.split()) for t in texts[a:b]], "fragments": fragments}

    return map_texts(docs, make, "row long, doc_id long, text binary, fragments array<struct<period: long, start: long, stop: long>>", numbered=True)


def _stitched(fragments: DataFrame) -> DataFrame:
    """``row, runs`` from ``row, period, start, stop``: stretches that overlap by a period joined, the long ones kept."""
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("start") + F.col("period") > reached)
    runs = (
        fragments.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order))
        .groupBy("row", "period", "number").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
        .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_ROUNDS * F.col("period")))
    )
    listed = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("row").agg(F.transform(listed, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


_RUNS = "array<struct<start: long, length: long, period: long>>"


def _first_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words of each run that follow its first round."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = text.split(b" ")
            keep = np.ones(len(words), bool)
            for run in runs or ():
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(b" ".join(w for w, kept in zip(words, keep.tolist()) if kept))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def collapse_runs(docs: DataFrame, band: int = BAND) -> DataFrame:
    """Find the periodic runs of ``docs(doc_id, text)`` and keep only the first round of each.

    Returns ``doc_id, runs, text`` for every row.  Words are runs of characters other than ASCII white space,
    numbered from 0 and told apart by case.  A run ``start, length, period`` is a stretch of at least six words
    and four rounds of its smallest period that no neighbouring word prolongs; runs are sorted by start, then
    period, and may overlap.  ``text`` is the words that no run holds after its first round, joined by one space.
    A null text counts as empty and gives no runs and an empty text.  Repeated rows give a row each; no
    documents give no rows; other columns are ignored.
    """
    found = written(_found(docs, band), "tiles")
    repeated = found.where(F.size("fragments") > 0)
    runs = _stitched(repeated.select("row", F.inline("fragments")))
    cut = repeated.select("row", "doc_id", "text").join(runs, "row", "left").select("doc_id", "runs", "text")
    cut = cut.mapInArrow(_first_rounds, f"doc_id long, runs {_RUNS}, text binary")
    plain = found.where(F.size("fragments") == 0).select("doc_id", F.lit(None).cast(_RUNS).alias("runs"), "text")
    return plain.unionByName(cut).select("doc_id", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"), F.col("text").cast("string").alias("text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document that sums up its runs: their number, the greatest one, and digests of all runs and of the text left.

    ``start, length, period, exponent_milli`` (thousandths of a round) are those of the run with the most words,
    the first and then the one with the smallest period among equals; null if there is none.
    """
    rows = collapse_runs(docs)
    greatest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("greatest")["length"], -F.col("greatest")["col3"]
    return rows.withColumn("greatest", greatest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("greatest")["col2"]).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * greatest.length div -greatest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
