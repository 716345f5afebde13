"""Mine phrases of two or three words that stand together more often than their parts would by chance.

All counts come from suffix trees cut off below the third word.  A first pass counts how many suffixes begin
with each word and pair.  By these counts the suffixes are dealt into groups that fit a task's memory: a group
takes all suffixes of some first words, and where one word alone begins too many, those of some of its pairs,
or of some of the pairs' third words.  Each group sorts its suffixes, which lays out its trees, and reads the
count of every phrase from the totals of the leaves below it.

Words are known by 64-bit hashes of their text and language; ``0`` stands for no word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.frames import id_and_text, read, written
from fieldbook.llm.words import mix, slices, span_hashes

LEAST, BEST = 10, 2000
GROUP = 1 << 20
HELD_WORDS = 1 << 19
SLOTS = 1 << 14
SALTS = 64
BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
GAP[list(b".,;:!?\n\v\f\r \t")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _suffixes(texts: list[bytes], languages: list[str]) -> tuple:
    """Each word of some texts and the two words after it in its piece; then the number of its text, and a function
    that gives its letters by its place."""
    data = b"\n" + b"\n".join(texts).lower() + b"\n"
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(GAP[codes])) + 1
    starts, ends = edges[0::2], edges[1::2]
    text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), starts, "right") - 1
    seeds = {name: np.frombuffer(hashlib.blake2b(name.encode(), digest_size=8).digest(), np.uint64)[0] for name in set(languages)}
    first = mix(span_hashes(codes, starts, ends) + np.array([seeds[name] for name in languages], np.uint64)[text])
    piece = np.cumsum(BREAK[codes])[starts]
    second, third = np.zeros_like(first), np.zeros_like(first)
    second[:-1] = np.where(piece[1:] == piece[:-1], first[1:], 0)
    third[:-2] = np.where(piece[2:] == piece[:-2], first[2:], 0)
    return first, second, third, text, lambda i: data[starts[i] : ends[i]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The languages and suffixes of a few texts at a time."""
    for batch in batches:
        texts, languages = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for a, b in slices(texts):
            yield languages[a:b], *_suffixes(texts[a:b], languages[a:b])


def _slot(prefix: np.ndarray) -> np.ndarray:
    return (prefix % np.uint64(SLOTS)).astype(np.int64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, lang, word, count`` of words; then, without a word, the number of suffixes whose first pair falls into each slot."""
    types = pa.schema({"id": pa.int64(), "lang": pa.string(), "word": pa.binary(), "count": pa.int64()})
    pairs, known = np.zeros(SLOTS, np.int64), {}

    def rows() -> pa.RecordBatch:
        ids = np.fromiter(known, np.uint64, len(known)).view(np.int64)
        return pa.record_batch([pa.array(c, t) for c, t in zip((ids, *zip(*known.values())), types.types)], schema=types)

    for languages, first, second, _, text, letters in _slices(batches):
        pairs += np.bincount(_slot(_pair(first, second)), minlength=SLOTS)
        for word, at, count in zip(*(x.tolist() for x in np.unique(first, return_index=True, return_counts=True))):
            if word in known:
                known[word][2] += count
            else:
                known[word] = [languages[text[at]], letters(at), count]
        if len(known) > HELD_WORDS // 2:
            yield rows()
            known.clear()
    if known:
        yield rows()
    yield pa.record_batch([pa.array(range(SLOTS), pa.int64()), pa.nulls(SLOTS, pa.string()), pa.nulls(SLOTS, pa.binary()), pa.array(pairs)], schema=types)


def _leaves(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct suffixes in rough order, so that they compress well, with their counts; a few may stand there twice."""
    high = lambda x, bits: x >> np.uint64(64 - bits)
    order = np.argsort(high(first, 24) << np.uint64(40) | high(second, 20) << np.uint64(20) | high(third, 20))
    first, second, third = first[order], second[order], third[order]
    at = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])])
    return first[at], second[at], third[at], np.diff(np.r_[at, len(first)]).astype(np.uint32)


def _dealt(texts: DataFrame, singles: np.ndarray, pairs: np.ndarray, size: int) -> DataFrame:
    """Packed leaves of the suffix trees by group; ``group % 3`` tells how many words beyond the first chose the group."""
    groups = np.uint64(max(1, -(-int(singles.sum()) // size)))

    def rows(held: list[tuple]) -> pa.RecordBatch:
        first, second, third, counts = _leaves(*map(np.concatenate, zip(*held)))
        pair = _pair(first, second)
        more = (singles[_slot(first)] > size).astype(np.int64)
        more += (more > 0) & (pairs[_slot(pair)] > size)
        prefix = np.choose(more, [first, pair, _pair(pair, third)])
        group = (mix(prefix + _STEP) % groups).astype(np.int64) * 3 + more
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        packed = [[x.tobytes() for x in np.split(column[order], cuts)] for column in (first, second, third, counts)]
        return pa.record_batch([pa.array(group[order][np.r_[0, cuts]]), *(pa.array(p, pa.binary()) for p in packed)], names=["group", "first", "second", "third", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for _, *suffixes, _, _ in _slices(batches):
            if len(suffixes[0]):
                held.append(suffixes)
                words += len(suffixes[0])
            if words > HELD_WORDS:
                yield rows(held)
                held, words = [], 0
        if held:
            yield rows(held)

    return texts.mapInArrow(run, "group long, first binary, second binary, third binary, counts binary")


def _phrase_counts(leaves: DataFrame, least: int) -> DataFrame:
    """``first, second, third, count`` of all words, pairs and triples that occur at least so often."""

    def trees(key: tuple, table: pa.Table) -> pa.Table:
        whole = key[0].as_py() % 3 + 1  # phrases of so many words or more lie in this group alone
        words = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("first", "second", "third")]
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32).astype(np.int64)
        order = np.lexsort(words[::-1])
        words, counts = [w[order] for w in words], counts[order]
        begins, nodes = np.zeros(len(counts), bool), []
        begins[0] = True
        for depth, word in enumerate(words, 1):
            begins[1:] |= word[1:] != word[:-1]
            at = np.flatnonzero(begins)
            totals = np.add.reduceat(counts, at)
            kept = (word[at] != 0) & ((totals >= least) | (depth < whole))
            nodes.append([*(w[at[kept]] * np.uint64(i < depth) for i, w in enumerate(words)), totals[kept]])
        return pa.table([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*nodes)], names=["first", "second", "third", "count"])

    nodes = leaves.groupBy("group").applyInArrow(trees, "first long, second long, third long, count long")
    return nodes.groupBy("first", "second", "third").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _scored(phrases: DataFrame) -> DataFrame:
    """``first, second, third, a, l, r, score`` of each phrase of two or three words, by its weakest cut."""
    part = lambda *words: F.struct(*((words[i] if i < len(words) else F.lit(0)).cast("long").alias(n) for i, n in enumerate(("first", "second", "third"))))
    first, second, third = F.col("first"), F.col("second"), F.col("third")
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = F.when(third == 0, F.array(cut(1, part(first), part(second)))).otherwise(
        F.array(cut(1, part(first), part(second, third)), cut(2, part(first, second), part(third))))
    known = phrases.select(F.struct("first", "second", "third").alias("phrase"), "count")
    rows = phrases.where("second != 0").select("first", "second", "third", F.col("count").alias("a"), F.inline(cuts))
    rows = rows.join(known.select(F.col("phrase").alias("left"), F.col("count").alias("l")), "left")
    rows = rows.join(known.select(F.col("phrase").alias("right"), F.col("count").alias("r")), "right")
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    rows = rows.withColumns({"above": F.lit(Decimal(1_000_000)) * exact("a") * exact("a"), "below": exact("l") * exact("r")})
    rows = rows.withColumn("score", F.expr("above div below"))
    best = rows.groupBy("first", "second", "third", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("first", "second", "third", "a", "cut.l", "cut.r", "cut.score")


def _not_inside(phrases: DataFrame) -> DataFrame:
    """Leave out pairs of which half the occurrences or more lie in one triple."""
    ends = F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))
    longer = phrases.where("third != 0").select("a", F.inline(ends)).groupBy("first", "second").agg(F.max("a").alias("longer")).withColumn("third", F.lit(0).cast("long"))
    return phrases.join(longer, ["first", "second", "third"], "left").where("longer is null or 100 * longer < 50 * a").drop("longer")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, group: int = GROUP) -> DataFrame:
    """The ``best`` collocations of each language in ``docs(doc_id, text, lang)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Texts, with A-Z as a-z, are cut into pieces at ``. , ; : ! ?``
    and line ends, and pieces into words at spaces and tabs.  ``a`` counts the occurrences of the phrase within pieces,
    overlaps included, ``l`` and ``r`` those of its two parts, and ``n`` all words of the language.  ``score`` is a
    million times ``a * a / (l * r)``, rounded down, at the cut where it is lowest.  Phrases occur at least ``least``
    times; pairs that mostly occur within one phrase of three words are left out.  Ranks go by score, then ``a``, then
    the phrase's bytes.  ``group`` is how many suffixes a task sorts at once.

    A null text counts as empty, a null language as ``und``.  Repeated rows count each; without phrases there are no
    rows; other columns are ignored.
    """
    texts = id_and_text(docs, F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = written(texts.mapInArrow(_counted, "id long, lang string, word binary, count long"), "words")
    sizes = np.zeros((2, SLOTS), np.int64)
    for r in counted.groupBy(F.col("word").isNull().cast("int").alias("kind"), F.pmod("id", F.lit(SLOTS)).alias("slot")).agg(F.sum("count").alias("size")).collect():
        sizes[r.kind, r.slot] = r.size
    words = counted.where("word is not null")
    phrases = written(_phrase_counts(_dealt(texts, *sizes, group), least), "phrases")
    kept = _not_inside(_scored(phrases))
    spelled = words.groupBy("id").agg(F.any_value("lang").alias("lang"), F.any_value("word").cast("string").alias("word"), F.sum("count").alias("f")).where(F.col("f") >= least)
    for column in ("first", "second", "third"):
        names = {"id": column, "word": f"{column}_word"} | ({"lang": "lang"} if column == "first" else {})
        kept = kept.join(spelled.select(*(F.col(a).alias(b) for a, b in names.items())), column, "left")
    kept = kept.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    # The best of a share of a language first, so that no task sorts all its phrases.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    top = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return top.join(words.groupBy("lang").agg(F.sum("count").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark, root: str) -> DataFrame:
    """The 2000 best collocations of each language in all documents under ``root``."""
    return collocations(read(spark, root, "documents"))
