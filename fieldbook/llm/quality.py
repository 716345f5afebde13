"""Quality rules whose cutoffs are proven on labelled documents.

Every document gets a few signals.  A rule rejects documents whose signal lies beyond its cutoff, and
cutoffs are only used where labelled documents prove them: with a stated confidence, the rules
together reject at most a stated share of the good documents of each stratum.  The proof is the exact
upper bound of a binomial share.  Going from the mildest cutoffs to sharper ones and stopping at the
first that fail needs no correction for the number of levels; the error is split over the strata
(Bonferroni), so that the promise holds for all of them at once.

Flagged words and candidate cutoffs are learned from one half of the labelled documents and proven on
the other half.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import words as W
from fieldbook.llm.frames import map_texts, read, written

FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
LEARN_FROM = 20_000
FLAGGED_WORDS = 200
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[list(range(65, 91))] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?")] = True

#: Share of the good documents beyond each rule's cutoff, from the mildest level to the sharpest.
LEVELS = [0.0, 0.0002, 0.0005, 0.001, 0.002, 0.003, 0.005, 0.0075, 0.01, 0.015, 0.02]
#: Signal, and whether a high or a low value speaks against a document.
RULES = {"symbol_share": "high", "upper_share": "high", "mark_share": "high", "dup_line_share": "high", "repeat_share": "high",
         "word_length": "high", "word_length_low": "low", "flagged_share": "high"}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_flagged"]


def repeated_words(words: np.ndarray, width: int = W.SHINGLE) -> int:
    """Words that lie in a run of ``width`` words which the text holds twice or more."""
    if len(words) <= width:
        return 0
    _, run, times = np.unique(W.shingles(words, width), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[run] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + width, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def document_counts(docs: DataFrame, flagged: np.ndarray | None = None, *also: str) -> DataFrame:
    """``doc_id``, the string columns named in ``also`` and, for the whole text, the counts that signals are made of."""
    flagged = np.sort(flagged) if flagged is not None and len(flagged) else np.zeros(1, np.uint64)

    def make(ids: pa.Array, texts: list[bytes], *others: pa.Array):
        out = {c: [] for c in COUNTS}
        for a, b in W.slices(texts):
            exact, begins = W.hashed_words(texts[a:b], lower=False)
            lower, _ = W.hashed_words(texts[a:b])
            hit = np.append(0, np.cumsum(flagged[np.searchsorted(flagged, lower).clip(max=len(flagged) - 1)] == lower))
            for i, text in enumerate(texts[a:b]):
                data = np.frombuffer(text, np.uint8)
                first, last = begins[i], begins[i + 1]
                lines, same = repeated_lines(text)
                row = (last - first, int((~W.SPACE[data] & ((data & 0xC0) != 0x80)).sum()), int(_SYMBOL[data].sum()), same,
                       repeated_words(exact[first:last]), lines, int(_UPPER[data].sum()), int(_MARK[data].sum()), int(hit[last] - hit[first]))
                for column, value in zip(out.values(), row):
                    column.append(value)
        yield {"doc_id": ids} | out | dict(zip(also, others))

    return map_texts(docs, make, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} string" for c in also)]), also=also)


def signals(counts: DataFrame) -> DataFrame:
    """Add the signals; they are 0 where a text has nothing to divide by."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "upper_share": share("n_upper", "word_chars"),
        "mark_share": share("n_marks", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "word_length_low": share("word_chars", "n_words"), "flagged_share": share("n_flagged", "n_words")})


def rated(labels: DataFrame) -> DataFrame:
    """``doc_id, good, proving``: a document is good if its quality is 1 and it is not toxic; half of them prove cutoffs."""
    return (labels.where("quality is not null").dropDuplicates(["doc_id"])
            .select("doc_id", ((F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
                    (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("proving")))


def flagged_words(docs: DataFrame, ratings: DataFrame, most: int = FLAGGED_WORDS, learn_from: int = LEARN_FROM) -> np.ndarray:
    """Hashes of the words most typical of bad or toxic documents, from at most ``learn_from`` labelled ones.

    A word is flagged if it stands in at least 5 bad documents and is 20 times as frequent among them
    as among good ones; at most ``most`` words are, the most frequent first.
    """
    sample = ratings.where("not proving").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(learn_from)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("good").cast("long").alias("doc_id"), "text")

    def make(good: pa.Array, texts: list[bytes]):
        good = good.to_numpy()
        for a, b in W.slices(texts):
            hashed, begins = W.hashed_words(texts[a:b])
            for kind in (0, 1):
                found = [np.unique(hashed[begins[i] : begins[i + 1]]) for i in range(b - a) if good[a + i] == kind]
                if found:
                    word, times = np.unique(np.concatenate(found), return_counts=True)
                    yield {"word": word.view(np.int64), "bad": times * (1 - kind), "fine": times * kind, "texts": np.zeros(len(word), np.int64)}
            n = int(good[a:b].sum())
            yield {"word": [0], "bad": [b - a - n], "fine": [n], "texts": [1]}

    counts = map_texts(known, make, "word long, bad long, fine long, texts long").groupBy("word", "texts").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    counts = written(counts, "label_words")
    size = counts.where("texts = 1").first()
    if size is None or not size.bad or not size.fine:
        return np.zeros(0, np.uint64)
    typical = (F.col("bad") >= 5) & (F.col("bad") * size.fine >= 20 * size.bad * (F.col("fine") + 0.05))
    top = counts.where("texts = 0").where(typical).orderBy(F.desc("bad"), "word").limit(most).select("word").collect()
    return np.array([r.word for r in top], np.int64).view(np.uint64)


def upper_bound(hits: int, n: int, error: float) -> float:
    """The exact (Clopper-Pearson) upper bound of a share, of which ``hits`` in ``n`` were seen; wrong with probability ``error``."""
    if hits >= n:
        return 1.0
    log_choose = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in range(hits + 1)]
    low, high = hits / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        below = sum(math.exp(c + k * math.log(p) + (n - k) * math.log1p(-p)) for k, c in enumerate(log_choose)) if p < 1 else 0
        low, high = (p, high) if below > error else (low, p)
    return high


def proven_level(rejected: list[int], n: int, risk: float, error: float) -> int:
    """The sharpest level before the first whose false rejections may exceed ``risk``; -1 if even the mildest may."""
    for level, hits in enumerate(rejected):
        if hits > risk * n or upper_bound(hits, n, error) > risk:
            return level - 1
    return len(rejected) - 1


def _level(cuts: str) -> F.Column:
    """The mildest level at which some rule rejects a row, or null; ``cuts`` is a column of cutoffs by level and rule."""
    out = None
    for i in reversed(range(len(LEVELS))):
        beyond = [F.col(rule) > F.col(cuts)[rule][i] if way == "high" else F.col(rule) < F.col(cuts)[rule][i] for rule, way in RULES.items()]
        hit = beyond[0]
        for one in beyond[1:]:
            hit = hit | one
        out = F.when(hit, F.lit(i)).otherwise(out if out is not None else F.lit(None).cast("int"))
    return out


def judged(documents: DataFrame, ratings: DataFrame, risk: float = FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """Add ``kept_by_rules`` and ``level`` to rows that hold the signals, ``doc_id`` and ``stratum``.

    At each level all rules together cut off a known share of the good documents that cutoffs are
    learned from, stratum by stratum.  A stratum uses the sharpest level that the other good documents
    prove; without enough of them it rejects nothing.
    """
    known = written(documents.join(ratings, "doc_id").where("good"), "rated")
    shares = {"high": [1 - q for q in LEVELS], "low": LEVELS}
    cuts = known.where("not proving").groupBy("stratum").agg(F.struct(*(F.percentile(r, F.array(*map(F.lit, shares[w]))).alias(r) for r, w in RULES.items())).alias("cuts"))
    cuts = written(cuts, "cutoffs")
    seen = known.where("proving").join(cuts, "stratum").groupBy("stratum", _level("cuts").alias("level")).agg(F.count("*").alias("n")).collect()
    strata: dict[str, dict] = {}
    for row in seen:
        strata.setdefault(row.stratum, {})[row.level] = row.n
    proven = []
    for stratum, levels in strata.items():
        rejected = np.cumsum([levels.get(i, 0) for i in range(len(LEVELS))]).tolist()
        proven.append((stratum, proven_level(rejected, sum(levels.values()), risk, (1 - confidence) / len(strata))))
    levels = documents.sparkSession.createDataFrame(proven, "stratum string, proven int").join(cuts, "stratum")
    return (documents.join(levels, "stratum", "left").withColumn("level", _level("cuts"))
            .withColumn("kept_by_rules", F.coalesce(F.col("level") > F.col("proven"), F.lit(True))).drop("cuts", "proven"))


def quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every row of ``docs(doc_id, text, <stratum>)`` by the base rule and by proven cutoffs.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``
    and the signals.  A text fails the base rule with fewer than 10 words, or if over a fifth of its
    words lie in five-word runs that it repeats.  ``labels`` holds ``doc_id, quality, toxic``; without
    labels only the base rule rejects.  A null text has no words and fails; a null stratum counts as
    one of its own.  Repeated rows keep their rows; other columns are ignored.
    """
    ratings = rated(labels)
    named = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    counts = document_counts(named, flagged_words(docs, ratings), "stratum")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = judged(written(signals(counts), "signals"), ratings).withColumn("base_failed", failed)
    return rows.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & F.col("kept_by_rules")).alias("kept"), "stratum", "level", *RULES)


def judge_documents(spark, root: str) -> DataFrame:
    """The verdict on every document of the collection under ``root``, proven by its labels, by language."""
    return quality(read(spark, root, "documents"), read(spark, root, "labels"))
