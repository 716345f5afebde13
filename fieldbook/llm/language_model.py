"""A hashed maximum-entropy language model, trained and scored where the texts are.

A token's probability is the probability of its class after the tokens before it, times its share of
that class.  The first factor is a softmax over classes whose weights sum over hashed features: the
token before, the two before, the one before that alone (a skip), and the ending of the token before.
The second has only a constant feature, so its best weights are the smoothed counts of the training
tokens.

Classes are groups of word endings that follow similar endings.  Each task trains on its own texts by
gradient steps; the weights of all tasks are averaged by how often each feature was seen.  What goes
to every task has a fixed size: the class of each ending, the weights, and the counts of the most
frequent words.  The counts of rarer words are joined.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import words as W
from fieldbook.llm.frames import id_and_text, map_texts, read, summed_vector, written

CLASSES = 16
ENDINGS = 1024
FEATURES = 1 << 16  # numbers of 16 bits, which sort fast
FREQUENT = 200_000
HELD = 1_000_000
BATCH = 2048
STEP = 1.0
FOLDS, HELD_OUT = 7, 2
END = np.uint64(1)
START = np.uint64(2)


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training, by the CRC-32 of its id as text (no id: of nothing)."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT


def tokens(texts: list[bytes]):
    """For slices of the texts: every word and an end after each text, its ending's number, and where texts begin."""
    for a, b in W.slices(texts):
        word, begins, last = W.hashed_words(texts[a:b], endings=True)
        ending = (W.mix(last) % np.uint64(ENDINGS - 2)).astype(np.int64) + 2
        yield a, b, np.insert(word, begins[1:], END), np.insert(ending, begins[1:], 1), begins + np.arange(len(begins))


def features(word: np.ndarray, ending: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The numbers of each token's features, from the two tokens before it."""
    before, second = np.append(START, word[:-1]), np.append([START, START], word[:-2])[: len(word)]
    last = np.append(0, ending[:-1])
    before[begins[:-1]], second[begins[:-1]], last[begins[:-1]] = START, START, 0
    next_ones = begins[:-1] + 1
    second[next_ones[next_ones < begins[1:]]] = START
    hashed = [W.mix(before + np.uint64(11)), W.mix(before * np.uint64(31) + W.mix(second)), W.mix(second + np.uint64(13)), W.mix(last.astype(np.uint64) + np.uint64(17))]
    return np.stack([(h % np.uint64(FEATURES)).astype(np.uint16) for h in hashed], axis=1)


def class_shares(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Probabilities of all classes for each row of feature numbers."""
    out = weights.take(found[:, 0], axis=0)
    for i in range(1, found.shape[1]):
        out += weights.take(found[:, i], axis=0)
    np.exp(out, out=out)
    out /= out.sum(axis=1, keepdims=True)
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, times`` over the training documents; rows with ending -1 count pairs of neighbouring endings."""

    def make(ids: pa.Array, texts: list[bytes]):
        texts = [t for i, t in zip(ids.to_pylist(), texts) if not is_held_out(i)]
        pairs = np.zeros(ENDINGS * ENDINGS, np.int64)
        held: list[tuple] = []

        def combined():
            word, ending, times = map(np.concatenate, zip(*held))
            word, first, at = np.unique(word, return_index=True, return_inverse=True)
            return word, ending[first], np.bincount(at, times, len(word)).astype(np.int64)

        for _, _, word, ending, _ in tokens(texts):
            pairs += np.bincount(ending[:-1] * ENDINGS + ending[1:], minlength=len(pairs))
            one, first, times = np.unique(word, return_index=True, return_counts=True)
            held.append((one, ending[first], times))
            if sum(len(h[0]) for h in held) > HELD:
                held = [combined()]
                if len(held[0][0]) > HELD // 2:
                    yield dict(zip(("word", "ending", "times"), (held[0][0].view(np.int64), *held[0][1:])))
                    held = []
        if held:
            yield dict(zip(("word", "ending", "times"), ((x := combined())[0].view(np.int64), *x[1:])))
        seen = np.flatnonzero(pairs)
        yield {"word": seen, "ending": np.full(len(seen), -1), "times": pairs[seen]}

    return map_texts(docs, make, "word long, ending int, times long").groupBy("word", "ending").agg(F.sum("times").alias("times"))


def ending_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Group endings by what stands before them: k-means on the roots of their shares, weighted by frequency."""
    size = pairs.sum(axis=0)
    rows = np.sqrt(pairs.T / np.maximum(size, 1)[:, None])
    centres = [rows[size.argmax()]]
    while len(centres) < classes:  # the heaviest row far from all centres
        gap = np.min([((rows - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(rows[(gap * size).argmax()])
    centres = np.array(centres)
    for _ in range(25):
        label = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        for c in range(classes):
            if (size[label == c]).sum():
                centres[c] = np.average(rows[label == c], axis=0, weights=size[label == c])
    return label


def trained_weights(docs: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """One pass of gradient steps in every task, averaged over tasks by how often a feature was seen."""

    def train(batches):
        weights, seen = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES, np.float32)
        for batch in batches:
            texts = [t for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if not is_held_out(i)]
            for _, _, word, ending, begins in tokens(texts):
                found, target = features(word, ending, begins), class_of[ending]
                for a in range(0, len(target), BATCH):
                    use, aim = found[a : a + BATCH], target[a : a + BATCH]
                    error = class_shares(weights, use)
                    error[np.arange(len(aim)), aim] -= 1
                    flat = use.T.reshape(-1)
                    order = np.argsort(flat, kind="stable")
                    which = flat[order]
                    first = np.flatnonzero(np.append(True, which[1:] != which[:-1]))
                    slope = np.add.reduceat(error[order % len(aim)], first, axis=0)
                    times = np.diff(np.append(first, len(which)))
                    which = which[first]
                    seen[which] += times
                    weights[which] -= STEP * slope / np.sqrt(seen[which] * times)[:, None]
        return np.concatenate([(weights * seen[:, None]).reshape(-1), seen])

    total = summed_vector(id_and_text(docs), train)
    if total is None:
        return np.zeros((FEATURES, CLASSES), np.float32)
    seen = np.maximum(total[FEATURES * CLASSES :], 1)
    return (total[: FEATURES * CLASSES].reshape(FEATURES, CLASSES) / seen[:, None]).astype(np.float32)


def language_scores(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the rows that are not held out.

    Tokens are the text's words, A-Z as a-z, and one end.  Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts alone) and ``score`` (by the model).  A null text is empty: its end is its only token.
    Repeated rows and null ids keep their rows; without rows to train on all tokens are unknown.
    """
    spark = docs.sparkSession
    counts = written(word_counts(docs), "word_counts")
    pairs = np.zeros((ENDINGS, ENDINGS))
    for r in counts.where("ending < 0").toArrow().to_batches():  # ENDINGS * ENDINGS rows at most
        np.add.at(pairs.reshape(-1), r.column(0).to_numpy(), r.column(2).to_numpy())
    class_of = ending_classes(pairs)
    known = counts.where("ending >= 0")
    in_class = np.ones(CLASSES)
    n = v = 0
    for r in known.groupBy("ending").agg(F.sum("times").alias("n"), F.count("*").alias("v")).collect():
        in_class[class_of[r.ending]] += r.n + r.v
        n, v = n + r.n, v + r.v
    top = known.orderBy(F.desc("times"), "word").limit(FREQUENT).select("word", "times").toArrow().sort_by("word")  # FREQUENT rows at most
    shared = spark.sparkContext.broadcast((class_of, np.log10(in_class), trained_weights(docs, class_of), top["word"].to_numpy(), top["times"].to_numpy()))

    def make(ids: pa.Array, texts: list[bytes], numbers: pa.Array):
        class_of, class_size, weights, frequent, times = shared.value
        frequent = np.append(frequent, np.int64(2**63 - 1))
        logs = np.append(np.log10(times + 1.0), 0)
        ids, numbers = ids.to_pylist(), numbers.to_numpy()
        for a, b, word, ending, begins in tokens(texts):
            found, target, size = features(word, ending, begins), class_of[ending], np.diff(begins)
            shares = [class_shares(weights, found[i : i + BATCH])[np.arange(len(part)), part] for i in range(0, len(target), BATCH) if len(part := target[i : i + BATCH])]
            by_class = np.add.reduceat(np.log10(np.concatenate(shares).astype(np.float64)) - class_size[target], begins[:-1])
            word = word.view(np.int64)
            place = np.searchsorted(frequent, word)
            hit = (frequent[place] == word) & (place < len(times))
            row = np.repeat(numbers[a:b], size)
            yield {"row": numbers[a:b], "doc_id": ids[a:b], "n_tokens": size, "by_class": by_class, "n_known": np.add.reduceat(hit.astype(np.int64), begins[:-1]),
                   "logs": np.add.reduceat(np.where(hit, logs[place], 0), begins[:-1]), "word": W.mix(numbers[a:b].astype(np.uint64)).view(np.int64), "times": np.zeros(b - a, np.int64)}
            if rest := int((~hit).sum()):
                yield {c: pa.nulls(rest) for c in ("doc_id", "n_tokens", "by_class", "n_known", "logs")} | {"row": row[~hit], "word": word[~hit], "times": np.ones(rest, np.int64)}

    rows = map_texts(docs, make, "row long, doc_id long, n_tokens long, by_class double, n_known long, logs double, word long, times long", numbered=True)
    joined = rows.join(known.select("word", F.col("times").alias("count")), "word", "left")
    kinds = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.max("by_class").alias("by_class"),
        (F.max("n_known") + F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.max("logs") + F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1))).alias("logs"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT
    return kinds.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), (F.col("logs") + F.col("by_class")).alias("score"))


def score_documents(spark, root: str) -> DataFrame:
    """The language-model score of every document of the collection under ``root``."""
    return language_scores(read(spark, root, "documents"))
