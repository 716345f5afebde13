"""Ordinal regression of graded ratings on hashed texts.

One set of weights scores a text, and ordered thresholds cut the score into grades (the proportional
odds model): the chance of at least grade k is the logistic function of the score less threshold k.
From it follow the expected grade and the chance of a high grade, by which documents are selected.

The model is fitted on a bounded sample of rated documents; every document is scored where it is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm import words as W
from fieldbook.llm.frames import map_texts, read

FEATURES = 1 << 16
FIT_ON = 12_000
EPOCHS = 12
BATCH = 256
STEP = 1.0
SELECT = 0.3


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct features: its words as written, and their endings."""
    out = []
    for a, b in W.slices(texts):
        word, begins, last = W.hashed_words(texts[a:b], lower=False, endings=True)
        both = np.stack([W.mix(word + np.uint64(1)), W.mix(last + np.uint64(2))]) % np.uint64(FEATURES)
        out += [np.unique(both[:, begins[i] : begins[i + 1]]).astype(np.int32) for i in range(b - a)]
    return out


def scores(weights: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The sum of a text's weights over the root of their number; 0 without features."""
    size = np.array([len(f) for f in found])
    total = np.zeros(len(found))
    if size.sum():
        total[size > 0] = np.add.reduceat(weights[np.concatenate(found)], np.cumsum(np.append(0, size[size > 0]))[:-1])
    return total / np.sqrt(np.maximum(size, 1))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: list[np.ndarray], grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and the thresholds of grades 1 to ``top``, by adaptive gradient steps on the likelihood."""
    weights, past = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    share = np.array([(np.sum(grades >= k) + 1) / (len(grades) + 2) for k in range(1, top + 1)])
    cuts = -np.log(share / (1 - share))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(found))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            some, grade = [found[i] for i in chosen], grades[chosen]
            at_least = logistic(scores(weights, some)[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]])[None])
            at_least[:, 0], at_least[:, -1] = 1, 0
            low, high = at_least[np.arange(len(grade)), grade], at_least[np.arange(len(grade)), grade + 1]
            slope = 1 - low - high  # of the log likelihood, by the score
            size = np.array([len(f) for f in some])
            step = np.bincount(np.concatenate(some), np.repeat(slope / np.sqrt(np.maximum(size, 1)), size), FEATURES) / len(some) if size.sum() else np.zeros(FEATURES)
            past += step**2
            weights += STEP * step / np.sqrt(past)
            for k in range(1, top + 1):
                p = at_least[:, k]
                pull = np.where(grade == k, -p * (1 - p), 0) + np.where(grade == k - 1, p * (1 - p), 0)
                cuts[k - 1] += STEP * np.mean(pull / np.maximum(low - high, 1e-6))
            cuts = np.maximum.accumulate(cuts)
    return weights, cuts


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id, grade``: 0 for poor documents, 1 for toxic ones that are otherwise sound, 2 for good ones."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") < 1, 0).when(F.coalesce("toxic", F.lit(0)) > 0, 1).otherwise(2).alias("grade"))


def graded_documents(docs: DataFrame, ratings: DataFrame, select: float = SELECT, fit_on: int = FIT_ON) -> DataFrame:
    """Grade every row of ``docs(doc_id, text)`` by what ``ratings(doc_id, grade)`` teach.

    Grades are whole numbers from 0.  At most ``fit_on`` rated documents are used, chosen by a hash of
    their ids.  Returns ``doc_id, expected_grade, top_chance`` (the chance of the highest grade) and
    ``kept``, whether that reaches ``select``.  A null or blank text has no features and gets the
    chances of an average one.  Without ratings every grade is 0 and all rows are kept.  Repeated
    rows keep their rows; ratings without a grade and other columns are ignored.
    """
    sample = (ratings.where("grade >= 0").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_on)
              .select("doc_id", F.col("grade").cast("long").alias("grade")))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("grade").alias("doc_id"), "text")

    def gather(grades: pa.Array, texts: list[bytes]):
        yield {"grade": grades, "found": [f.tobytes() for f in text_features(texts)]}

    rows = map_texts(known, gather, "grade long, found binary").toArrow()  # fit_on rows at most
    grades = rows["grade"].to_numpy()
    top = int(grades.max()) if len(grades) else 0
    model = fit([np.frombuffer(f, np.int32) for f in rows["found"].to_pylist()], grades, top) if top else (np.zeros(FEATURES), np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(ids: pa.Array, texts: list[bytes]):
        weights, cuts = shared.value
        at_least = logistic(scores(weights, text_features(texts))[:, None] - cuts[None])
        chance = at_least[:, -1] if len(cuts) else np.ones(len(texts))
        yield {"doc_id": ids, "expected_grade": at_least.sum(axis=1), "top_chance": chance, "kept": chance >= select}

    return map_texts(docs, make, "doc_id long, expected_grade double, top_chance double, kept boolean")


def grade_documents(spark, root: str) -> DataFrame:
    """The grade of every document of the collection under ``root``, learned from its labels."""
    return graded_documents(read(spark, root, "documents"), graded(read(spark, root, "labels")))
