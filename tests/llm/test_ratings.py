"""Held-out accuracy of grades, and rows that have nothing to learn from."""

import random

from fieldbook.llm.ratings import graded_documents


def test_grades_of_unrated_documents(spark, documents):
    rng = random.Random(9)
    grade, texts = [], []
    for i in range(3000):  # invented texts whose grade is the number of good words among three kinds
        grade.append(i % 3)
        words = [f"n{rng.randrange(300)}" for _ in range(40)] + [f"{'bad' if k >= i % 3 else 'fine'}{k}{rng.randrange(5)}" for k in range(2)]
        rng.shuffle(words)
        texts.append(" ".join(words))
    ratings = spark.createDataFrame([(i, grade[i]) for i in range(3000) if i % 4] + [(1, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in graded_documents(documents(texts), ratings, select=0.5).collect()}
    fresh = range(0, 3000, 4)
    assert sum(round(got[i].expected_grade) == grade[i] for i in fresh) > 0.9 * len(fresh)
    assert sum(got[i].kept == (grade[i] == 2) for i in fresh) > 0.93 * len(fresh)


def test_nothing_to_learn_from(spark, documents):
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert [tuple(r) for r in graded_documents(documents([(None, None), (1, "a"), (1, "a")]), none).collect()] == [(None, 0, 1, True), (1, 0, 1, True), (1, 0, 1, True)]
    assert graded_documents(documents([]), none).collect() == []
