"""Benchmark leaks: planted items, verbatim and edited, against clean texts, and the exact distance."""

import random

from fieldbook.llm.decontamination import edits_within, leaks, normal_form


def distance(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_distance_to_any_part():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randrange(1, n))) for n in (12, 90))
        assert edits_within(a, b)[0] == distance(a, b)


def test_finds_planted_items(spark, documents, small_batches):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(100 + i, prose(rng.randrange(18, 60))) for i in range(40)] + [(1, None), (2, ""), (3, "too short")]
    texts, planted, near = [], set(), set()
    for i in range(400):  # invented prose; a quarter holds an item, half of those with edits
        text = prose(rng.randrange(200))
        if i % 4 == 0:
            item_id, item = items[rng.randrange(40)]
            if i % 8 == 0:
                chars = list(item)
                for _ in range(int(0.06 * len(item))):
                    chars[rng.randrange(len(chars))] = rng.choice(["", "x", "ee"])
                item = "".join(chars)
            (near if i % 8 == 0 else planted).add((i, item_id))
            text = f"{text} {item.title().replace(' ', chr(10), 3)}\n{prose(30)}"
        texts.append(text)
    small_batches(90)
    got = {(r.doc_id, r.item_id) for r in leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert planted <= got and len(near & got) >= 0.95 * len(near) and got <= planted | near


def test_finds_every_item_at_the_limit(spark, documents, small_batches):
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, prose(rng.randrange(8, 60))) for i in range(60)]
    texts = []
    for i in range(240):  # invented prose; each text holds an item with as many edits as are allowed
        chars = list(items[i % 60][1])
        for at in rng.sample(range(len(chars)), len(chars) // 10):
            chars[at] = rng.choice(["", "x", chars[at] + "z"])
        texts.append(f"{prose(rng.randrange(40))} {''.join(chars)} {prose(rng.randrange(40))}")
    small_batches(50)
    got = {(r.doc_id, r.item_id): r.edits for r in leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    least = {(i, k): edits_within(t.encode(), normal_form(text.encode()))[0] for i, text in enumerate(texts) for k, t in items}
    assert got == {(i, k): n for (i, k), n in least.items() if n <= len(items[k][1]) // 10}
    assert len(got) >= 230


def test_finds_short_items(spark, documents):
    items = ["What is pi?", "is it", "Who wrote Emma, and when was it?", "\u4f60\u597d", "\u00e9t\u00e9", "7", " "]
    texts = ["now: what  is\nPI? tell", "This item", "Yes, is it.", "(who wrote emma, and when was it?)", "\u6211\u4f60\u597d\u5417", "r\u00e9p\u00e9t\u00e9", "un \u00e9t\u00e9!", "17 or 75", "7", "is itself, or is it"]
    got = leaks(documents(texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 0), (2, 1), (3, 2), (4, 3), (6, 4), (8, 5), (9, 1)}


def test_no_rows(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog again and again")], none.schema)
    assert leaks(documents([None, "", "some text"]), none).collect() == []
    assert leaks(documents([]), item).collect() == []
    assert len(leaks(documents([(None, item.first().text), (None, None)]), item).collect()) == 1
