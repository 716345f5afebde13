"""Revisits against a search through all earlier captures; the records are made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fieldbook.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, record_type string, target_uri string, captured_at timestamp, http_headers string, payload string"


def test_canonical_urls(spark):
    same = ["http://WWW.Example.com", "https://user@example.com:443/#top", " example.com/? "]
    rows = spark.createDataFrame([(u,) for u in [*same, "http://example.com/A?b=2&a=1#x", None]], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["example.com/"] * 3 + ["example.com/A?a=1&b=2", None]


def test_equals_a_search_through_all_captures(spark):
    rng, rows = random.Random(5), []
    for i in range(1200):  # two thirds of all captures are of one address
        kind, url, at = rng.choice(["response", "revisit"]), rng.choice([0, 0, 0, 0, rng.randrange(1, 9)]), rng.randrange(500)
        tag, status = rng.choice(["a", "b", None]), ("304" if kind == "revisit" else rng.choice(["200", "200", "500"]))
        rows.append((f"r{i:05}", kind, url, at, tag, status))
    records = spark.createDataFrame([(i, k, f"http{'s' * (n % 2)}://h{u}.org/#{n}", datetime(2024, 1, 1) + timedelta(seconds=at),
                                      f"HTTP/1.1 {status} X\r\nAge: {n}\r\nContent-Length: {n}\r\n" + (f'ETag: {"W/" * (n % 2)}"{tag}"\r\n' if tag else ""), i if k == "response" else None)
                                     for n, (i, k, u, at, tag, status) in enumerate(rows)], SCHEMA)
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert set(got) == {r[0] for r in rows if r[1] == "revisit"}
    for n, (i, kind, url, at, tag, _) in enumerate(rows):
        if kind == "revisit":
            earlier = [(r[3], r[0], r[4]) for r in rows if r[1] == "response" and r[5] == "200" and r[2] == url and r[3] < at]
            _, response, old = max(earlier, key=lambda e: e[:2], default=(None, None, None))
            outcome = "no_response" if response is None else "unchecked" if not (tag and old) else "resolved" if tag == old else "changed"
            assert (got[i].response_id, got[i].outcome) == (response, outcome)
            if outcome == "resolved":
                number = int(response[1:])
                assert got[i].payload == response and got[i].headers["age"] == str(n) and got[i].headers["content-length"] == str(number)


def test_odd_records(spark):
    when = datetime(2024, 1, 1)
    rows = [("a", "revisit", None, when, None, None), ("b", "revisit", "http://x.org", None, "", None), (None, "revisit", "http://x.org", when, "", None), ("a", "revisit", None, when, None, None)]
    assert sorted((r.record_id, r.outcome) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()) == [("a", "no_response"), ("b", "no_response")]
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
