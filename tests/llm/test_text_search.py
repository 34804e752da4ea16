"""Ranked lexical search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from cartlens.llm import text_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def plain_search(documents, queries, best):
    counted = [(doc, Counter(plain_words(text))) for doc, text in documents]
    counted = [(doc, terms) for doc, terms in counted if terms]
    total, length = len(counted), sum(t.total() for _, t in counted)
    holding = Counter(w for _, terms in counted for w in terms)
    out = []
    for item, text in queries:
        scores = []
        for doc, terms in counted:
            m = 100 - 25 + (25 * terms.total() * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10**9 * terms[w] // (1000 * terms[w] + 12 * m))
                for w in plain_words(text)
                if w in terms
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def search(spark, documents, queries, best=20, parts=3):
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in documents], "doc_id long, text string, score int, word string")
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, text_search.search(docs.repartition(parts), items, best).collect()))


def test_equals_scoring_all_documents(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "ß9", "Ünder"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    documents = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice((1, 5, 60, 300))))) for i in range(1500)]
    documents += [(2000, None), (2001, ""), (2002, "-- !!"), (2003, "W1,w1_W1"), (2004, "w7 " * 40_000)]
    documents += [(3000 + i, documents[8][1]) for i in range(30)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=30))) for i in range(40)]
    queries += [(90, documents[8][1]), (91, "É é w1 w1"), (92, "unknown"), (93, ""), (94, None)]
    expected = plain_search(documents, queries, 20)
    assert search(spark, documents, queries) == expected
    assert search(spark, documents, queries, parts=1) == expected


def test_batches_of_queries_find_the_same(spark, monkeypatch):
    documents = [(i, f"a{i % 7} b{i % 11} c{i}") for i in range(200)]
    queries = [(i, f"a{i % 7} b{i % 5} c{i}") for i in range(30)]
    monkeypatch.setattr(text_search, "BATCH_BYTES", 100)
    assert search(spark, documents, queries, best=5) == plain_search(documents, queries, 5)


def test_empty_tables_and_repeated_rows(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a")], []) == []
    assert [r[:3] for r in search(spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], [(5, "a")])] == [(5, 1, 1), (5, 2, 1)]


def test_bounds_hold(spark):
    documents = {b"a": 3, b"b": 1, b"c": 7}
    queries = text_search.Queries({1: Counter({b"a": 2, b"c": 1}), 2: Counter({b"b": 5})}, 9, 90, documents)
    block = [queries.impacts(t) for t in (b"a a b", b"c", b"c c c a")]
    exact = [[sum(w * d.get(t, 0) for t, w in terms) for terms in queries.terms] for d in block]
    assert (queries.bounds(block) >= exact).all()
