"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from clickguard.llm import ranked_search
from tests.llm.helpers import odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, score int", "item_id bigint, text string, rank string"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, k=10):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t, sum(t.values())) for i, t in held if t]
    n, total, df = len(held), sum(x[2] for x in held), Counter(t for x in held for t in x[1])
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    expected = []
    for item, query in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in query}
        scores = []
        for doc, tf, length in held:
            m = 100 - 90 + 90 * length * n // total
            score = sum(w * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t, w in weights.items() if tf[t])
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        expected += [(item, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return expected


def found(spark, docs, items, **more):
    index = ranked_search.build_index(spark.createDataFrame([(*d, 1) for d in docs], DOCS).repartition(3))
    rows = ranked_search.search(index, spark.createDataFrame([(*i, "x") for i in items], ITEMS), **more)
    return Counter(map(tuple, rows.collect()))


@pytest.fixture(params=[1 << 18, 50])
def piece_terms(request, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_TERMS", request.param)


def test_same_as_scoring_every_document(spark, piece_terms):
    docs = odd_texts()
    docs += docs[10:14] + [(None, docs[20][1]), (2, "w1-w1,W1"), (3, "!?")]
    items = [(1, docs[20][1]), (2, "w1 w2, (w3) W1"), (3, None), (4, "nowhere"), (5, ""), (2, "w4"), (None, "word"), (7, "the été 漢字")]
    expected = Counter(plain_search(docs, items))
    assert found(spark, docs, items) == expected
    assert found(spark, docs, items, block=2) == expected
    assert found(spark, docs, items, k=3) == Counter(plain_search(docs, items, 3))


def test_many_copies_and_equal_scores(spark, piece_terms):
    docs = [(i, "one two three") for i in range(300, 0, -1)] + [(1000, "one")]
    items = [(1, "one"), (2, "two four")]
    assert found(spark, docs, items) == Counter(plain_search(docs, items))


def test_nothing_to_find(spark):
    assert not found(spark, [], [(1, "one")])
    assert not found(spark, [(1, "one")], [])
    assert not found(spark, [(1, None), (2, " ")], [(1, "one")])
