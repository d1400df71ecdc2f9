"""Nearest labelled examples against plain cosines, and accuracy on texts held out. All texts are made up."""

import random

import numpy as np
import pytest

from clickguard.llm import toxicity

RUDE = ["zonk", "blarg", "fnord"]


def texts(n, seed):
    """Made-up sentences of invented words, a fifth of them with an invented insult."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(r.paretovariate(0.6)) % 5000}" for _ in range(r.choice([5, 40, 300]))]
        toxic = int(r.random() < 0.2)
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(RUDE).upper() + r.choice(["!", "", "..."]))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def examples(spark):
    rows = texts(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "zonk"), (9000, None)], "doc_id bigint, text string")
    labels = [(r[0], r[2]) for r in rows] + [(None, 1), (9000, 1), (3, None), (7777, 0)]
    return toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))


def test_held_out_texts(spark, examples):
    rows = texts(500, 2)
    docs = spark.createDataFrame([(*r[:2], "old") for r in rows], "doc_id bigint, text string, score string").repartition(3)
    found = {r["doc_id"]: r for r in toxicity.score_texts(docs, examples).collect()}
    assert len(examples.terms) == len(RUDE)
    assert [int(found[i]["score"] >= 0.5) for i, _, _ in rows] == [toxic for _, _, toxic in rows]
    assert all(e["toxic"] > 0.5 for i, _, toxic in rows if toxic for e in found[i]["evidence"])


def test_odd_texts(spark, examples):
    rows = [(1, None), (2, ""), (3, "?!"), (None, "zonk"), (5, "w1 " * 200_000 + "blarg"), (6, "zonk"), (6, "zonk")]
    found = toxicity.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), examples).collect()
    assert sorted((r["doc_id"] or 0, r["score"] >= 0.5) for r in found) == [(0, True), (1, False), (2, False), (3, False), (5, True), (6, True), (6, True)]
    assert all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_too_few_examples_give_all_texts_one_score(spark, labels):
    docs = spark.createDataFrame([(1, "zonk"), (2, "w1"), (3, None)], "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert len({r["score"] for r in toxicity.score_texts(docs, model).collect()}) == 1
    assert toxicity.score_texts(docs.limit(0), model).isEmpty()


def test_nearest_are_those_of_greatest_cosine():
    r = np.random.default_rng(3)
    matrix = r.random((700, 40)) * (r.random((700, 40)) < 0.1)
    matrix[~matrix.any(1), 0] = 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[100:130] = matrix[99]
    term, example = np.nonzero(matrix.T)
    weight, blocks = matrix[example, term], len(matrix) // toxicity.BLOCK + 1
    start = np.searchsorted(term * blocks + example // toxicity.BLOCK, np.arange(40)[:, None] * blocks + np.arange(blocks + 1))
    most = np.zeros((40, blocks))
    np.maximum.at(most, (term, example // toxicity.BLOCK), weight)
    ones = np.ones(len(matrix))
    index = toxicity.Examples(np.arange(40), ones, example, weight, start, most, ones, ones, np.arange(700), 0.0)
    for row in [99, *range(0, 700, 35)]:
        terms = np.flatnonzero(matrix[row])
        found, cosine = index.nearest(terms, matrix[row, terms], 10)
        cosines = matrix @ matrix[row]
        least = np.sort(cosines)[-10]
        assert sorted(found) == np.flatnonzero((cosines >= least - 1e-9) & (cosines > 0)).tolist()
        assert np.allclose(cosine, cosines[found])
